"""Stream jobs over tables that are stored as one file or as a folder of files."""

import os
from pathlib import Path

import pytest

from tessera.plans import access, battles
from tessera.sources.tables import read_table
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The tables of ``sf0001``, each written as a folder of three files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("price_lines", "symbols", "access_log", "battles"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(out, f"{name}.parquet"))
        assert len(list(Path(out, f"{name}.parquet").glob("part-*"))) == 3
    return out


@pytest.mark.parametrize("job", [
                                 access.access_alerts_stream, battles.battle_patterns_stream])
def test_a_folder_gives_the_rows_of_a_file(spark, sf0001, folders, job):
    whole = rows_of_spark(job(spark, sf0001))
    assert whole and rows_of_spark(job(spark, folders)) == whole
