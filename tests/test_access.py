import pytest

from tessera.plans import access as plans
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["parse_access_log", "hot_ip_windows", "hot_ip_latest", "access_alerts"])
def test_access_jobs_match_sql(spark, sf001, duck, name):
    assert_same(getattr(plans, name)(spark, sf001), duck, getattr(plans, name.upper() + "_SQL"))


def test_sample_time_converts_to_utc(spark):
    from tessera.sources.access_log import parse_access_log
    line = '192.0.2.77 - kim [03/Nov/2023:23:08:05 +0530] "POST /cart/items?id=7 HTTP/2" 201 913'
    rows = parse_access_log(spark.createDataFrame([(line,), (line.replace("913", "-"),)], "line string")).collect()
    assert len(rows) == 1
    assert str(rows[0]["ts"]) == "2023-11-03 17:38:05"
