"""Continuous battle-pattern matching with bounded keyed state.

Per location, rows wait in state until the watermark passes them and are then
matched in arrival order (its, seq): every attacker win (A) is paired with the
first later defender win (B).  A row waits until its B comes, so no match is lost;
each location holds the attacker wins since its last defender win.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.sources.battles import battles

#: Ends a finite run; no other battle takes place there.  The payload is a valid battle.
CLOSING_BATTLE = (-1, '{"location": "<end>", "attack_faction": "a", "defend_faction": "b", "attack_number_of_units": 1, "defend_number_of_units": 1, '
                      '"winner": 1, "ets": "2200-01-01 00:00:00.000", "its": "2200-01-01 00:00:00.000"}')
OUTPUT = "location string, a_seq long, b_seq long, b_its timestamp"
STATE = "pending_seq array<long>, pending_us array<long>, buf_seq array<long>, buf_us array<long>, buf_winner array<int>"


def battle_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema("seq long, payload string").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _step():
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (loc,) = key
        if state.exists:
            p_seq, p_us, b_seq, b_us, b_win = state.get
        else:
            p_seq, p_us, b_seq, b_us, b_win = [], [], [], [], []
        frames = [pd.DataFrame({"seq": list(b_seq), "us": list(b_us), "winner": list(b_win)})]
        for pdf in batches:
            frames.append(pd.DataFrame({"seq": pdf["seq"], "us": pd.to_datetime(pdf["its"], utc=True).astype("int64") // 1000,
                                        "winner": pdf["winner"]}))
        rows = pd.concat(frames, ignore_index=True)
        wm = state.getCurrentWatermarkMs() * 1000
        ready = rows[rows["us"] <= wm].sort_values(["us", "seq"], kind="mergesort")
        waiting = rows[rows["us"] > wm]
        pend = list(zip(p_seq, p_us))
        out = []
        for seq, us, win in zip(ready["seq"], ready["us"], ready["winner"]):
            if win == 1:
                pend.append((int(seq), int(us)))
            elif win == 2 and pend:
                out.extend((loc, a, int(seq), int(us)) for a, _ in pend)
                pend = []
        state.update(([a for a, _ in pend], [u for _, u in pend], [int(x) for x in waiting["seq"]],
                      [int(x) for x in waiting["us"]], [int(x) for x in waiting["winner"]]))
        if len(waiting):
            state.setTimeoutTimestamp(int(waiting["us"].min()) // 1000 + 1)
        if out:
            yield pd.DataFrame({"location": [o[0] for o in out], "a_seq": [o[1] for o in out],
                                "b_seq": [o[2] for o in out], "b_its": pd.to_datetime([o[3] for o in out], unit="us")})

    return step


def start_followed_by_next(stream: DataFrame, out: str, checkpoint: str, delay: str = "10 seconds",
                           available_now: bool = True) -> StreamingQuery:
    """Decode payloads, keep valid located battles and append (location, a_seq, b_seq) matches."""
    ok = battles(stream).where(F.col("location").isNotNull()).select("location", "seq", "its", "winner")
    matches = (ok.withWatermark("its", delay).groupBy("location")
               .applyInPandasWithState(_step(), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout))
    writer = matches.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
