"""Jobs over battle result payloads: ingest, filters, batches, windows and patterns.

Arrival order is (its, seq).  Ordered scans are chunked by a time bucket of
``its`` (``BUCKET_S`` seconds), which is monotone in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scans import time_bucket
from tessera.operators import patterns, windows
from tessera.session import ensure_utc, scratch_path
from tessera.sources.battles import battles as ok_battles, decode_battles
from tessera.sources.sinks import write_validated
from tessera.sources.tables import read_table, stream_table

ORDER = ["its", "seq"]
BUCKET_S = 60.0
BATTLE_COLS = ["seq", "location", "attack_faction", "defend_faction", "attack_units", "defend_units",
               "winner", "ets", "its"]


def _battles(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return ok_battles(read_table(spark, data_dir, "battles"))


def _bucket():
    return time_bucket("its", BUCKET_S)


def battle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every payload; valid events and quarantined payloads go to separate tables."""
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "battles")
    decoded = decode_battles(raw, keep=("payload",))
    out = scratch_path(spark, "battles")
    write_validated(decoded, f"{out}/events", f"{out}/quarantine", good_cols=[*BATTLE_COLS, "status"],
                    raw_cols=["seq", "payload"])
    good = spark.read.parquet(f"{out}/events")
    bad = spark.read.parquet(f"{out}/quarantine").select(
        "seq", *[F.lit(None).cast(good.schema[c].dataType).alias(c) for c in BATTLE_COLS[1:]], "status")
    return good.unionByName(bad)


def faction_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of every faction against every other, seen from both sides; a battle without a valid winner is an error."""
    ensure_utc(spark)
    met = (decode_battles(read_table(spark, data_dir, "battles"), filled=("ok", "bad_winner"))
           .where(F.col("status").isin("ok", "bad_winner") & (F.col("attack_faction") != F.col("defend_faction"))))

    def side(own: str, other: str, role: int):
        return F.struct(F.col(f"{own}_faction").alias("faction"), F.col(f"{other}_faction").alias("opponent"), (F.col("winner") == role).alias("won"),
                        F.col(f"{own}_units").alias("units"), F.col(f"{other}_units").alias("opponent_units"), (F.col("status") == "ok").alias("ok"))

    sides = met.select(F.inline(F.array(side("attack", "defend", 1), side("defend", "attack", 2))))
    return sides.groupBy("faction", "opponent").agg(
        F.count(F.lit(1)).alias("battles"), F.count_if(F.col("ok") & F.col("won")).alias("wins"), F.count_if(~F.col("ok")).alias("errors"),
        F.avg(F.when(F.col("ok"), F.col("units"))).alias("mean_units"), F.avg(F.when(F.col("ok"), F.col("opponent_units"))).alias("mean_opponent_units"))


def underdog_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _battles(spark, data_dir)
    cond = (((F.col("attack_units") < F.col("defend_units")) & (F.col("winner") == 1))
            | ((F.col("defend_units") < F.col("attack_units")) & (F.col("winner") == 2)))
    return b.where(cond).select(*BATTLE_COLS)


def attack_units_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.batch_leaderboard(_battles(spark, data_dir), "its", 10, "attack_faction", "attack_units")


def weak_attacker_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    wins = _battles(spark, data_dir).where(F.col("winner") == 1)
    return windows.below_batch_mean(wins, "its", 10, "attack_units", 10, "avg_atk_unit").select(
        "seq", "batch_start", "avg_atk_unit", "attack_faction", "attack_units")


def trailing_battle_window(spark: SparkSession, data_dir: str) -> DataFrame:
    d = windows.trailing_interval(_battles(spark, data_dir), "its", "seq", 3, "attack_units", BUCKET_S)
    return d.select("seq", F.col("rows_in_window").alias("battles_in_window"),
                    F.col("sum_in_window").cast("bigint").alias("attack_units_in_window"))


def _units_of(faction: str):
    return (F.when(F.col("attack_faction") == faction, F.col("attack_units")).otherwise(0)
            + F.when(F.col("defend_faction") == faction, F.col("defend_units")).otherwise(0))


def last10_faction_units(spark: SparkSession, data_dir: str) -> DataFrame:
    d = windows.last_n_sums(_battles(spark, data_dir), ORDER, _bucket(), 10,
                            {"units_of_iron_crown": _units_of("Iron Crown"),
                             "units_of_ash_horde": _units_of("Ash Horde")})
    return d.select("seq", "units_of_iron_crown", "units_of_ash_horde")


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return _battles(spark, data_dir).where(F.col("location").isNotNull())


def _a():
    return F.col("winner") == 1


def _b():
    return F.col("winner") == 2


def _pairs(df: DataFrame) -> DataFrame:
    return df.select("location", F.col("a_id").alias("a_seq"), F.col("b_id").alias("b_seq"))


def followed_by_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(patterns.followed_by_all(_located(spark, data_dir), "location", ORDER, _a(), _b(), "its", 30))


def followed_by_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(patterns.followed_by_next(_located(spark, data_dir), "location", ORDER, _bucket(), _a(), _b()))


def followed_by_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(patterns.followed_by_disjoint(_located(spark, data_dir), "location", ORDER, _bucket(), _a(), _b()))


def first_followed_by_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(patterns.first_followed_by_all(_located(spark, data_dir), "location", ORDER, _a(), _b()))


def followed_by_unless(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(patterns.followed_by_unless(_located(spark, data_dir), "location", ORDER, _bucket(),
                                              F.col("attack_units") > 100, F.col("attack_units") < 20))


def _wins(faction: str):
    return (((F.col("attack_faction") == faction) & (F.col("winner") == 1))
            | ((F.col("defend_faction") == faction) & (F.col("winner") == 2)))


def winning_streaks_until(spark: SparkSession, data_dir: str) -> DataFrame:
    d = patterns.repeat_until(_battles(spark, data_dir), ORDER, _bucket(), _wins("Iron Crown"),
                              _wins("Ash Horde"), 3, "ets")
    return d.select(F.col("end_id").alias("end_seq"), "ets1", "ets2", "ets3")


def attack_defend_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    d = patterns.correlated_sequence(_battles(spark, data_dir), ORDER, _bucket(), "attack_faction",
                                     "defend_faction", ["A", "D", "D"], "ets")
    return d.select(F.col("first_id").alias("seq1"), F.col("ets_first").alias("ets1"),
                    F.col("ets_last").alias("ets4"), F.col("entity").alias("faction_name"))


def falling_defender_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    d = patterns.monotone_runs(_battles(spark, data_dir).where(F.col("defend_faction").isNotNull()),
                               "defend_faction", ORDER, _bucket(), F.col("winner") == 2, "defend_units", 3, "ets")
    return d.select("defend_faction", F.col("first_id").alias("first_seq"), "ets1", "ets2", "ets3", "run_length")


_OK_SQL = r"""
WITH j AS (SELECT seq, try_cast(payload AS JSON) AS p FROM battles),
ok AS (
  SELECT seq,
    CASE WHEN json_type(p, '$.location') = 'VARCHAR' THEN p->>'$.location' END AS location,
    p->>'$.attack_faction' AS attack_faction, p->>'$.defend_faction' AS defend_faction,
    CAST(p->>'$.attack_number_of_units' AS INTEGER) AS attack_units,
    CAST(p->>'$.defend_number_of_units' AS INTEGER) AS defend_units,
    CAST(p->>'$.winner' AS INTEGER) AS winner,
    strptime(p->>'$.ets', '%Y-%m-%d %H:%M:%S.%g') AS ets, strptime(p->>'$.its', '%Y-%m-%d %H:%M:%S.%g') AS its
  FROM j
  WHERE json_type(p) = 'OBJECT'
    AND json_type(p, '$.attack_faction') = 'VARCHAR' AND json_type(p, '$.defend_faction') = 'VARCHAR'
    AND json_type(p, '$.attack_number_of_units') IN ('BIGINT', 'UBIGINT')
    AND json_type(p, '$.defend_number_of_units') IN ('BIGINT', 'UBIGINT')
    AND json_type(p, '$.winner') IN ('BIGINT', 'UBIGINT')
    AND json_type(p, '$.ets') = 'VARCHAR' AND json_type(p, '$.its') = 'VARCHAR'
    AND CAST(p->>'$.winner' AS INTEGER) IN (1, 2)
)"""

UNDERDOG_WINS_SQL = _OK_SQL + """
SELECT * FROM ok WHERE (attack_units < defend_units AND winner = 1) OR (defend_units < attack_units AND winner = 2)
"""

ATTACK_UNITS_LEADERBOARD_SQL = _OK_SQL + """
, g AS (
  SELECT make_timestamp(CAST(floor(epoch_us(its) / 10000000) AS BIGINT) * 10000000) AS batch_start,
         attack_faction, sum(attack_units) AS units FROM ok GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY units DESC, attack_faction) AS INTEGER) AS rank FROM g
"""

WEAK_ATTACKER_WINS_SQL = _OK_SQL + """
, w AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(its) / 10000000) AS BIGINT) * 10000000) AS batch_start FROM ok WHERE winner = 1
), m AS (SELECT *, avg(attack_units) OVER (PARTITION BY batch_start) AS avg_atk_unit FROM w)
SELECT seq, batch_start, avg_atk_unit, attack_faction, attack_units FROM m WHERE attack_units + 10 <= avg_atk_unit
"""

TRAILING_BATTLE_WINDOW_SQL = _OK_SQL + """
SELECT b.seq, count(*) AS battles_in_window, sum(o.attack_units) AS attack_units_in_window
FROM ok b JOIN ok o ON o.its <= b.its AND o.its > b.its - INTERVAL 3 SECOND
GROUP BY b.seq
"""

LAST10_FACTION_UNITS_SQL = _OK_SQL + """
SELECT seq,
  sum(CASE WHEN attack_faction = 'Iron Crown' THEN attack_units ELSE 0 END
      + CASE WHEN defend_faction = 'Iron Crown' THEN defend_units ELSE 0 END)
      OVER (ORDER BY its, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS units_of_iron_crown,
  sum(CASE WHEN attack_faction = 'Ash Horde' THEN attack_units ELSE 0 END
      + CASE WHEN defend_faction = 'Ash Horde' THEN defend_units ELSE 0 END)
      OVER (ORDER BY its, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS units_of_ash_horde
FROM ok
"""

FOLLOWED_BY_ALL_SQL = _OK_SQL + """
SELECT a.location, a.seq AS a_seq, b.seq AS b_seq FROM ok a JOIN ok b ON a.location = b.location
WHERE a.winner = 1 AND b.winner = 2 AND (b.its, b.seq) > (a.its, a.seq) AND b.its - a.its <= INTERVAL 30 SECOND
"""

FOLLOWED_BY_NEXT_SQL = _OK_SQL + """
, a AS (SELECT * FROM ok WHERE location IS NOT NULL)
SELECT x.location, x.seq AS a_seq, arg_min(y.seq, (y.its, y.seq)) AS b_seq
FROM a x JOIN a y ON x.location = y.location AND (y.its, y.seq) > (x.its, x.seq)
WHERE x.winner = 1 AND y.winner = 2 GROUP BY x.location, x.seq
"""

FOLLOWED_BY_DISJOINT_SQL = _OK_SQL + """
, a AS (SELECT * FROM ok WHERE location IS NOT NULL),
nx AS (
  SELECT x.location, x.seq AS a_seq, x.its AS a_its, arg_min(y.seq, (y.its, y.seq)) AS b_seq
  FROM a x JOIN a y ON x.location = y.location AND (y.its, y.seq) > (x.its, x.seq)
  WHERE x.winner = 1 AND y.winner = 2 GROUP BY x.location, x.seq, x.its
)
SELECT location, arg_min(a_seq, (a_its, a_seq)) AS a_seq, b_seq FROM nx GROUP BY location, b_seq
"""

FIRST_FOLLOWED_BY_ALL_SQL = _OK_SQL + """
, a AS (SELECT * FROM ok WHERE location IS NOT NULL),
f AS (SELECT location, arg_min(seq, (its, seq)) AS a_seq, min((its, seq)) AS apos FROM a WHERE winner = 1 GROUP BY location)
SELECT f.location, f.a_seq, b.seq AS b_seq FROM f JOIN a b ON b.location = f.location AND (b.its, b.seq) > f.apos
WHERE b.winner = 2
"""

FOLLOWED_BY_UNLESS_SQL = _OK_SQL + """
, a AS (SELECT * FROM ok WHERE location IS NOT NULL),
nx AS (
  SELECT x.location, x.seq AS a_seq, x.its, arg_min(y.seq, (y.its, y.seq)) AS b_seq, min((y.its, y.seq)) AS bpos
  FROM a x JOIN a y ON x.location = y.location AND (y.its, y.seq) > (x.its, x.seq)
  WHERE x.attack_units > 100 AND y.attack_units > 100 GROUP BY x.location, x.seq, x.its
)
SELECT location, a_seq, b_seq FROM nx
WHERE NOT EXISTS (SELECT 1 FROM a s WHERE s.location = nx.location AND s.attack_units < 20
                  AND (s.its, s.seq) > (nx.its, nx.a_seq) AND (s.its, s.seq) < nx.bpos)
"""

WINNING_STREAKS_UNTIL_SQL = _OK_SQL + """
, f AS (
  SELECT *, (attack_faction = 'Iron Crown' AND winner = 1) OR (defend_faction = 'Iron Crown' AND winner = 2) AS w,
            (attack_faction = 'Ash Horde' AND winner = 1) OR (defend_faction = 'Ash Horde' AND winner = 2) AS t
  FROM ok
), s AS (
  SELECT *, coalesce(sum(CASE WHEN t THEN 1 ELSE 0 END) OVER (ORDER BY its, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM f
), wins AS (
  SELECT seg, ets, row_number() OVER (PARTITION BY seg ORDER BY its, seq) AS k FROM s WHERE w
), firsts AS (
  SELECT seg, max(CASE WHEN k = 1 THEN ets END) AS ets1, max(CASE WHEN k = 2 THEN ets END) AS ets2,
         max(CASE WHEN k = 3 THEN ets END) AS ets3 FROM wins WHERE k <= 3 GROUP BY seg HAVING count(*) = 3
)
SELECT s.seq AS end_seq, ets1, ets2, ets3 FROM s JOIN firsts USING (seg) WHERE s.t
"""

ATTACK_DEFEND_SEQUENCES_SQL = _OK_SQL + """
, r AS (
  SELECT seq, its, ets, attack_faction AS entity, CASE WHEN attack_faction = defend_faction THEN 'B' ELSE 'A' END AS role FROM ok
  UNION ALL
  SELECT seq, its, ets, defend_faction, 'D' FROM ok WHERE attack_faction <> defend_faction
), l AS (
  SELECT *, lead(role, 1) OVER w AS r1, lead(role, 2) OVER w AS r2, lead(role, 3) OVER w AS r3, lead(ets, 3) OVER w AS e3
  FROM r WINDOW w AS (PARTITION BY entity ORDER BY its, seq)
)
SELECT seq AS seq1, ets AS ets1, e3 AS ets4, entity AS faction_name FROM l
WHERE role IN ('A', 'B') AND r1 = 'A' AND r2 = 'D' AND r3 = 'D'
"""

FALLING_DEFENDER_STREAKS_SQL = _OK_SQL + """
, d AS (
  SELECT *, lag(winner) OVER w AS pw, lag(defend_units) OVER w AS pu FROM ok WINDOW w AS (PARTITION BY defend_faction ORDER BY its, seq)
), c AS (
  SELECT *, winner = 2 AND coalesce(pw = 2 AND defend_units < pu, false) AS cont FROM d
), r AS (
  SELECT *, sum(CASE WHEN NOT cont THEN 1 ELSE 0 END) OVER (PARTITION BY defend_faction ORDER BY its, seq) AS run,
         row_number() OVER (PARTITION BY defend_faction ORDER BY its, seq) AS i
  FROM c WHERE winner = 2
), g AS (
  SELECT defend_faction, run, arg_min(seq, i) AS first_seq, arg_min(ets, i) AS ets1, arg_max(ets, i) AS ets3,
         min(i) AS i0, count(*) AS run_length FROM r GROUP BY ALL
)
SELECT g.defend_faction, first_seq, ets1, r.ets AS ets2, ets3, CAST(run_length AS INTEGER) AS run_length
FROM g JOIN r ON r.defend_faction = g.defend_faction AND r.run = g.run AND r.i = g.i0 + 1
WHERE run_length >= 3
"""


def battle_patterns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous next-defender-win matcher over the stored battles and read its output."""
    from tessera.streaming.battles import CLOSING_BATTLE, OUTPUT, start_followed_by_next
    from tessera.streaming.closing import closable, run_to_end
    ensure_utc(spark)
    out = scratch_path(spark, "battle-patterns")
    events = closable(stream_table(spark, data_dir, "battles", "seq long, payload string"), f"{out}/closing")
    run_to_end(spark, lambda: start_followed_by_next(events, f"{out}/matches", f"{out}/checkpoint"), f"{out}/closing", CLOSING_BATTLE, "seq long, payload string")
    return spark.read.schema(OUTPUT).parquet(f"{out}/matches")
