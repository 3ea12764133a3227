"""Jobs over the permit-application event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.graph import connected_components
from tessera.operators import alignment, process
from tessera.session import cut_lineage, ensure_utc, scratch_path
from tessera.sources.event_log import clean_event_log
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table
from tessera.sources.xes import EVENT_SCHEMA, parse_documents


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return clean_event_log(read_table(spark, data_dir, "event_log"))


def event_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean event table, partitioned for case-wise reads, and read it back."""
    out = scratch_path(spark, "event-log")
    write_table(_events(spark, data_dir).repartition("case_id").sortWithinPartitions("case_id", "position"), out)
    return spark.read.parquet(out)


def log_summary(spark, data_dir):
    return process.log_summary(_events(spark, data_dir))


def activity_frequencies(spark, data_dir):
    return process.activity_frequencies(_events(spark, data_dir))


def start_end_activities(spark, data_dir):
    return process.start_end_activities(_events(spark, data_dir))


def case_stats(spark, data_dir):
    return process.case_stats(_events(spark, data_dir))


def time_since_case_start(spark, data_dir):
    return process.time_since_case_start(_events(spark, data_dir))


def longest_cases(spark, data_dir):
    return process.longest_cases(_events(spark, data_dir), 5)


def event_distribution(spark, data_dir):
    return process.event_distribution(_events(spark, data_dir))


def variants(spark, data_dir):
    return process.variants(_events(spark, data_dir))


def top_variant_cases(spark, data_dir):
    return process.top_variant_cases(_events(spark, data_dir), 10)


def filter_by_endpoints(spark, data_dir):
    return process.filter_by_endpoints(_events(spark, data_dir), ["submit_application", "submit_online"],
                                       ["issue_permit", "notify_applicant"])


def handover_network(spark, data_dir):
    return process.handover_network(_events(spark, data_dir))


def subcontracting_network(spark, data_dir):
    return process.subcontracting_network(_events(spark, data_dir))


def directly_follows(spark, data_dir):
    return process.directly_follows(_events(spark, data_dir))


def alpha_footprint(spark, data_dir):
    return process.footprint(_events(spark, data_dir))


def resource_outcomes(spark, data_dir):
    return process.resource_outcomes(_events(spark, data_dir))


def decision_point_table(spark, data_dir):
    return process.decision_points(_events(spark, data_dir))


def resource_roles(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Activities linked by weighted Jaccard similarity of their resource profiles, grouped into roles.

    sum(max) = total(a) + total(b) - sum(min), so only resources shared by two
    activities are joined.
    """
    ev = _events(spark, data_dir).where(F.col("resource").isNotNull())
    prof = ev.groupBy("activity", "resource").agg(F.count(F.lit(1)).alias("n"))
    totals = prof.groupBy("activity").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("resources"))
    a, b = prof.alias("a"), prof.alias("b")
    shared = (a.join(b, (F.col("a.resource") == F.col("b.resource")) & (F.col("a.activity") < F.col("b.activity")))
              .groupBy(F.col("a.activity").alias("src"), F.col("b.activity").alias("dst"))
              .agg(F.sum(F.least("a.n", "b.n")).alias("mins")))
    ta, tb = totals.select(F.col("activity").alias("src"), F.col("total").alias("ta")), \
        totals.select(F.col("activity").alias("dst"), F.col("total").alias("tb"))
    links = (shared.join(ta, "src").join(tb, "dst")
             .where(F.col("mins") / (F.col("ta") + F.col("tb") - F.col("mins")) >= threshold)
             .select("src", "dst"))
    comp = connected_components(totals.select(F.col("activity").alias("id")), links)
    return (totals.join(comp.select(F.col("id").alias("activity"), F.col("label").alias("role")), "activity")
            .select("activity", "role", "resources"))


_EV_SQL = """
WITH d AS (SELECT DISTINCT * FROM event_log WHERE ts IS NOT NULL),
ev AS (
  SELECT case_id, event_index, lower(trim(activity, ' ')) AS activity, ts, resource, lifecycle, result, amount,
         channel, applicant_type,
         CAST(row_number() OVER (PARTITION BY case_id ORDER BY ts, event_index) AS INTEGER) AS position
  FROM d
)"""

EVENT_LOG_CLEAN_SQL = _EV_SQL + """
SELECT case_id, event_index, position, activity, ts, resource, lifecycle, result, amount, channel, applicant_type FROM ev
"""

LOG_SUMMARY_SQL = _EV_SQL + """
SELECT count(DISTINCT case_id) AS n_cases, count(*) AS n_events, count(DISTINCT activity) AS n_activities,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) / count(DISTINCT case_id) AS mean_events_per_case FROM ev
"""

ACTIVITY_FREQUENCIES_SQL = _EV_SQL + """
SELECT activity, count(*) AS events, count(DISTINCT case_id) AS cases, count(*) / (SELECT count(*) FROM ev) AS share,
       count(DISTINCT resource) AS resources FROM ev GROUP BY activity
"""

START_END_ACTIVITIES_SQL = _EV_SQL + """
, f AS (SELECT case_id, arg_min(activity, position) AS fa, arg_min(resource, position) AS fr,
               arg_max(activity, position) AS la FROM ev GROUP BY case_id),
acts AS (SELECT fa AS activity FROM f UNION SELECT la FROM f)
SELECT activity, (SELECT count(*) FROM f WHERE fa = activity) AS start_cases,
       (SELECT count(*) FROM f WHERE la = activity) AS end_cases,
       (SELECT count(DISTINCT fr) FROM f WHERE fa = activity) AS start_resources
FROM acts
"""

CASE_STATS_SQL = _EV_SQL + """
SELECT case_id, count(*) AS n_events, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
       count(*) FILTER (WHERE activity = 'request_documents') AS n_requests, min(channel) AS channel
FROM ev GROUP BY case_id
"""

TIME_SINCE_CASE_START_SQL = _EV_SQL + """
, o AS (SELECT activity, (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY case_id))) / 1e6 AS off FROM ev)
SELECT activity, count(*) AS events, avg(off) AS mean_s, min(off) AS min_s, max(off) AS max_s FROM o GROUP BY activity
"""

LONGEST_CASES_SQL = _EV_SQL + """
, s AS (SELECT case_id, count(*) AS n, epoch_us(max(ts)) - epoch_us(min(ts)) AS dur FROM ev GROUP BY case_id),
r AS (SELECT case_id, CAST(row_number() OVER (ORDER BY n DESC, dur DESC, case_id) AS INTEGER) AS case_rank FROM s)
SELECT ev.case_id, case_rank, position, event_index, activity, ts, resource FROM ev JOIN r USING (case_id)
WHERE case_rank <= 5
"""

EVENT_DISTRIBUTION_SQL = _EV_SQL + """
SELECT 'month' AS grain, strftime(ts, '%Y-%m') AS bucket, count(*) AS events FROM ev GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(ts) AS VARCHAR), count(*) FROM ev GROUP BY 2
"""

VARIANTS_SQL = _EV_SQL + """
, v AS (SELECT case_id, list(activity ORDER BY ts, event_index) AS variant FROM ev WHERE lifecycle = 'complete' GROUP BY case_id),
c AS (SELECT variant, count(*) AS cases FROM v GROUP BY variant)
SELECT variant, cases, cases / sum(cases) OVER () AS share, CAST(rank() OVER (ORDER BY cases DESC) AS INTEGER) AS rank FROM c
"""

TOP_VARIANT_CASES_SQL = _EV_SQL + """
, v AS (SELECT case_id, list(activity ORDER BY ts, event_index) AS variant FROM ev WHERE lifecycle = 'complete' GROUP BY case_id),
c AS (SELECT variant, count(*) AS cases, row_number() OVER (ORDER BY count(*) DESC, array_to_string(variant, ',')) AS rk
      FROM v GROUP BY variant)
SELECT case_id, CAST(rk AS INTEGER) AS variant_rank,
       (SELECT sum(cases) FROM c WHERE rk <= 10) / (SELECT sum(cases) FROM c) AS coverage
FROM v JOIN c USING (variant) WHERE rk <= 10
"""

FILTER_BY_ENDPOINTS_SQL = _EV_SQL + """
, f AS (SELECT case_id, arg_min(activity, position) AS fa, arg_max(activity, position) AS la FROM ev GROUP BY case_id)
SELECT case_id, event_index, position, activity, ts FROM ev JOIN f USING (case_id)
WHERE fa IN ('submit_application', 'submit_online') AND la IN ('issue_permit', 'notify_applicant')
"""

HANDOVER_NETWORK_SQL = _EV_SQL + """
, p AS (SELECT resource AS src, lead(resource) OVER (PARTITION BY case_id ORDER BY position) AS dst FROM ev),
e AS (SELECT src, dst, count(*) AS handovers FROM p WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL)
SELECT src, dst, handovers, handovers / sum(handovers) OVER () AS share FROM e
"""

SUBCONTRACTING_NETWORK_SQL = _EV_SQL + """
, p AS (SELECT resource AS a, lead(resource) OVER w AS b, lead(resource, 2) OVER w AS c FROM ev
        WINDOW w AS (PARTITION BY case_id ORDER BY position)),
e AS (SELECT a AS src, b AS dst, count(*) AS times FROM p
      WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND a = c AND a <> b GROUP BY ALL)
SELECT src, dst, times, times / sum(times) OVER () AS share FROM e
"""

DIRECTLY_FOLLOWS_SQL = _EV_SQL + """
, p AS (SELECT case_id, position, activity, ts, lead(activity) OVER w AS na, lead(ts) OVER w AS nt,
               lag(activity) OVER w AS pa FROM ev WINDOW w AS (PARTITION BY case_id ORDER BY position)),
s AS (
  SELECT activity AS from_activity, na AS to_activity, (epoch_us(nt) - epoch_us(ts)) / 1e6 AS wait FROM p WHERE na IS NOT NULL
  UNION ALL SELECT '<start>', activity, NULL FROM p WHERE pa IS NULL
  UNION ALL SELECT activity, '<end>', NULL FROM p WHERE na IS NULL
)
SELECT from_activity, to_activity, count(*) AS n, avg(wait) AS mean_wait_s FROM s GROUP BY ALL
"""

ALPHA_FOOTPRINT_SQL = _EV_SQL + """
, c AS (SELECT * FROM ev WHERE lifecycle = 'complete'),
f AS (SELECT DISTINCT activity AS a, lead(activity) OVER (PARTITION BY case_id ORDER BY ts, event_index) AS b FROM c),
acts AS (SELECT DISTINCT activity FROM c)
SELECT x.activity AS a, y.activity AS b,
  CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.a = x.activity AND f.b = y.activity)
        AND EXISTS (SELECT 1 FROM f WHERE f.a = y.activity AND f.b = x.activity) THEN '||'
       WHEN EXISTS (SELECT 1 FROM f WHERE f.a = x.activity AND f.b = y.activity) THEN '->'
       WHEN EXISTS (SELECT 1 FROM f WHERE f.a = y.activity AND f.b = x.activity) THEN '<-' ELSE '#' END AS relation
FROM acts x, acts y
"""

RESOURCE_OUTCOMES_SQL = _EV_SQL + """
, dd AS (SELECT resource, result, count(*) AS events FROM ev
        WHERE activity = 'decide' AND resource IS NOT NULL AND result IS NOT NULL GROUP BY ALL)
SELECT resource, result, events, events / sum(events) OVER (PARTITION BY resource) AS share FROM dd
"""

DECISION_POINT_TABLE_SQL = _EV_SQL + """
, p AS (SELECT *, last(amount IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY position
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fee,
               lead(activity) OVER (PARTITION BY case_id ORDER BY position) AS branch FROM ev)
SELECT case_id, position, channel, applicant_type, fee, result, branch FROM p WHERE activity = 'decide' AND branch IS NOT NULL
"""


def decision_point_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-10 classification tree explaining the branch taken after each decision.

    Channel, applicant type and result are indexed categories; the fee is numeric
    with a sentinel below every fee for a missing one, so missing is its own
    value.  The predicted index maps back to a branch seen in the data.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    t = process.decision_points(_events(spark, data_dir))
    feats = ["channel", "applicant_type", "result"]
    t = (t.withColumn("fee_n", F.coalesce(F.col("fee"), F.lit(-1.0)))
         .withColumn("channel", F.coalesce("channel", F.lit("<none>")))
         .withColumn("applicant_type", F.coalesce("applicant_type", F.lit("<none>")))
         .withColumn("result", F.coalesce("result", F.lit("<none>"))))
    label = StringIndexer(inputCol="branch", outputCol="y", stringOrderType="alphabetAsc").fit(t)
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in feats]
    stages += [VectorAssembler(inputCols=[f"{c}_ix" for c in feats] + ["fee_n"], outputCol="features"), label,
               DecisionTreeClassifier(labelCol="y", maxDepth=10, maxBins=256),
               IndexToString(inputCol="prediction", outputCol="predicted", labels=label.labels)]
    model = Pipeline(stages=stages).fit(t)
    return model.transform(t).select("case_id", "position", "branch", "predicted")


def _relations(spark, data_dir):
    """Log relations and the relations with one-activity loops removed (for the loop-aware variant)."""
    from tessera.operators.discovery import log_relations, one_loops
    ev = _events(spark, data_dir)
    rel = log_relations(ev)
    loops = one_loops(rel)
    return rel, (log_relations(ev, loops) if loops else rel)


def alpha_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the nets found by the alpha algorithm and by its loop-aware variant."""
    from tessera.operators.discovery import alpha_places, places_table
    rel, reduced = _relations(spark, data_dir)
    return places_table(spark, alpha_places(rel, False), "alpha").unionByName(
        places_table(spark, alpha_places(rel, True, reduced), "alpha_plus"))


def token_replay_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every case on the loop-aware alpha net: fitness, missing and remaining tokens, and how often each transition fired."""
    from tessera.operators.discovery import alpha_places, token_replay
    ev = _events(spark, data_dir)
    rel, reduced = _relations(spark, data_dir)
    places = alpha_places(rel, True, reduced)
    return token_replay(process.case_variants(ev), places).select(
        "case_id", "fitness", "produced", "consumed", "missing", "remaining", "transitions")


def inductive_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process tree from the directly-follows graph of complete events."""
    from tessera.operators.discovery import inductive_tree, log_relations
    ev = _events(spark, data_dir).where(F.col("lifecycle") == "complete").cache()
    rel = log_relations(ev)

    def project(activities: set[str]) -> dict:
        cases = ev.where(F.col("activity").isin(*activities)).select("case_id").distinct().count()
        return log_relations(ev, rel["activities"] - activities) | {"cases": cases}

    rows = inductive_tree({"edges": rel["follows"], "starts": rel["starts"], "ends": rel["ends"],
                           "activities": rel["activities"]}, project)
    ev.unpersist()
    return spark.createDataFrame(rows, "node int, parent int, operator string, label string")


def alignment_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment fitness of every case, and log fitness and precision, against the net of the variants that hold 80% of the cases."""
    return alignment.conformance(cut_lineage(process.case_variants(_events(spark, data_dir))))


def process_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitness, precision, generalization and simplicity of the nets of 80% and of 90% of the behaviour."""
    variants = cut_lineage(process.case_variants(_events(spark, data_dir)))
    return alignment.scorecard(variants, 0.8).unionByName(alignment.scorecard(variants, 0.9))


def event_log_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of all readable documents as a table; the names of the others go to a table beside it."""
    ensure_utc(spark)
    out = scratch_path(spark, "event-documents")
    parse_documents(read_table(spark, data_dir, "log_files")).write.partitionBy("readable").parquet(out)
    rows = spark.read.schema(EVENT_SCHEMA).parquet(out)
    rows.where("not readable").select("file_name").write.parquet(f"{out}-unreadable")
    return rows.where("readable").drop("readable")
