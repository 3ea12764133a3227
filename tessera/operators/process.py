"""Process mining over clean event logs (``case_id``, ``position``, ``activity``, ``ts``, ...).

Per-case work uses windows partitioned by case, which are many and short.
Log-wide figures are aggregates; totals reach other rows through one-row
cross joins, whose size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import rank_by_count


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def log_summary(events: DataFrame) -> DataFrame:
    return events.agg(
        F.count_distinct("case_id").alias("n_cases"), F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("activity").alias("n_activities"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts")).withColumn("mean_events_per_case", F.col("n_events") / F.col("n_cases"))


def activity_frequencies(events: DataFrame) -> DataFrame:
    total = events.agg(F.count(F.lit(1)).alias("_all"))
    per = events.groupBy("activity").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("case_id").alias("cases"),
                                         F.count_distinct("resource").alias("resources"))
    return per.crossJoin(F.broadcast(total)).select(
        "activity", "events", "cases", (F.col("events") / F.col("_all")).alias("share"), "resources")


def case_endpoints(events: DataFrame) -> DataFrame:
    """First and last event of each case (least and greatest position)."""
    return events.groupBy("case_id").agg(
        F.min_by(F.struct("activity", "resource"), "position").alias("first"),
        F.max_by(F.struct("activity", "resource"), "position").alias("last"))


def start_end_activities(events: DataFrame) -> DataFrame:
    ends = case_endpoints(events)
    starts = ends.select(F.col("first.activity").alias("activity"), F.lit(1).alias("s"), F.lit(0).alias("e"),
                         F.col("first.resource").alias("r"))
    closes = ends.select(F.col("last.activity").alias("activity"), F.lit(0).alias("s"), F.lit(1).alias("e"),
                         F.lit(None).cast("string").alias("r"))
    return (starts.unionByName(closes).groupBy("activity")
            .agg(F.sum("s").cast("bigint").alias("start_cases"), F.sum("e").cast("bigint").alias("end_cases"),
                 F.count_distinct("r").alias("start_resources")))


def case_stats(events: DataFrame, counted_activity: str = "request_documents") -> DataFrame:
    return events.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        _seconds(F.max("ts"), F.min("ts")).alias("duration_s"),
        F.count_if(F.col("activity") == counted_activity).alias("n_requests"),
        F.min("channel").alias("channel"))


def time_since_case_start(events: DataFrame) -> DataFrame:
    start = F.min("ts").over(Window.partitionBy("case_id"))
    return (events.withColumn("_off", _seconds(F.col("ts"), start)).groupBy("activity")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("_off").alias("mean_s"),
                 F.min("_off").alias("min_s"), F.max("_off").alias("max_s")))


def longest_cases(events: DataFrame, k: int = 5) -> DataFrame:
    """All events of the k cases with most events (ties: longer duration, then case_id)."""
    stats = case_stats(events)
    top = (stats.orderBy(F.col("n_events").desc(), F.col("duration_s").desc(), F.col("case_id").asc()).limit(k)
           .withColumn("case_rank", F.row_number().over(
               Window.orderBy(F.col("n_events").desc(), F.col("duration_s").desc(), F.col("case_id").asc())).cast("int"))
           .select("case_id", "case_rank"))
    return events.join(F.broadcast(top), "case_id").select(
        "case_id", "case_rank", "position", "event_index", "activity", "ts", "resource")


def event_distribution(events: DataFrame) -> DataFrame:
    month = events.groupBy(F.date_format("ts", "yyyy-MM").alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    day = events.groupBy((F.weekday("ts") + 1).cast("string").alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    return (month.select(F.lit("month").alias("grain"), "bucket", "events")
            .unionByName(day.select(F.lit("weekday").alias("grain"), "bucket", "events")))


def case_variants(events: DataFrame, complete_only: bool = True) -> DataFrame:
    """Per case: its activity sequence ordered by (ts, event_index)."""
    d = events.where(F.col("lifecycle") == "complete") if complete_only else events
    seq = F.array_sort(F.collect_list(F.struct("ts", "event_index", "activity")))
    return d.groupBy("case_id").agg(F.transform(seq, lambda e: e["activity"]).alias("variant"))


def variants(events: DataFrame) -> DataFrame:
    per_case = case_variants(events)
    counts = per_case.groupBy("variant").agg(F.count(F.lit(1)).alias("cases"))
    total = counts.agg(F.sum("cases").alias("_all"))
    counts = counts.crossJoin(F.broadcast(total)).withColumn("share", F.col("cases") / F.col("_all")).drop("_all")
    return rank_by_count(counts, "cases").select("variant", "cases", "share", "rank")


def top_variant_cases(events: DataFrame, k: int = 10) -> DataFrame:
    per_case = case_variants(events)
    counts = per_case.groupBy("variant").agg(F.count(F.lit(1)).alias("cases"))
    order = [F.col("cases").desc(), F.array_join("variant", ",").asc()]
    top = counts.orderBy(*order).limit(k).withColumn(
        "variant_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    coverage = top.agg(F.sum("cases").alias("_kept")).crossJoin(counts.agg(F.sum("cases").alias("_all")))
    kept = per_case.join(F.broadcast(top.select("variant", "variant_rank")), "variant")
    return kept.crossJoin(F.broadcast(coverage)).select(
        "case_id", "variant_rank", (F.col("_kept") / F.col("_all")).alias("coverage"))


def filter_by_endpoints(events: DataFrame, starts: list[str], ends: list[str]) -> DataFrame:
    ep = case_endpoints(events).where(F.col("first.activity").isin(starts) & F.col("last.activity").isin(ends))
    return events.join(ep.select("case_id"), "case_id", "left_semi").select(
        "case_id", "event_index", "position", "activity", "ts")


def _next_in_case(events: DataFrame, cols: list[str], steps: int = 1) -> DataFrame:
    w = Window.partitionBy("case_id").orderBy("position")
    d = events
    for s in range(1, steps + 1):
        for c in cols:
            d = d.withColumn(f"{c}_{s}", F.lead(c, s).over(w))
    return d


def handover_network(events: DataFrame) -> DataFrame:
    d = _next_in_case(events, ["resource"]).where(F.col("resource").isNotNull() & F.col("resource_1").isNotNull())
    edges = d.groupBy(F.col("resource").alias("src"), F.col("resource_1").alias("dst")).agg(
        F.count(F.lit(1)).alias("handovers"))
    total = edges.agg(F.sum("handovers").alias("_all"))
    return edges.crossJoin(F.broadcast(total)).withColumn("share", F.col("handovers") / F.col("_all")).drop("_all")


def subcontracting_network(events: DataFrame) -> DataFrame:
    d = _next_in_case(events, ["resource"], 2)
    hit = (F.col("resource").isNotNull() & F.col("resource_1").isNotNull() & F.col("resource_2").isNotNull()
           & (F.col("resource") == F.col("resource_2")) & (F.col("resource") != F.col("resource_1")))
    edges = d.where(hit).groupBy(F.col("resource").alias("src"), F.col("resource_1").alias("dst")).agg(
        F.count(F.lit(1)).alias("times"))
    total = edges.agg(F.sum("times").alias("_all"))
    return edges.crossJoin(F.broadcast(total)).withColumn("share", F.col("times") / F.col("_all")).drop("_all")


def directly_follows(events: DataFrame) -> DataFrame:
    d = _next_in_case(events, ["activity", "ts"])
    steps = d.where(F.col("activity_1").isNotNull()).select(
        F.col("activity").alias("from_activity"), F.col("activity_1").alias("to_activity"),
        _seconds(F.col("ts_1"), F.col("ts")).alias("wait"))
    ep = case_endpoints(events)
    starts = ep.select(F.lit("<start>").alias("from_activity"), F.col("first.activity").alias("to_activity"),
                       F.lit(None).cast("double").alias("wait"))
    ends = ep.select(F.col("last.activity").alias("from_activity"), F.lit("<end>").alias("to_activity"),
                     F.lit(None).cast("double").alias("wait"))
    return (steps.unionByName(starts).unionByName(ends).groupBy("from_activity", "to_activity")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("wait").alias("mean_wait_s")))


def footprint(events: DataFrame) -> DataFrame:
    """Alpha footprint over complete events ordered by (ts, event_index): ->, <-, || or #."""
    d = events.where(F.col("lifecycle") == "complete")
    w = Window.partitionBy("case_id").orderBy("ts", "event_index")
    follows = (d.withColumn("_nx", F.lead("activity").over(w)).where(F.col("_nx").isNotNull())
               .select(F.col("activity").alias("a"), F.col("_nx").alias("b")).distinct())
    acts = d.select("activity").distinct()
    pairs = acts.select(F.col("activity").alias("a")).crossJoin(acts.select(F.col("activity").alias("b")))
    fwd = follows.withColumn("_f", F.lit(True))
    back = follows.select(F.col("b").alias("a"), F.col("a").alias("b")).withColumn("_r", F.lit(True))
    j = pairs.join(fwd, ["a", "b"], "left").join(back, ["a", "b"], "left")
    f, r = F.coalesce(F.col("_f"), F.lit(False)), F.coalesce(F.col("_r"), F.lit(False))
    rel = F.when(f & r, "||").when(f, "->").when(r, "<-").otherwise("#")
    return j.select("a", "b", rel.alias("relation"))


def resource_outcomes(events: DataFrame, activity: str = "decide") -> DataFrame:
    d = events.where((F.col("activity") == activity) & F.col("resource").isNotNull() & F.col("result").isNotNull())
    c = d.groupBy("resource", "result").agg(F.count(F.lit(1)).alias("events"))
    return c.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("resource")))


def decision_points(events: DataFrame, activity: str = "decide") -> DataFrame:
    """Each decision event with a next event: case attributes, last known fee, result and branch."""
    w = Window.partitionBy("case_id").orderBy("position")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = (events.withColumn("fee", F.last("amount", ignorenulls=True).over(before))
         .withColumn("branch", F.lead("activity").over(w)))
    return d.where((F.col("activity") == activity) & F.col("branch").isNotNull()).select(
        "case_id", "position", "channel", "applicant_type", "fee", "result", "branch")
