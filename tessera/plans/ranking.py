"""Jobs ranking the alternatives table by the criteria table, per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import rank_by_count
from tessera.operators import frontiers, mixture, preference, ranking
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

OBJECTIVES = [("cost", 1.0), ("power", 1.0), ("performance", -1.0), ("rating", -1.0)]
INTERACTIONS = {("performance", "rating"): 1.0, ("cost", "power"): -1.0}


def _alts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.complete_alternatives(read_table(spark, data_dir, "alternatives"))


def _criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "criteria")


def promethee_flows(spark, data_dir):
    return ranking.outranking_flows(_alts(spark, data_dir), _criteria(spark, data_dir)).select(
        "alt_id", "segment", "phi_plus", "phi_minus", "phi_net", "rank")


def promethee_partial_order(spark, data_dir):
    return ranking.partial_order(promethee_flows(spark, data_dir))


def hasse_edges(spark, data_dir):
    p = promethee_partial_order(spark, data_dir).where(F.col("relation") == "P").select("a_id", "b_id", "segment")
    return ranking.transitive_reduction(p)


def electre_credibility(spark, data_dir):
    return ranking.credibility(_alts(spark, data_dir), _criteria(spark, data_dir))


def pareto_fronts(spark, data_dir):
    return frontiers.pareto_fronts(_alts(spark, data_dir), OBJECTIVES)


def crowding_select(spark, data_dir, n: int = 10):
    alts = _alts(spark, data_dir)
    fr = frontiers.pareto_fronts(alts, OBJECTIVES).join(alts.select("alt_id", *[c for c, _ in OBJECTIVES]), "alt_id")
    cr = ranking.crowding(fr, [c for c, _ in OBJECTIVES])
    w = Window.partitionBy("segment").orderBy(F.col("front").asc(), F.col("crowding").desc(), F.col("alt_id").asc())
    return (cr.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
            .select("alt_id", "segment", "front", "crowding", "position"))


def _scored(spark, data_dir):
    alts = ranking.marginal_values(_alts(spark, data_dir))
    w = ranking.weights(_criteria(spark, data_dir))
    return alts, w


def additive_utility(spark, data_dir):
    alts, w = _scored(spark, data_dir)
    scored = alts.withColumn("score", ranking.additive_score(w)).withColumn("_tie", F.round("score", 9))
    return rank_by_count(scored, "_tie", "rank", ["segment"]).select("alt_id", "segment", "score", "rank")


def choquet_score(spark, data_dir):
    alts, w = _scored(spark, data_dir)
    return alts.select("alt_id", ranking.choquet_score(w, INTERACTIONS).alias("score"))


def utility_partial_dependence(spark, data_dir, points: int = 50):
    """Mean additive score with every cost set to each of 50 grid values (grid explode, then aggregate)."""
    alts = _alts(spark, data_dir)
    w = ranking.weights(_criteria(spark, data_dir))
    bounds = alts.agg(F.min("cost").alias("_lo"), F.max("cost").alias("_hi"))
    grid = (spark.range(points).select(F.col("id").cast("int").alias("grid_index")).crossJoin(bounds)
            .select("grid_index", (F.col("_lo") + F.col("grid_index") * (F.col("_hi") - F.col("_lo")) / (points - 1)).alias("g")))
    rows = alts.crossJoin(F.broadcast(grid)).withColumn("cost", F.col("g"))
    means = (ranking.marginal_values(rows).groupBy("grid_index", "g")
             .agg(F.avg(ranking.additive_score(w)).alias("mean_score")))
    first = means.where(F.col("grid_index") == 0).select(F.col("mean_score").alias("_m0"))
    return means.crossJoin(F.broadcast(first)).select(
        "grid_index", F.col("g").alias("cost"), "mean_score", (F.col("mean_score") - F.col("_m0")).alias("centered"))


def utility_shapley(spark, data_dir):
    alts, w = _scored(spark, data_dir)
    total = sum(w.values())
    means = alts.agg(*[F.avg(f"u_{c}").alias(f"m_{c}") for c in w])
    d = alts.crossJoin(F.broadcast(means))
    parts = F.explode(F.array(*[F.struct(F.lit(c).alias("criterion"),
                                         (F.lit(wc / total) * (F.col(f"u_{c}") - F.col(f"m_{c}"))).alias("contribution"))
                                for c, wc in w.items()]))
    return d.select("alt_id", parts.alias("x")).select("alt_id", "x.criterion", "x.contribution")


def _dea_units(spark, data_dir):
    a = read_table(spark, data_dir, "alternatives")
    cond = F.lit(True)
    for c in ["cost", "power", "performance", "rating"]:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return a.where(cond)


def dea_scores(spark, data_dir):
    return frontiers.dea(_dea_units(spark, data_dir), ["cost", "power"], ["performance", "rating"])


def dea_efficiency(spark, data_dir):
    return dea_scores(spark, data_dir).select("alt_id", "segment", "efficiency", "super_efficiency")


def dea_targets(spark, data_dir):
    return frontiers.dea_targets(dea_scores(spark, data_dir), _dea_units(spark, data_dir),
                                 ["cost", "power"], ["performance", "rating"])


def efficiency_distribution(spark, data_dir):
    """Relative efficiency under 81 fixed weight vectors (a fixed grid, broadcast)."""
    units = _dea_units(spark, data_dir)
    steps = [i / 10 for i in range(1, 10)]
    grid = spark.createDataFrame([(a, b) for a in steps for b in steps], "a double, b double")
    ratio = ((F.col("b") * F.col("performance") + (1 - F.col("b")) * F.col("rating"))
             / (F.col("a") * F.col("cost") + (1 - F.col("a")) * F.col("power")))
    r = units.crossJoin(F.broadcast(grid)).withColumn("_r", ratio)
    best = r.groupBy("segment", "a", "b").agg(F.max("_r").alias("_best"))
    e = r.join(best, ["segment", "a", "b"]).withColumn("_e", F.col("_r") / F.col("_best"))
    bucket = F.lit(1)
    for bound in (0.2, 0.4, 0.6, 0.8):  # compared as they are written: 0.6 / 0.2 is below 3 in floating point
        bucket = bucket + (F.col("_e") >= bound).cast("int")
    return e.groupBy("alt_id").agg(*[F.count_if(bucket == i).alias(f"b{i}") for i in range(1, 6)],
                                   F.avg("_e").alias("mean_efficiency"))


def cross_efficiency(spark, data_dir):
    return dea_scores(spark, data_dir).select("alt_id", "segment", "efficiency", "cross_efficiency")


_ALTS_SQL = """
WITH a AS (SELECT * FROM alternatives WHERE cost IS NOT NULL AND performance IS NOT NULL AND power IS NOT NULL AND rating IS NOT NULL),
l AS (
  SELECT alt_id, segment, 'cost' AS criterion, cost AS raw FROM a UNION ALL SELECT alt_id, segment, 'performance', performance FROM a
  UNION ALL SELECT alt_id, segment, 'power', power FROM a UNION ALL SELECT alt_id, segment, 'rating', rating FROM a
),
g AS (SELECT l.*, c.q, c.p, c.v, c.w, CASE WHEN c.direction = 'cost' THEN -raw ELSE raw END AS g FROM l JOIN criteria c USING (criterion)),
pi AS (
  SELECT x.alt_id AS a_id, y.alt_id AS b_id, x.segment,
         sum(x.w * CASE WHEN x.g - y.g <= x.q THEN 0 WHEN x.g - y.g > x.p THEN 1 ELSE (x.g - y.g - x.q) / (x.p - x.q) END)
           / (SELECT sum(w) FROM criteria) AS pi
  FROM g x JOIN g y ON x.segment = y.segment AND x.criterion = y.criterion AND x.alt_id <> y.alt_id
  GROUP BY ALL
),
f AS (
  SELECT a.alt_id, a.segment, coalesce((SELECT sum(pi) FROM pi WHERE a_id = a.alt_id), 0) AS phi_plus,
         coalesce((SELECT sum(pi) FROM pi WHERE b_id = a.alt_id), 0) AS phi_minus FROM a
)"""

PROMETHEE_FLOWS_SQL = _ALTS_SQL + """
SELECT alt_id, segment, phi_plus, phi_minus, phi_plus - phi_minus AS phi_net,
       CAST(rank() OVER (PARTITION BY segment ORDER BY round(phi_plus - phi_minus, 9) DESC) AS INTEGER) AS rank FROM f
"""

PROMETHEE_PARTIAL_ORDER_SQL = _ALTS_SQL + """
, r AS (SELECT alt_id, segment, round(phi_plus, 9) AS fp, round(phi_minus, 9) AS fm FROM f),
pr AS (
  SELECT x.alt_id AS a_id, y.alt_id AS b_id, x.segment,
    CASE WHEN x.fp >= y.fp AND x.fm <= y.fm AND (x.fp > y.fp OR x.fm < y.fm) THEN 'P'
         WHEN x.fp = y.fp AND x.fm = y.fm THEN 'I'
         WHEN NOT (y.fp >= x.fp AND y.fm <= x.fm AND (y.fp > x.fp OR y.fm < x.fm)) THEN 'R' END AS relation
  FROM r x JOIN r y ON x.segment = y.segment AND x.alt_id <> y.alt_id
)
SELECT * FROM pr WHERE relation = 'P' OR (relation IN ('I', 'R') AND a_id < b_id)
"""

HASSE_EDGES_SQL = PROMETHEE_PARTIAL_ORDER_SQL.replace(
    "SELECT * FROM pr WHERE relation = 'P' OR (relation IN ('I', 'R') AND a_id < b_id)",
    """, p AS (SELECT a_id, b_id, segment FROM pr WHERE relation = 'P')
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM p p1 JOIN p p2 ON p1.b_id = p2.a_id
                                  WHERE p1.a_id = p.a_id AND p2.b_id = p.b_id)""")

ELECTRE_CREDIBILITY_SQL = _ALTS_SQL.split(",\npi AS")[0] + """
, pr AS (
  SELECT x.alt_id AS a_id, y.alt_id AS b_id, x.segment, x.criterion, x.w, x.g - y.g AS d, x.q, x.p, x.v
  FROM g x JOIN g y ON x.segment = y.segment AND x.criterion = y.criterion AND x.alt_id <> y.alt_id
), cj AS (
  SELECT *, CASE WHEN d >= -q THEN 1 WHEN d < -p THEN 0 ELSE (p + d) / (p - q) END AS c,
            CASE WHEN d >= -p THEN 0 WHEN d <= -v THEN 1 ELSE (-d - p) / (v - p) END AS dj FROM pr
), cc AS (SELECT a_id, b_id, sum(w * c) / sum(w) AS conc FROM cj GROUP BY a_id, b_id)
SELECT cj.a_id, cj.b_id, any_value(segment) AS segment, any_value(conc) AS concordance,
       any_value(conc) * coalesce(product(CASE WHEN dj > conc THEN (1 - dj) / (1 - conc) ELSE 1 END), 1) AS credibility
FROM cj JOIN cc USING (a_id, b_id) GROUP BY cj.a_id, cj.b_id
"""

_U_SQL = """
WITH a AS (SELECT * FROM alternatives WHERE cost IS NOT NULL AND performance IS NOT NULL AND power IS NOT NULL AND rating IS NOT NULL),
u AS (
  SELECT alt_id, segment,
    CASE WHEN cost <= 300 THEN 1 WHEN cost <= 1200 THEN 1 + (cost - 300) * (-0.6 / 900) WHEN cost <= 3500 THEN 0.4 + (cost - 1200) * (-0.4 / 2300) ELSE 0 END AS u_cost,
    CASE WHEN power <= 50 THEN 1 WHEN power <= 500 THEN 1 - (power - 50) / 450 ELSE 0 END AS u_power,
    CASE WHEN performance <= 0 THEN 0 WHEN performance <= 120 THEN performance * 0.7 / 120 WHEN performance <= 240 THEN 0.7 + (performance - 120) * 0.3 / 120 ELSE 1 END AS u_performance,
    CASE WHEN rating <= 0 THEN 0 WHEN rating <= 100 THEN rating / 100 ELSE 1 END AS u_rating
  FROM a
), w AS (
  SELECT max(w) FILTER (WHERE criterion = 'cost') AS wc, max(w) FILTER (WHERE criterion = 'power') AS wp,
         max(w) FILTER (WHERE criterion = 'performance') AS wf, max(w) FILTER (WHERE criterion = 'rating') AS wr FROM criteria
)"""

ADDITIVE_UTILITY_SQL = _U_SQL + """
, s AS (SELECT alt_id, segment, (wc * u_cost + wp * u_power + wf * u_performance + wr * u_rating) / (wc + wp + wf + wr) AS score FROM u, w)
SELECT alt_id, segment, score, CAST(rank() OVER (PARTITION BY segment ORDER BY round(score, 9) DESC) AS INTEGER) AS rank FROM s
"""

CHOQUET_SCORE_SQL = _U_SQL + """
SELECT alt_id, (wc * u_cost + wp * u_power + wf * u_performance + wr * u_rating
                + least(u_performance, u_rating) - least(u_cost, u_power)) / (wc + wp + wf + wr) AS score FROM u, w
"""

UTILITY_SHAPLEY_SQL = _U_SQL + """
, m AS (SELECT avg(u_cost) AS mc, avg(u_power) AS mp, avg(u_performance) AS mf, avg(u_rating) AS mr FROM u)
SELECT alt_id, 'cost' AS criterion, wc / (wc + wp + wf + wr) * (u_cost - mc) AS contribution FROM u, w, m
UNION ALL SELECT alt_id, 'power', wp / (wc + wp + wf + wr) * (u_power - mp) FROM u, w, m
UNION ALL SELECT alt_id, 'performance', wf / (wc + wp + wf + wr) * (u_performance - mf) FROM u, w, m
UNION ALL SELECT alt_id, 'rating', wr / (wc + wp + wf + wr) * (u_rating - mr) FROM u, w, m
"""

EFFICIENCY_DISTRIBUTION_SQL = """
WITH u AS (SELECT * FROM alternatives WHERE cost > 0 AND power > 0 AND performance > 0 AND rating > 0),
g AS (SELECT x.i / 10 AS a, y.i / 10 AS b FROM range(1, 10) x(i), range(1, 10) y(i)),
r AS (SELECT alt_id, segment, a, b, (b * performance + (1 - b) * rating) / (a * cost + (1 - a) * power) AS r FROM u, g),
e AS (SELECT alt_id, r / max(r) OVER (PARTITION BY segment, a, b) AS e FROM r),
k AS (SELECT alt_id, e, 1 + (e >= 0.2::DOUBLE)::INT + (e >= 0.4::DOUBLE)::INT + (e >= 0.6::DOUBLE)::INT + (e >= 0.8::DOUBLE)::INT AS bk FROM e)
SELECT alt_id, count(*) FILTER (WHERE bk = 1) AS b1, count(*) FILTER (WHERE bk = 2) AS b2, count(*) FILTER (WHERE bk = 3) AS b3,
       count(*) FILTER (WHERE bk = 4) AS b4, count(*) FILTER (WHERE bk = 5) AS b5, avg(e) AS mean_efficiency FROM k GROUP BY alt_id
"""


def electre_distillation(spark, data_dir):
    from tessera.operators.distillation import distill
    return distill(electre_credibility(spark, data_dir))


def electre_consensus_rank(spark, data_dir):
    from tessera.operators.distillation import consensus_rank
    return consensus_rank(electre_distillation(spark, data_dir)).select(
        "alt_id", "segment", "descending", "ascending", "position_sum", "rank")


def rank_svm_weights(spark, data_dir):
    """Criterion weights of a linear SVM trained on differences of consecutively ranked products.

    Products are ranked per segment by the additive utility score.  For a
    linear scoring function, ordering every adjacent pair correctly orders all
    pairs, so only the n - 1 adjacent differences per segment are formed (each
    in both orientations), keeping the training set linear in the table.
    """
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector

    alts, w = _scored(spark, data_dir)
    cols = ["cost", "performance", "power", "rating"]
    scored = alts.withColumn("score", ranking.additive_score(w))
    stats = scored.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    z = scored.crossJoin(F.broadcast(stats)).select(
        "alt_id", "segment", "score",
        F.array(*[(F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}") for c in cols]).alias("z"))
    order = Window.partitionBy("segment").orderBy(F.col("score").desc(), F.col("alt_id").asc())
    pairs = (z.withColumn("_nz", F.lead("z").over(order)).withColumn("_ns", F.lead("score").over(order))
             .where(F.col("_nz").isNotNull() & (F.col("score") > F.col("_ns"))))
    diff = F.zip_with("z", "_nz", lambda a, b: a - b)
    train = (pairs.select(array_to_vector(diff).alias("features"), F.lit(1.0).alias("label"))
             .unionByName(pairs.select(array_to_vector(F.transform(diff, lambda x: -x)).alias("features"),
                                       F.lit(0.0).alias("label"))))
    model = LinearSVC(maxIter=100, regParam=0.01, fitIntercept=False).fit(train)
    coef = model.coefficients.toArray()
    total = float(sum(abs(c) for c in coef)) or 1.0
    rows = [(c, float(v), float(abs(v) / total)) for c, v in zip(cols, coef)]
    return spark.createDataFrame(rows, "criterion string, weight double, share double")


def preference_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monotone Choquet model of the classes that experts gave to products.

    One row per term (a criterion, or the lesser or greater of two) with its weight, and one per class
    with the score from which it begins; ``accuracy`` is the share of classed products that the
    model puts into their class.
    """
    given = read_table(spark, data_dir, "class_assignments").where(F.col("assigned_class").isNotNull())
    alts = _alts(spark, data_dir)
    names = [c for c, _ in OBJECTIVES]
    ends = alts.agg(*[F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in names]).first()
    width = {c: max(ends[c]["high"] - ends[c]["low"], 1e-12) if ends[c]["low"] is not None else 1.0 for c in names}
    utility = {c: (F.lit(ends[c]["high"]) - F.col(c)) / width[c] if sign > 0 else (F.col(c) - F.lit(ends[c]["low"])) / width[c] for c, sign in OBJECTIVES}
    terms = preference.choquet_terms(names)
    rows = cut_lineage(alts.join(given, "alt_id").select(preference.term_values(terms, utility).alias("x"), F.col("assigned_class").cast("int").alias("y")))
    weights, limits = preference.fit_preferences(rows, len(terms), 4)
    score = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    found = sum((score > F.lit(limit)).cast("int") for limit in limits.tolist())
    accuracy = rows.agg(F.avg((found == F.col("y")).cast("double"))).first()[0]
    table = [("weight", t[0] if len(t) == 1 else f"{t[0]}({t[1]}, {t[2]})", float(w), accuracy) for t, w in zip(terms, weights)]
    table += [("limit", f"class {k + 1}", float(limit), accuracy) for k, limit in enumerate(limits)]
    return spark.createDataFrame(table, "kind string, term string, value double, accuracy double")


def product_groups(spark: SparkSession, data_dir: str, groups: int = 8) -> DataFrame:
    """Market groups of products by a Gaussian mixture over their standardized values.

    Returns alt_id, group (the likeliest, first on ties), probs (all memberships) and centre (mean values of the group).
    """
    names = ["cost", "performance", "power", "rating"]
    alts = _alts(spark, data_dir).select("alt_id", *names)
    scale = alts.agg(*[F.avg(c).alias(f"m_{c}") for c in names], *[F.stddev_pop(c).alias(f"s_{c}") for c in names])
    standard = [F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(0.0) for c in names]
    rows = cut_lineage(alts.crossJoin(F.broadcast(scale)).select("alt_id", F.array(*names).alias("given"), F.array(*standard).alias("x")))
    model = mixture.fit_mixture(rows, "x", groups)
    if model is None:
        return spark.createDataFrame([], "alt_id long, group int, probs array<double>, centre array<double>")
    member = mixture.memberships(rows, "x", model).withColumn("group", (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))
    centres = member.groupBy("group").agg(F.array(*[F.avg(F.col("given")[k]) for k in range(len(names))]).alias("centre"))
    return member.join(F.broadcast(centres), "group").select("alt_id", "group", "probs", "centre")
