"""Connected components by repeated contraction of the graph, on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label every vertex with the least vertex id of its component.

    ``vertices`` has ``keys`` + ``id``; ``edges`` has ``keys`` + ``src``, ``dst``
    (taken as undirected).  ``keys`` partition independent graphs.  In each round every
    vertex moves to the neighbour that comes first in a pseudo-random order (or stays),
    and the edges between the places reached form the next, smaller graph.  The order
    changes by round, so long chains shrink as fast as dense groups, and the rounds end
    only when no edge is left.  Vertices without edges keep their own id.
    """
    keys = list(keys)
    graph = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(
        *keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    moves: list[DataFrame] = []
    while not graph.isEmpty():
        turn = F.lit(len(moves))
        both = graph.unionByName(graph.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy(*keys, "src").agg(F.min(F.struct(F.xxhash64("dst", turn).alias("o"), "dst")).alias("_m"))
        own = F.struct(F.xxhash64("src", turn).alias("o"), F.col("src").alias("dst"))
        move = cut_lineage(first.select(*keys, F.col("src").alias("id"), F.least("_m", own)["dst"].alias("to")))
        moves.append(move)
        a = move.select(*keys, F.col("id").alias("src"), F.col("to").alias("_a"))
        b = move.select(*keys, F.col("id").alias("dst"), F.col("to").alias("_b"))
        graph = cut_lineage(
            graph.join(a, [*keys, "src"]).join(b, [*keys, "dst"]).where(F.col("_a") != F.col("_b"))
            .select(*keys, F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst")).distinct())
    if not moves:
        return vertices.select(*keys, "id", F.col("id").alias("label"))
    ends = moves[-1]
    for move in reversed(moves[:-1]):
        later = ends.select(*keys, F.col("id").alias("to"), F.col("to").alias("_end"))
        ends = move.join(later, [*keys, "to"], "left").select(*keys, "id", F.coalesce("_end", "to").alias("to"))
    ends = cut_lineage(ends)
    least = ends.groupBy(*keys, "to").agg(F.min("id").alias("label"))
    labels = ends.join(least, [*keys, "to"]).select(*keys, "id", "label")
    return vertices.join(labels, [*keys, "id"], "left").select(*keys, "id", F.coalesce("label", "id").alias("label"))
