"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root for every node of ``edges`` (a long, b long); nodes share a root when a path joins them.

    In each round, every node moves to whichever of itself and its neighbours comes first in a random
    order that changes with the round. That takes a constant share of the nodes out of the graph, so even a
    long chain needs few rounds, and edges shrink with them. No neighbourhood is gathered in one place.
    """
    edges = stage(edges.select("a", "b").where("a <> b").distinct(), "edges")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(moves))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64(turn, "b").alias("order"), F.col("b").alias("to")))
        own = F.struct(F.xxhash64(turn, "node").alias("order"), F.col("node").alias("to"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(first.alias("first"))
        move = stage(nearest.select("node", F.least("first", own)["to"].alias("to")), "moves")
        moves.append(move)
        edges = stage(
            edges.join(move.toDF("a", "new_a"), "a")
            .join(move.toDF("b", "new_b"), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "edges",
        )
    if not moves:
        return edges.toDF("node", "root")
    roots = moves[0].toDF("node", "root")
    for move in moves[1:]:
        roots = roots.join(move.toDF("root", "to"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")
        )
    return roots
