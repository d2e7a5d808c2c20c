"""A Merkle tree over the rows of a dataset, to prove later that none of them changed.

Every row has a digest. Within a group, rows in order are the leaves of a tree:
each run of ``fanout`` consecutive nodes is hashed to their parent until one is
left, and the groups' tops likewise lead to the root. A row's proof holds, level
by level, what stood beside its ancestors, so anyone can recompute the root from
the row and its proof alone.

Leaves are numbered across tasks and cut into stretches that hold whole subtrees.
Within a stretch, a node lives on the row of its first leaf. So on each level the
siblings stand at fixed distances, where lag and lead find them, and the row of a
first child hashes the parent. The tops of all stretches are the leaves of the
next, much smaller, tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.numbering import number_rows
from tillflow.llm.staging import stage

#: Leaves in a stretch, at most.
STRETCH = 1024


def record_digest(*values: Column | str) -> Column:
    """SHA-256 of a record, as lowercase hex.

    Each value counts as its length in UTF-8 bytes, a colon and its text, null as a dash. So no two records are
    written alike, whatever their texts hold.
    """

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: _digest(beside["before"], node, beside["after"]))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all sibling digests of a proof, in order."""
    return _digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""))


def build_manifest(leaves: DataFrame, group: str, order: Sequence[str], fanout: int = 2) -> DataFrame:
    """``leaves`` with subroot, root and proof, from its column ``leaf`` (a digest as hex).

    Rows of a ``group`` are leaves in the order of ``order``, nulls first; rows equal in ``order`` are told apart by
    their digests. Null is a group of its own and comes first, the others follow by their bytes. A group of one row has
    its leaf as subroot, a single group its subroot as root. Columns named like an added one are replaced; an empty
    table gives an empty result.

    ``proof`` lists, from the leaf up, the digests ``before`` and ``after`` the node within its run.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    keys = [f"key{i}" for i in range(len(order))]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    ranks = [F.col(c).alias(key) for c, key in zip(order, keys)]
    rows = leaves.select(F.struct(*columns).alias("row"), tree.alias("tree"), *ranks, F.col("leaf").alias("node"))
    proven = _prove(number_rows(rows, "tree", [*keys, "node"]).drop(*keys), fanout)
    tops = proven.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("node"))
    roots = _prove(number_rows(tops, "tree", ["row"]), fanout)
    roots = stage(roots.select(F.col("row").alias("tree"), F.col("proof").alias("upper"), F.col("top").alias("root")), "roots")
    return proven.join(roots, "tree").select(
        *[F.col("row")[c].alias(c) for c in columns],
        F.col("top").alias("subroot"),
        "root",
        F.concat("proof", "upper").alias("proof"),
    )


def _prove(nodes: DataFrame, fanout: int) -> DataFrame:
    """row, tree and position of the nodes of all trees, with their proof and the top of their tree."""
    size = fanout
    while size * fanout <= STRETCH:
        size *= fanout
    climbed = stage(_climb(nodes, fanout, size), "manifest-levels")
    above = F.col("position").cast("long") - F.col("position") % size
    tops = climbed.where("top is not null").select(
        F.col("position").alias("row"),
        "tree",
        F.col("top").alias("node"),
        (F.col("position") / size).cast("long").alias("position"),
        F.ceil(F.col("group_rows") / size).alias("group_rows"),
    )
    if climbed.where(F.col("group_rows") > size).isEmpty():
        upper = tops.select("tree", F.col("row").alias("above"), F.array().cast(_PROOF).alias("rest"), F.col("node").alias("top"))
    else:
        upper = _prove(tops, fanout).select("tree", F.col("row").alias("above"), F.col("proof").alias("rest"), "top")
    return climbed.drop("top").withColumn("above", above).join(upper, ["tree", "above"]).select(
        "row", "tree", "position", F.concat("beside", "rest").alias("proof"), "top"
    )


_PROOF = "array<struct<before:string,after:string>>"


def _climb(nodes: DataFrame, fanout: int, size: int) -> DataFrame:
    """Hash the trees of every stretch of ``size`` nodes: what stood beside each node's ancestors, and the stretch's top.

    The top stands on the first row of its stretch. A tree stops growing where a single node is left.
    """
    position, n = F.col("position"), F.col("group_rows")
    stretch = Window.partitionBy("tree", (position / size).cast("long")).orderBy("position")
    climbed, step, levels = nodes, 1, []
    while step < size:
        slot = (position / step).cast("long") % fanout
        earlier = [F.when(slot >= i, F.lag("node", i * step).over(stretch)) for i in range(fanout - 1, 0, -1)]
        later = [F.when(slot + i < fanout, F.lead("node", i * step).over(stretch)) for i in range(1, fanout)]
        beside = F.struct(F.concat_ws("", *earlier).alias("before"), F.concat_ws("", *later).alias("after"))
        level = f"level{len(levels)}"
        climbed = climbed.withColumn(level, F.when((position % step == 0) & (n > step), beside))
        parent = F.when(n > step, _digest(F.col("node"), F.col(level)["after"])).otherwise(F.col("node"))
        climbed = climbed.withColumn("node", F.when(position % (step * fanout) == 0, parent))
        levels.append(level)
        step *= fanout
    so_far = stretch.rowsBetween(Window.unboundedPreceding, 0)
    ancestors = F.array(*[F.last(level, ignorenulls=True).over(so_far) for level in levels])
    return climbed.select(
        "row", "tree", "position", "group_rows", F.array_compact(ancestors).cast(_PROOF).alias("beside"), F.col("node").alias("top")
    )
