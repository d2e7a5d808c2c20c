"""Mix sources to target weights, counted in words.

Every document gets a hash-random key. Within each source the documents are
thought of as sorted by that key, and the mix takes them from the front until
the source's budget is used up, starting again for a further epoch where the
budget exceeds the source. The place of the cut comes from distributed prefix
sums: sums over ranges of the key first, then over the documents of the one
range that holds the cut. So no task ever sorts a whole source, and the
documents themselves need no shuffle: each is compared with its source's cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.staging import stage
from tillflow.llm.text import word_count

#: Ranges of the random key per source, as a power of two.
RANGE_BITS = 12
_KEY_BITS = 63


def random_key(seed: int) -> Column:
    """The document's place in the random order of its source; reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def source_budgets(
    sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3
) -> DataFrame:
    """Share the total size among sources by weight: source, source_size, target.

    ``sizes`` has one row per source (source, source_size). Sources in code-point order, null last,
    weigh ``weights`` in turn. No target exceeds ``max_repeats`` times its source; what that cuts off
    is shared again among the others by weight.
    """
    every = Window.partitionBy()
    order = every.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    most = F.col("source_size") * max_repeats
    # By rising most / weight, sources reach their limit one after another as the level rises.
    rising = every.orderBy(F.col("fills_at"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(0, Window.unboundedFollowing)
    levelled = weighed.withColumn("fills_at", most / F.col("weight")).withColumn(
        "level",
        (F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0)))
        / F.sum("weight").over(after),
    )
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(every)
    return levelled.select(
        "source",
        "source_size",
        F.least(F.col("weight") * level["level"], most.cast("double")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each document.

    Size is the number of words of ``text`` (null: 0). Documents are taken whole, so each source comes
    within half a document of its target. Repeated rows share one key and are taken alike. Documents
    without words never count towards a budget; they are taken with their neighbours in the random order.
    Null sources form a source of their own. Columns of ``docs`` named like an added one are replaced; an
    empty table gives an empty result.
    """
    added = {"size", "source_size", "target", "copies"}
    sized = docs.select(
        *[c for c in docs.columns if c not in added], word_count(F.col("text")).alias("size")
    )
    light = stage(sized.select("source", "size", random_key(seed).alias("key")), "document-sizes")
    ranges = light.groupBy("source", F.shiftright("key", _KEY_BITS - RANGE_BITS).alias("range")).agg(
        F.sum("size").alias("range_size")
    )
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    size = F.col("source_size")
    budgets = stage(
        source_budgets(sizes, weights, max_repeats)
        .withColumn("epochs", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * size),
        "source-budgets",
    )
    up_to = Window.partitionBy("source").orderBy("range")
    cut_range = (
        _with_source(ranges, budgets.select("source", "rest"))
        .withColumn("end", F.sum("range_size").over(up_to))
        .withColumn("start", F.col("end") - F.col("range_size"))
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("end")))
        .select("source", "range", "start", "rest")
    )
    near_cut = _with_source(light, cut_range).where(
        F.shiftright("key", _KEY_BITS - RANGE_BITS) == F.col("range")
    )
    keys = near_cut.groupBy("source", "key", "start", "rest").agg(F.sum("size").alias("key_size"))
    end = F.col("start") + F.sum("key_size").over(Window.partitionBy("source").orderBy("key"))
    nearest = F.array_min(
        F.array(
            F.struct(F.abs(F.col("end") - F.col("key_size") - F.col("rest")).alias("off"), F.col("key").alias("cut")),
            F.struct(F.abs(F.col("end") - F.col("rest")).alias("off"), (F.col("key") + 1).alias("cut")),
        )
    )
    cuts = keys.withColumn("end", end).groupBy("source").agg(F.min(nearest)["cut"].alias("cut"))
    plan = stage(_with_source(budgets, cuts, "left"), "source-cuts")
    plan = plan.select("source", F.struct("source_size", "target", "epochs", "cut").alias("_plan"))
    cut = F.coalesce(F.col("_plan.cut"), F.lit(0))
    copies = F.col("_plan.epochs").cast("int") + (random_key(seed) < cut).cast("int")
    return _with_source(sized, plan).select(
        *sized.columns, "_plan.source_size", "_plan.target", copies.alias("copies")
    )


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    right = right.withColumnRenamed("source", "_mix_source")
    return left.join(right, left["source"].eqNullSafe(right["_mix_source"]), how).drop("_mix_source")


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    return mixed.select(F.inline(F.array_repeat(F.struct(*mixed.columns), F.col("copies"))))
