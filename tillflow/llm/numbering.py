"""Number the rows of large groups without gathering any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.staging import stage

#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
_ROW_BITS = 33


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, from 0 within each ``group`` by ``order``, and ``group_rows``.

    Rows are range-partitioned by group and order, so a group may span any number of tasks; each
    partition's share of a group then starts where those before it end. ``group`` must not hold nulls.
    Rows equal in ``order`` are numbered in any order among themselves.
    """
    placed = stage(
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()),
        "ordered-rows",
    ).withColumn("_part", F.shiftright("_at", _ROW_BITS))
    runs = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(
        runs.select(
            group,
            "_part",
            (F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_shift"),
            F.sum("_rows").over(whole).alias("group_rows"),
        ),
        "run-starts",
    )
    return placed.join(starts, [group, "_part"]).select(
        *rows.columns, (F.col("_at") - F.col("_shift")).alias("position"), "group_rows"
    )
