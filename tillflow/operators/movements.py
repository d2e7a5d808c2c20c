"""Direction of a stock movement.

``supply`` is incoming; ``relocation`` and ``write_off`` are outgoing; any
other text is neither. The match is exact (case, padding and spelling count).
A relocation only counts as outgoing, so sums by direction are flows, not a
stock balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Movement types by direction, as producers spell them.
INCOMING_TYPES = ("supply",)
OUTGOING_TYPES = ("relocation", "write_off")


def direction(movement_type: Column) -> Column:
    return (
        F.when(movement_type.isin(*INCOMING_TYPES), F.lit("incoming"))
        .when(movement_type.isin(*OUTGOING_TYPES), F.lit("outgoing"))
        .otherwise(F.lit("none"))
    )


def classify_movements(lines: DataFrame) -> DataFrame:
    """Accepted movement lines with their direction."""
    return lines.where(F.col("outcome") == "accepted").select(
        "topic_partition",
        "msg_offset",
        "line_no",
        "movement_type",
        "quantity",
        direction(F.col("movement_type")).alias("direction"),
    )


def flow_sums() -> list[Column]:
    """``incoming`` and ``outgoing`` unit sums; other directions add 0."""
    d = direction(F.col("movement_type"))
    q = F.col("quantity").cast("bigint")
    return [
        F.sum(F.when(d == "incoming", q).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("incoming"),
        F.sum(F.when(d == "outgoing", q).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("outgoing"),
    ]
