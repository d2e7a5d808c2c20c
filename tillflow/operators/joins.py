"""Joining a large table to one that is usually small.

Spark picks the join from the sizes it knows: a small side is broadcast, a
large one is shuffled, and skewed keys are split at run time. Nothing is
counted while the query is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_small(
    big: DataFrame, small: DataFrame, keys: list[str], condition: Column | None = None, how: str = "inner"
) -> DataFrame:
    """``big`` joined to ``small`` on equal ``keys`` plus an optional condition.

    ``condition`` may refer to columns of both sides by name (they must not
    clash apart from the keys).
    """
    on = [F.col(f"_big.{k}") == F.col(f"_small.{k}") for k in keys]
    cond = on[0]
    for c in [*on[1:], *([] if condition is None else [condition])]:
        cond = cond & c
    return big.alias("_big").join(small.alias("_small"), cond, how).select(
        *[F.col(f"_big.{c}") for c in big.columns],
        *[F.col(f"_small.{c}") for c in small.columns if c not in keys],
    )
