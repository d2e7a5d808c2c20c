"""The product catalogue: its latest entries and the entry in effect at a time.

The producer redraws the catalogue at each restart, so one product id has a
different name, category and price per draw. The entry in effect at a send
time is the latest draw not after it. That as-of lookup is done as an
interval join: each draw becomes a validity interval ``[drawn_at, next
drawn_at)`` (a window over the catalogue, which is small), and each event
matches exactly one interval with an equi-join on ``product_id`` plus a range
condition, so no event is paired with more than the one entry it needs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.functions.money import to_money
from tillflow.operators.aggregates import folded_name
from tillflow.operators.joins import join_small

ENTRY = ["name", "category", "price", "base_cost"]


def current_catalog(products: DataFrame) -> DataFrame:
    """The latest entry of every product, all columns unchanged."""
    latest = products.groupBy("product_id").agg(F.max(F.struct("drawn_at", *ENTRY)).alias("_l"))
    return latest.select("product_id", *[F.col(f"_l.{c}").alias(c) for c in ENTRY], F.col("_l.drawn_at").alias("drawn_at"))


def validity_intervals(products: DataFrame) -> DataFrame:
    """Each distinct draw of a product with the time the next draw replaced it."""
    draws = products.dropDuplicates(["product_id", "drawn_at"])
    w = Window.partitionBy("product_id").orderBy("drawn_at")
    return draws.select("product_id", "drawn_at", *ENTRY, F.lead("drawn_at").over(w).alias("valid_to"))


def entry_in_effect(events: DataFrame, products: DataFrame, at: str = "sent_at") -> DataFrame:
    """``events`` with the catalogue entry in effect at column ``at``.

    Events whose product has no entry by then are dropped.
    """
    intervals = validity_intervals(products)
    cond = (F.col(f"_big.{at}") >= F.col("_small.drawn_at")) & (
        F.col("_small.valid_to").isNull() | (F.col(f"_big.{at}") < F.col("_small.valid_to"))
    )
    return join_small(events, intervals, ["product_id"], cond).drop("valid_to")


def accepted_sales(lines: DataFrame) -> DataFrame:
    """Accepted sale lines with the columns that ``enrich_with_product`` reads. A stream decodes no others then."""
    return lines.where(F.col("outcome") == "accepted").select(
        "topic_partition", "msg_offset", "line_no", "sent_at", "event_id", "product_id", "outcome"
    )


def enrich_with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted sale lines with the catalogue entry in effect when sent."""
    return entry_in_effect(accepted_sales(lines), products).select(
        "topic_partition", "msg_offset", "line_no", "event_id", "product_id", "drawn_at", *ENTRY
    )


def _flagged(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted sales with the entry in effect and the three difference flags."""
    accepted = lines.where(F.col("outcome") == "accepted").select(
        "topic_partition",
        "msg_offset",
        "line_no",
        "sent_at",
        "event_id",
        "product_id",
        F.col("product_name").alias("sent_name"),
        F.col("category").alias("sent_category"),
        F.col("price").alias("sent_price"),
    )
    joined = entry_in_effect(accepted, products)
    return joined.select(
        "topic_partition",
        "msg_offset",
        "line_no",
        "event_id",
        "product_id",
        "drawn_at",
        (F.col("sent_name") != F.col("name")).alias("name_differs"),
        (F.col("sent_category") != F.col("category")).alias("category_differs"),
        (~to_money(F.col("sent_price")).eqNullSafe(to_money(F.col("price")))).alias("price_differs"),
    )


def price_mismatches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose name, category or price differ from the entry in effect."""
    flagged = _flagged(lines, products).drop("drawn_at")
    return flagged.where(F.col("name_differs") | F.col("category_differs") | F.col("price_differs"))


def catalog_mismatch_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and catalogue draw in effect: sales, mismatched sales and their share.

    A high share for a draw means producers kept sending attributes of an
    earlier catalogue after a restart redrew it.
    """
    flagged = _flagged(lines, products)
    any_flag = F.col("name_differs") | F.col("category_differs") | F.col("price_differs")
    return (
        flagged.groupBy("product_id", "drawn_at")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum(F.when(any_flag, 1).otherwise(0)).cast("bigint").alias("mismatched"),
            F.sum(F.when(F.col("price_differs"), 1).otherwise(0)).cast("bigint").alias("price_mismatched"),
        )
        .withColumn("mismatch_share", F.col("mismatched") / F.col("sales"))
    )


@F.pandas_udf(StringType())
def tidy_name(names: pd.Series) -> pd.Series:
    """A name without outer white space, in Unicode NFC form."""
    return names.fillna("").str.strip().str.normalize("NFC")


def rebuild_catalog(sales: DataFrame, arrival: tuple[str, ...]) -> DataFrame:
    """The catalogue's history as the sales show it: each version of a product, numbered by first appearance.

    ``sales`` are stored rows with the columns ``arrival``, which order them and begin with ``sent_at``. A version is a
    name, category and price; padding, composition and the case of categories don't matter. It holds until the next
    one appears. Sales without a price, name or category say nothing about the catalogue. Rows are summed per
    spelling before names are tidied, so later steps see no more rows than there are spellings.
    """
    first = F.struct(*arrival)
    spellings = (
        sales.where("price > 0")
        .groupBy("product_id", "product_name", "category", "price")
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("sales"))
    )
    versions = (
        spellings.select("product_id", tidy_name("product_name").alias("name"), folded_name("category").alias("category"), "price", "first", "sales")
        .where("name <> '' AND category <> ''")
        .groupBy("product_id", "name", "category", "price")
        .agg(F.min("first").alias("first"), F.sum("sales").cast("bigint").alias("sales"))
    )
    in_order = Window.partitionBy("product_id").orderBy("first")
    return versions.select(
        "product_id",
        F.row_number().over(in_order).alias("version"),
        "name",
        "category",
        "price",
        F.col("first.sent_at").alias("valid_from"),
        F.lead("first.sent_at").over(in_order).alias("valid_to"),
        "sales",
    )
