"""Catalogue jobs: current entries, the entry in effect per sale, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import session
from tillflow.operators import catalog as C
from tillflow.operators.decode import KEY
from tillflow.operators.normalize import normalize_sales
from tillflow.plans.feed import sale_lines
from tillflow.sources.catalog import read_products
from tillflow.sources.messages import table_path


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_products(spark, table_path(tables_dir, "products"))


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.current_catalog(products(spark, tables_dir))


def enrich_with_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.enrich_with_product(sale_lines(spark, tables_dir), products(spark, tables_dir))


def price_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.price_mismatches(sale_lines(spark, tables_dir), products(spark, tables_dir))


def catalog_mismatch_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sales per product and catalogue draw sent with stale attributes."""
    return C.catalog_mismatch_rates(sale_lines(spark, tables_dir), products(spark, tables_dir))


def rebuild_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue and its history, recovered from the sales alone."""
    arrival = ("sent_at", *KEY)
    return C.rebuild_catalog(normalize_sales(sale_lines(spark, tables_dir), keep=arrival), arrival)


# Expected-result SQL (DuckDB dialect): the latest catalogue entry of every product.
CURRENT_CATALOG_SQL = """
SELECT product_id, name, category, price, base_cost, drawn_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY drawn_at DESC, name DESC, category DESC, price DESC, base_cost DESC) AS rn
    FROM products)
WHERE rn = 1
"""

from tillflow.plans.feed import STORED_SALES_SQL_CTE  # noqa: E402

# Expected-result SQL (DuckDB dialect): each accepted sale with the catalogue
# entry in effect when it was sent, and the sales that differ from it.
_IN_EFFECT_CTE = STORED_SALES_SQL_CTE + """,
in_effect AS (
    SELECT a.topic_partition, a.msg_offset, CAST(a.line_no AS INTEGER) AS line_no, a.event_id, a.product_id,
           a.product_name AS sent_name, a.category AS sent_category, a.price AS sent_price,
           p.drawn_at, p.name, p.category, p.price, p.base_cost,
           row_number() OVER (PARTITION BY a.topic_partition, a.msg_offset, a.line_no ORDER BY p.drawn_at DESC) AS rn
    FROM accepted a JOIN products p ON p.product_id = a.product_id AND p.drawn_at <= a.sent_at
)"""

ENRICH_WITH_PRODUCT_SQL = _IN_EFFECT_CTE + """
SELECT topic_partition, msg_offset, line_no, event_id, product_id, drawn_at, name, category, price, base_cost
FROM in_effect WHERE rn = 1
"""

PRICE_MISMATCHES_SQL = _IN_EFFECT_CTE + """
SELECT topic_partition, msg_offset, line_no, event_id, product_id,
       sent_name <> name AS name_differs,
       sent_category <> category AS category_differs,
       sent_price <> CAST(trunc(price * 100) / 100 AS DECIMAL(9,2)) AS price_differs
FROM in_effect
WHERE rn = 1 AND (sent_name <> name OR sent_category <> category
                  OR sent_price <> CAST(trunc(price * 100) / 100 AS DECIMAL(9,2)))
"""

# Expected-result SQL (DuckDB dialect): every version of a product that its sales show.
REBUILD_CATALOG_SQL = STORED_SALES_SQL_CTE + """,
named AS (
    SELECT product_id, price, struct_pack(s := sent_at, p := topic_partition, o := msg_offset, l := line_no) AS line,
           nfc_normalize(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) AS name,
           lower(nfc_normalize(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))) AS category
    FROM accepted WHERE price > 0
),
versions AS (
    SELECT product_id, name, category, price, min(line) AS line, count(*) AS sales
    FROM named WHERE name <> '' AND category <> '' GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, name, category, price,
       line.s AS valid_from, lead(line.s) OVER w AS valid_to, sales
FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY line)
"""
