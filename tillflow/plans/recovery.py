"""Give the quarantine a second reading, and store what can be saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import session
from tillflow.operators import decode as D
from tillflow.operators.normalize import normalize_sales, normalize_stock_movements
from tillflow.operators.recovery import decode_again
from tillflow.plans.feed import split_movement_rejects, split_sales_rejects
from tillflow.plans.storage import ingest_batch
from tillflow.schemas import MOVEMENTS_TABLE, SALES_TABLE, SALES_TOPIC, WAREHOUSE_TOPIC
from tillflow.sources.quarantine import Quarantine
from tillflow.sources.tables import TableStore

#: Topic, wire fields and stored form of each table's lines.
FEEDS = {
    SALES_TABLE: (SALES_TOPIC, D.SALE_SPEC, normalize_sales),
    MOVEMENTS_TABLE: (WAREHOUSE_TOPIC, D.MOVEMENT_SPEC, normalize_stock_movements),
}


def recover_quarantine(store: TableStore, table: str, quarantine: Quarantine) -> DataFrame:
    """Store the lines in quarantine that can be mended, and keep only the others there.

    Returns one row per line that was in quarantine. The recovered rows are a load named after the generation of the
    quarantine. So a run that breaks off can be repeated: it replaces its own load, and lines are stored once.
    """
    spark = store.spark
    topic, spec, normalize = FEEDS[table]
    generation, waiting = quarantine.generation, quarantine.lines()
    # Written down, as the lines in quarantine are about to change.
    decided = session.fresh_dir(spark, "recovered")
    decode_again(waiting, spec).write.parquet(decided)
    lines = spark.read.parquet(decided)
    stored = normalize(lines, keep=D.KEY)
    if not stored.isEmpty():
        store.append(table, stored, f"recovered-{generation}")
        still = lines.where("reject_reason is not null").select(*D.KEY, F.col("reject_reason").alias("_reason"))
        kept = waiting.join(still, list(D.KEY)).withColumn("reject_reason", F.col("_reason"))
        quarantine.replace(kept)
    values = stored.select(
        *D.KEY,
        "event_id",
        "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        (F.col("price") if "price" in stored.columns else F.lit(None)).cast("decimal(9,2)").alias("price"),
    ).withColumn("recovered", F.lit(True))
    rejected = lines.where("reject_reason is not null").select(*D.KEY, "reject_reason", F.lit(False).alias("recovered"))
    return values.unionByName(rejected, allowMissingColumns=True).select(
        F.lit(topic).alias("topic"), *D.KEY, "recovered", "reject_reason", "event_id", "product_id", "quantity", "price"
    )


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both topics with their rejected lines set aside, then recover what the quarantine allows."""
    store = ingest_batch(spark, tables_dir)
    work = session.fresh_dir(spark, "quarantine")
    results = []
    for table, rejects in ((SALES_TABLE, split_sales_rejects), (MOVEMENTS_TABLE, split_movement_rejects)):
        quarantine = Quarantine(spark, f"{work}/{table}")
        quarantine.replace(rejects(spark, tables_dir))
        results.append(recover_quarantine(store, table, quarantine))
    return results[0].unionByName(results[1])
