"""Result tables kept current by streaming queries.

A streaming query emits, per micro-batch, its current result; the sink
writes it as version ``batch_id`` of a result folder (``batch_id=<n>``
sub-folders, dynamic partition overwrite). A retried micro-batch rewrites the
same version, so retries are harmless, and readers take the newest version.
Results kept this way are bounded by their keys (hours seen, products,
outcomes, ten sales), not by the stream's volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillflow.sources.files import make_folder, remove_folder

#: Versions left for readers that started before the newest one was written, and for retried batches.
KEPT_VERSIONS = 3


class VersionedResult:
    """A result folder holding the latest versions of a result, one per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType(schema.fields).add("batch_id", LongType())
        self._written: list[int] = []
        make_folder(spark, self.path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a version, and remove older ones that this object wrote."""
        (
            rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > KEPT_VERSIONS:
            remove_folder(self.spark, f"{self.path}/batch_id={self._written.pop(0)}")

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest version of the result (older than batch ``before`` if given), empty if there is none."""
        all_versions = self.spark.read.schema(self.schema).parquet(self.path)
        if before is not None:
            all_versions = all_versions.where(F.col("batch_id") < F.lit(int(before)))
        newest = all_versions.agg(F.max("batch_id").alias("batch_id"))
        return all_versions.join(newest, "batch_id").drop("batch_id")


def merge_top_k(
    result: VersionedResult, order: list, k: int
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping the k first rows seen so far by ``order``.

    Each batch contributes its own top k (a distributed top-k), merged with
    the previous version's k rows; nothing but 2k rows is ever combined.
    """

    def _merge(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.orderBy(*order).limit(k)
        previous = result.latest(before=batch_id).select(*candidates.columns)
        merged = candidates.unionByName(previous).orderBy(*order).limit(k)
        # Materialise before overwriting: the previous version is an input.
        rows = batch.sparkSession.createDataFrame(merged.collect(), merged.schema)
        result.write(rows, batch_id)

    return _merge
