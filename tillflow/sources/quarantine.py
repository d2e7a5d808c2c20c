"""Rejected lines set aside, in generations.

Lines leave the quarantine when they could be stored after all. What remains is
written as a new generation. Readers use the newest complete one, so a run that
breaks off leaves the quarantine as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import REJECTS_SCHEMA
from tillflow.sources.files import is_complete


class Quarantine:
    """The rejected lines of one topic under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation}"

    @property
    def generation(self) -> int:
        """Number of complete generations."""
        n = 0
        while is_complete(self.spark, self._folder(n)):
            n += 1
        return n

    def lines(self) -> DataFrame:
        """The lines now in quarantine; none if nothing was ever set aside."""
        newest = self.generation - 1
        if newest < 0:
            return self.spark.createDataFrame([], REJECTS_SCHEMA)
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(self._folder(newest))

    def replace(self, lines: DataFrame) -> None:
        """Keep only ``lines`` from now on."""
        lines.select(*REJECTS_SCHEMA.names).write.mode("overwrite").parquet(self._folder(self.generation))
