"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow import session


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    The lineage ends there, so a lost executor costs no more than its own
    tasks, and Spark knows the table's true size when it picks a join.
    """
    folder = session.fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
