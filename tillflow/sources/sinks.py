"""Publishing wire messages to their topic destinations.

A destination is either a folder with one sub-folder per topic (``topic=<name>``,
one message per line, no key) or a Kafka cluster when the connector is on the
classpath. Messages carry no key, as the producers send them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append ``(topic, value)`` rows as text lines under ``path/topic=<name>``."""
    messages.select("topic", "value").write.mode("append").partitionBy("topic").text(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by ``publish_to_folder``, as ``(topic, value)``."""
    return spark.read.text(path).select(F.col("topic").cast("string").alias("topic"), "value")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Write ``(topic, value)`` rows to Kafka, unkeyed (needs the Kafka connector)."""
    writer = messages.select("topic", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
