"""Topic messages as DataFrames, in batch and as a stream.

A message has ``topic_partition``, ``msg_offset``, ``sent_at`` and ``value``
(UTF-8 text). The batch reader takes a Parquet table of messages; the stream
readers take either a folder where message files land, or a Kafka topic whose
columns are renamed to the same four.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import MESSAGE_SCHEMA
from tillflow.sources.files import is_folder

#: Session setting: deal messages over this many partitions before they are decoded. It helps where a table lies
#: in fewer row groups than there are cores. Unset, they are read as they lie, without a shuffle.
INPUT_PARTITIONS = "spark.tillflow.inputPartitions"
#: Bytes of the files in a micro-batch.
BATCH_BYTES = 64 << 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _dealt(messages: DataFrame) -> DataFrame:
    partitions = messages.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return messages.repartition(int(partitions)) if partitions else messages


def spread(messages: DataFrame) -> DataFrame:
    """The messages, or those of each micro-batch, in even partitions, so that all cores take part.

    A file may be a single row group, which one task would have to decode alone.
    """
    return messages.hint("rebalance")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A message table, read with its declared schema."""
    return _dealt(spark.read.schema(MESSAGE_SCHEMA).parquet(path))


def read_message_stream(
    spark: SparkSession, path: str, max_files: int | None = None, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Message files as a stream, oldest file first.

    ``path`` is a folder of Parquet message files, or one such file; a single
    file is watched through its folder with a file-name filter, which is how
    a file source has to be pointed at it. A micro-batch takes whole files, up to
    ``max_bytes`` or, if given, ``max_files``; the rest waits for the next one.
    """
    limit = ("maxFilesPerTrigger", str(max_files)) if max_files else ("maxBytesPerTrigger", str(max_bytes))
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option(*limit)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return _dealt(reader.option("pathGlobFilter", name).parquet(folder))
    return _dealt(reader.parquet(path))


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """A Kafka topic as a message stream (needs the Kafka connector on the classpath).

    The stream starts at the earliest offset the first time, so a new consumer
    picks up the backlog; later starts resume from the query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("value"),
    )
