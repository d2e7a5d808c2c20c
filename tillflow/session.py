"""Session settings the jobs rely on, and where jobs keep their working files.

All feed times are UTC, so every job pins the session time zone to UTC; hour
buckets, month keys and text formatting would otherwise follow the machine's
zone. Parquet timestamps are written as INT64 micros so that file statistics
on ``event_time`` exist and time filters can skip row groups.

The JVM never compiles a method of over 8000 bytes, it interprets it. Spark's
whole-stage code puts the steps of a decoding, with its many columns, into one
such method. Steps on wide rows therefore run one by one, each in code that the
JVM compiles.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

TIMEZONE = "UTC"
#: Columns, nested ones included, up to which a step is part of whole-stage code; and the bytes a method may have there.
WHOLE_STAGE_FIELDS, METHOD_BYTES = 30, 8000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every tillflow job assumes."""
    spark.conf.set("spark.sql.session.timeZone", TIMEZONE)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # A field that occurs twice must not cost the event; unknown fields are ignored.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.codegen.maxFields", str(WHOLE_STAGE_FIELDS))
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(METHOD_BYTES))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may run
    without one; it then gets a fresh scratch folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="tillflow-")
        spark.conf.set("spark.checkpoint.dir", base)
        try:
            spark.sparkContext.setCheckpointDir(base)
        except Exception:
            pass
    return str(base).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/tillflow/{label}-{uuid.uuid4().hex}"
