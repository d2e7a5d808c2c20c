"""Exact duplicates, with the frequent texts taken out before the shuffle.

Texts are compared by the SHA-256 of their normalised form. Digests that cover
a large share of all rows would each land in one task, so a Misra-Gries pass
(``freqItems``) names the candidates, an exact count verifies them, and the
verified winners, at most ``1 / heavy_share`` rows, are broadcast: their rows
are settled where they lie. Only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.staging import stage
from tillflow.llm.text import ascii_lower, whole


def exact_duplicates(docs: DataFrame, heavy_share: float = 0.0005) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when identical after lower-casing A-Z; null counts as empty. The row with
    the largest ``doc_id`` stays; a null ``doc_id`` comes last. Of repeated rows
    with that ``doc_id`` exactly one is kept. An empty table gives an empty
    result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    digests = stage(
        docs.select(
            "doc_id",
            F.sha2(ascii_lower(whole(F.col("text"))).cast("binary"), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    candidates = digests.stat.freqItems(["text_sha256"], heavy_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    least = digests.count() * heavy_share
    heavy = stage(
        _groups(digests.join(F.broadcast(candidates), "text_sha256", "left_semi")).where(
            F.col("group_size") >= least
        ),
        "heavy-digests",
    )
    settled = digests.join(F.broadcast(heavy), "text_sha256")
    rest = digests.join(F.broadcast(heavy), "text_sha256", "left_anti")
    return settled.unionByName(rest.join(_groups(rest), "text_sha256")).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def _groups(digests: DataFrame) -> DataFrame:
    """Size and staying row of each digest."""
    return digests.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
