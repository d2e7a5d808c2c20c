"""Write the token ids of a corpus to compressed files, and read them back.

The files are Parquet, so Spark commits them as a whole and any store that
Spark reaches can hold them. A row is a segment: consecutive whole documents,
their ids range-coded in blocks that decode independently.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.range_coding import decode_segment, encode_segment
from tillflow.llm.staging import stage
from tillflow.llm.tokenizing import batches_by_size, piece_cache

#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 20

SEGMENT = (
    "part int, start long, doc_ids array<long>, lengths array<int>, table_ids binary, table_slots binary, "
    "blocks array<struct<n_ids:int, states:binary, words:binary, crc32:long>>"
)


def id_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode every text with a tokenizer file, add ``end_id``, and write all ids by ascending ``doc_id``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty, a null ``doc_id``
    comes first, rows that repeat a ``doc_id`` are ordered by a hash of their text. ``folder`` must not exist.
    """
    order = ("doc_id", F.xxhash64("text"))
    end = id_bytes([end_id])

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoded = piece_cache(tokenizer, id_bytes)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), np.uint32)
            lengths = [len(x) // 4 for x in held]
            row = {"part": part, "start": start, "doc_ids": doc_ids, "lengths": lengths} | encode_segment(ids)
            return pd.DataFrame([row])

        size = 0
        for batch in batches:
            split = chain.from_iterable(map(encoded.split, batches_by_size(batch["text"])))
            for doc_id, pieces in zip(batch["doc_id"].astype("Int64"), split):
                doc_ids.append(None if doc_id is pd.NA else doc_id)
                held.append(b"".join(map(encoded.__getitem__, pieces)) + end)
                size += len(held[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    start, size, doc_ids, held = start + size, 0, [], []
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(segments, SEGMENT).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids, as little-endian uint32.

    A damaged block fails the read.
    """
    segments = spark.read.schema(SEGMENT).parquet(folder)
    parts = segments.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "parts")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for segment in batch.to_dict("records"):
                ends = np.cumsum(segment["lengths"])
                ids = decode_segment(segment)
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(segment["doc_ids"], "Int64"),
                        "start": segment["start"] + segment["offset"] + ends - segment["lengths"],
                        "ids": [x.tobytes() for x in np.split(ids, ends[:-1])],
                    }
                )

    return segments.join(offsets, "part").mapInPandas(documents, "doc_id long, start long, ids binary")
