"""Find and remove passages of benchmark items in training documents.

The n-grams of the benchmark form a hash set that every task gets by broadcast.
Each n-gram is filed under its longest word, so a document's words need one
look-up each; only around a match is the n-gram itself compared. The set is cut
into blocks of a fixed number of words, and the documents pass through one
block after the other, so a task never holds more than one block.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.staging import stage
from tillflow.llm.text import whole

#: Bytes that separate words: all of ASCII but digits and letters.
_SPACED = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b) in string.ascii_letters + string.digits else 32
    for b in range(128)
) + bytes(range(128, 256))

_HITS = "n_words long, starts array<int>, ends array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8: runs of ASCII digits and letters and of all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_SPACED).split()


class Passages:
    """The n-grams of some benchmark items, and the search for them in a document."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.filed: dict[bytes, dict[tuple[int, int], dict[bytes, set[str]]]] = {}
        for item, text in items:
            words = words_of(text)
            n = min(width, len(words))
            for start in range(len(words) - n + 1 if n else 0):
                gram = words[start : start + n]
                at = max(range(n), key=lambda i: len(gram[i]))
                grams = self.filed.setdefault(gram[at], defaultdict(dict))[at, n]
                grams.setdefault(b" ".join(gram), set()).update([] if item is None else [item])

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by n-grams, merged and in order, and the items they come from."""
        found, items = [], set()
        for i in [i for i, word in enumerate(words) if word in self.filed]:
            for (at, n), grams in self.filed[words[i]].items():
                if i >= at and (hit := grams.get(b" ".join(words[i - at : i - at + n]))) is not None:
                    found.append((i - at, i - at + n))
                    items |= hit
        return merged(found), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, block_words: int = 1_000_000
) -> DataFrame:
    """``docs`` with a column ``contamination``: n_words, starts, ends, items.

    starts and ends are the word ranges of ``text`` inside any ``width`` consecutive words of a benchmark
    item; an item with fewer words counts as one passage. items holds the ids, as text and sorted, of the
    items that occur. Null and empty texts have no words; an item with a null id marks words but is not
    listed. An empty benchmark marks nothing, an empty table gives an empty result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    letters = items.select(F.sum(F.length(whole(F.col("text"))))).first()[0] or 0
    blocks = 1 + letters // (block_words * 6)
    marked = docs.withColumn("contamination", F.lit(None).cast(_struct(_HITS)))
    for block in range(blocks):
        if block:
            marked = stage(marked, "contamination")
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = spark.sparkContext.broadcast([tuple(row) for row in part.toLocalIterator()])
        marked = marked.withColumn("contamination", _search(passages, width)(F.col("text"), F.col("contamination")))
    return marked


def _struct(ddl: str) -> str:
    return "struct<" + ", ".join(":".join(field.split()) for field in ddl.split(", ")) + ">"


def _search(items, width: int):
    @F.pandas_udf(_HITS)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        passages = Passages(items.value, width)
        for texts, earlier in batches:
            rows = []
            for text, starts, ends, known in zip(texts, earlier["starts"], earlier["ends"], earlier["items"]):
                words = words_of(text)
                ranges, hit = passages.search(words)
                if starts is not None:
                    ranges, hit = merged([*ranges, *zip(starts, ends)]), hit | set(known)
                rows.append((len(words), [r[0] for r in ranges], [r[1] for r in ranges], sorted(hit)))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return search


def words_hit(contamination: str = "contamination") -> Column:
    """Number of words inside the ranges."""
    lengths = F.zip_with(f"{contamination}.starts", f"{contamination}.ends", lambda start, end: end - start)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def drop_contaminated(found: DataFrame) -> DataFrame:
    """Only the documents without any hit, as they were."""
    return found.where(F.size("contamination.starts") == 0).drop("contamination")
