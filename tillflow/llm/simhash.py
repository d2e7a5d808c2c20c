"""Near-duplicates by SimHash fingerprints, filtered on a ring of segments.

Two 64-bit fingerprints that differ in at most ``k`` bits, laid out on a ring of
``m`` segments, have a place from which every chain of ``l`` segments holds at
most ``l * k / m`` differences. The first segments of that chain, as long as the
budget is below one, are therefore equal. Fingerprints meet by these equal segments.

Where just two meet, which is how most chance meetings are, the pair must keep
within the growing budgets of all longer chains, up to the whole ring. That is the
Hamming check. Where more meet, they aren't compared in pairs: fingerprints at most
``k`` bits apart are those that reach a common point within ``k / 2`` bits of
each. Each goes to the points it can reach by flipping bits outside the segments it
shares. However many near copies a text has, few of them meet at any one point.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.staging import stage

BITS = 64
SEGMENTS = 16
#: Largest number of differing bits; each fingerprint then reaches half as many.
MAX_DISTANCE = 2


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; zero without words.

    Words are split at ASCII white space, A-Z in lower case. A text shorter than a shingle is one shingle.
    A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), ">u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 10_000):
        part = hashes[start : start + 10_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column | str, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(map(partial(fingerprint, shingle=shingle), texts), dtype="int64")

    return simhash(text)


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with component_id and kept, from its columns ``doc_id`` and ``fingerprint``.

    Fingerprints at most ``MAX_DISTANCE`` bits apart are linked, over any number of steps. component_id is
    the smallest ``doc_id`` of all linked documents, null only if none has an id. One row of each component
    is kept: one with that ``doc_id``. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("component_id", "kept")]
    rows = stage(docs.select(*columns, F.monotonically_increasing_id().alias("_row")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("_row").alias("row")))
    distinct = stage(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    roots = connected_components(_links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    members = stage(
        distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    linked = members.join(members.groupBy("root").agg(F.min("first").alias("_first")), "root")
    return rows.join(linked.select("fingerprint", "_first"), "fingerprint").select(
        *columns, F.col("_first.doc_id").alias("component_id"), (F.col("_row") == F.col("_first.row")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns as they were."""
    marked = docs.select(F.struct("*").alias("document"), "doc_id", fingerprint_column("text").alias("fingerprint"))
    return link_near_duplicates(marked).where("kept").select("document.*")


def _chain_bits(start: int, length: int) -> int:
    """The bits of ``length`` segments of the ring from ``start`` on."""
    width = BITS // SEGMENTS
    return sum(1 << ((start + i) % SEGMENTS * width + b) for i in range(length) for b in range(width))


def _within_budgets(a: str, b: str) -> Column:
    """Whether the differences of a pair keep within the budget of every chain from its ``start`` on."""
    budgets = {length * MAX_DISTANCE // SEGMENTS: length for length in range(1, SEGMENTS + 1)}
    within = F.lit(True)
    for budget, longest in budgets.items():
        masks = F.array(*[F.lit(_signed(_chain_bits(start, longest))) for start in range(SEGMENTS)])
        differing = F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(masks[F.col("start")])
        within = within & (F.bit_count(differing) <= budget)
    return within


def _links(distinct: DataFrame) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints within ``MAX_DISTANCE`` of each other."""
    equal = -(-SEGMENTS // MAX_DISTANCE) - 1  # segments before the budget reaches one difference
    chains = []
    for start in range(SEGMENTS):
        bits = _chain_bits(start, equal)
        chain = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
        chains.append(F.struct(F.lit(start).alias("start"), chain.alias("chain"), F.lit(_signed(~bits)).alias("free")))
    spread = distinct.select("fingerprint", F.inline(F.array(*chains)))
    met = spread.groupBy("start", "chain").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    shared = stage(met.where("n > 1"), "shared-chains")
    pairs = shared.where((F.col("n") == 2) & _within_budgets("a", "b")).select("a", "b")
    crowded = spread.join(shared.where("n > 2"), ["start", "chain"], "left_semi")
    return pairs.unionByName(_links_by_points(crowded.groupBy("fingerprint").agg(F.bit_or("free").alias("free"))))


def _links_by_points(free: DataFrame) -> DataFrame:
    """Edges between fingerprints that reach a common point by flipping at most one of their ``free`` bits."""
    bits = [F.lit(_signed(1 << b)) for b in range(BITS)]
    flips = F.filter(F.array(*bits), lambda bit: F.col("free").bitwiseAND(bit) != 0)
    points = F.concat(F.array("fingerprint"), F.transform(flips, lambda bit: F.col("fingerprint").bitwiseXOR(bit)))
    meetings = free.select("fingerprint", F.explode(points).alias("point")).groupBy("point")
    met = meetings.agg(F.collect_list("fingerprint").alias("met")).where(F.size("met") > 1)
    return met.select(F.array_min("met").alias("a"), F.explode("met").alias("b"))


def _signed(bits: int) -> int:
    bits &= (1 << BITS) - 1
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
