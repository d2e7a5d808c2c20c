"""Score texts with a language model that mixes several context predictors.

A word is coded as a path of binary decisions through a tree of hash buckets,
then by its share of the bucket. For each decision there is one predictor
without context and one for each of the preceding words, whose hash selects a
row of counts. A mixer adds their log odds under weights gated by the depth of
the decision. The weights a text starts with are learnt from the training texts,
and refined after each stretch of it, from what has just been read.

Word counts grow with the corpus and are never gathered in one place. Documents
are packed in blocks; a block sends the distinct words it has, and gets back
their counts in the whole corpus.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.staging import stage

#: Tokens in a block, at least; the last document may exceed it.
BLOCK_TOKENS = 1_000_000
#: Decisions per word, and rows of counts per context.
DEPTH = 12
CONTEXTS = 128
#: Contexts: the word before, the one before that, and so on.
ORDERS = 3
#: Tokens before the first refinement of the weights; the stretches then double up to the second number.
FIRST_STRETCH, STRETCH = 16, 256
#: Weight of every context before any is learnt, and how firmly it is held against few decisions.
WEIGHT, HOLD = 0.6, 10.0

_BLOCK = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, n_bytes array<long>, "
    "tokens binary, words array<long>, counts array<int>"
)
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, bits_per_byte double"
)
#: Ends every text; no word holds white space.
_END = b"\n"


def is_held_out(doc_id: int | None, folds: int = 10) -> bool:
    """Whether the model must not learn from a document. A null id reads as empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == 0


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from xxhash import xxh64_intdigest

    def fresh():
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        return index, array("I"), [], [], [], []

    def close() -> pd.DataFrame:
        ids = np.frombuffer(tokens, np.uint32)
        words = np.fromiter(map(xxh64_intdigest, index), np.uint64, len(index)).view(np.int64)
        learnt = ids[np.repeat(~np.array(held_out), lengths)]
        counts = np.bincount(learnt, minlength=len(index)).astype(np.int32)
        row = {"block": (TaskContext.get().partitionId() << 32) + done, "tokens": zlib.compress(ids.tobytes(), 1)}
        row |= {"doc_ids": doc_ids, "held_out": held_out, "lengths": lengths, "n_bytes": n_bytes}
        return pd.DataFrame([row | {"words": words, "counts": counts}])

    done = 0
    index, tokens, doc_ids, held_out, lengths, n_bytes = fresh()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            doc_id = None if doc_id is pd.NA else int(doc_id)
            encoded = (text or "").encode("utf-8", "replace")
            words = [*encoded.lower().split(), _END]
            tokens.extend(map(index.__getitem__, words))
            doc_ids.append(doc_id)
            held_out.append(is_held_out(doc_id))
            lengths.append(len(words))
            n_bytes.append(len(encoded))
            if len(tokens) >= BLOCK_TOKENS:
                yield close()
                done += 1
                index, tokens, doc_ids, held_out, lengths, n_bytes = fresh()
    if doc_ids:
        yield close()


def buckets_of(words: np.ndarray) -> np.ndarray:
    """Leaf of the tree that a word's hash belongs to."""
    return (words.view(np.uint64) >> np.uint64(64 - DEPTH)).astype(np.int64)


def contexts_of(words: np.ndarray) -> np.ndarray:
    """Row of counts that a word selects for the words after it. Row 0 is the beginning of a text."""
    return 1 + (words.view(np.uint64) % np.uint64(CONTEXTS - 1)).astype(np.int64)


def earlier(values: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For each token, the value ``order`` tokens before it in its own text, else 0."""
    out = np.zeros_like(values)
    out[order:] = values[:-order]
    for i in range(order):
        at = starts + i
        out[at[at < len(out)]] = 0
    return out


def _context_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over a partition: how often each bucket follows each context in the training texts."""
    total = np.zeros(ORDERS * CONTEXTS << DEPTH, np.int64)
    for batch in batches:
        for row in batch.itertuples():
            tokens = np.frombuffer(zlib.decompress(row.tokens), np.uint32)
            words, lengths = np.asarray(row.words), np.asarray(row.lengths)
            learnt = np.repeat(~np.asarray(row.held_out, bool), lengths)
            buckets, contexts = buckets_of(words)[tokens], contexts_of(words)[tokens]
            starts = np.cumsum(lengths) - lengths
            for order in range(ORDERS):
                cell = ((order * CONTEXTS + earlier(contexts, starts, order + 1)) << DEPTH) + buckets
                total += np.bincount(cell[learnt], minlength=len(total))
    yield pd.DataFrame({"counts": [total.tobytes()]})


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0
    for batch in batches:
        for counts in batch["counts"]:
            total = total + np.frombuffer(counts, np.int64)
    if isinstance(total, np.ndarray):
        yield pd.DataFrame({"counts": [total.tobytes()]})


class Mixer:
    """Log odds of every decision for every context, and the mixing of them."""

    def __init__(self, bucket_mass: np.ndarray, counts: np.ndarray, trust: float = 20.0):
        self.bucket_mass, self.trust = bucket_mass, trust
        nodes, self.prior = self._tree(bucket_mass[None]), None
        share = nodes[1] / nodes[0]
        self.prior = np.log(share / (1 - share))[0].astype(np.float32)
        both, right = self._tree(counts.reshape(ORDERS * CONTEXTS, -1).astype(np.float64))
        self.share = share[0]
        self.both, self.right = (x.reshape(ORDERS, CONTEXTS, -1).astype(np.float32) for x in (both, right))
        here = (right + trust * share) / (both + trust)
        shift = np.log(here / (1 - here)) - self.prior
        self.shift = shift.reshape(ORDERS, CONTEXTS, -1).astype(np.float32)

    @staticmethod
    def _tree(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each inner node of the tree, numbered from 1 by level: what lies below it, and below its right side."""
        both, right = (np.full((len(leaves), 1 << DEPTH), x) for x in (1.0, 0.5))
        for level in range(DEPTH):
            halves = leaves.reshape(len(leaves), 1 << level, 2, -1).sum(axis=3)
            both[:, 1 << level : 2 << level] = halves.sum(axis=2)
            right[:, 1 << level : 2 << level] = halves[:, :, 1]
        return both, right

    def slopes(self, buckets: np.ndarray, contexts: list[np.ndarray], size: int = 8192) -> np.ndarray:
        """For each depth, the slope of training tokens' log probability in the weights, then its curvature.

        Each token is taken out of the counts that predict it, or contexts would seem to know more than they do.
        """
        levels = np.arange(DEPTH)
        total = np.zeros((DEPTH, ORDERS, 1 + ORDERS))
        for start in range(0, len(buckets), size):
            leaf = buckets[start : start + size, None]
            node = (1 << levels) + (leaf >> (DEPTH - levels))
            side = (leaf >> (DEPTH - 1 - levels) & 1).astype(np.float32)
            prior, share = self.prior[node], self.trust * self.share[node]
            shift = np.empty((DEPTH, len(leaf), ORDERS), np.float32)
            for k, c in enumerate(contexts):
                at = c[start : start + size, None], node
                right = self.right[k][at] - side + share
                shift[:, :, k] = (np.log(right / (self.both[k][at] - 1 + self.trust - right)) - prior).T
            odds = prior.T + WEIGHT * shift.sum(axis=2)
            chance = 1 / (1 + np.exp(-odds))
            turned = shift.transpose(0, 2, 1)
            total[:, :, :1] += turned @ (side.T - chance)[:, :, None]
            total[:, :, 1:] += turned @ (shift * (chance * (1 - chance))[:, :, None])
        return total

    def log10_of_buckets(
        self, buckets: np.ndarray, contexts: list[np.ndarray], weights: np.ndarray, rate: float = 0.02
    ) -> float:
        """log10 of the probability of a text's sequence of buckets, from the given weights on."""
        weights = weights.copy()
        levels = np.arange(DEPTH)
        total = 0.0
        start, stretch = 0, FIRST_STRETCH
        while start < len(buckets):
            leaf = buckets[start : start + stretch, None]
            node = (1 << levels) + (leaf >> (DEPTH - levels))
            side = (leaf >> (DEPTH - 1 - levels) & 1).astype(np.float32)
            shift = [self.shift[k][c[start : start + stretch, None], node] for k, c in enumerate(contexts)]
            odds = self.prior[node]
            for weight, x in zip(weights, shift):
                odds = odds + weight * x
            right = 1 / (1 + np.exp(-odds))
            total += np.log(np.maximum(1 - np.abs(side - right), 1e-7)).sum(dtype=np.float64)
            off = side - right
            for weight, x in zip(weights, shift):
                weight += rate * (off * x).sum(axis=0)
            start, stretch = start + stretch, min(2 * stretch, STRETCH)
        return total / np.log(10)


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: its log10 probability under the mixed model and under word counts alone.

    Reads ``doc_id`` and ``text``; other columns are ignored. A-Z counts as lower case, words are split at
    ASCII white space, and each text ends in one more token; a null text is just that. The model learns from
    documents that are not held out. Words are told apart by 64-bit hashes. An empty table gives an empty result.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score, score and
    bits_per_byte (null for an empty text).
    """
    spark = docs.sparkSession
    blocks = stage(docs.select("doc_id", "text").mapInPandas(_pack, _BLOCK), "token-blocks")
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "word"))
    of_word = Window.partitionBy("word")
    first = F.row_number().over(of_word.orderBy("block", "at")) == 1
    counted = words.select("block", "at", F.col("word.words").alias("word"), F.col("word.counts").alias("count"))
    counted = stage(counted.select("*", F.sum("count").over(of_word).alias("all"), first.alias("first")), "word-counts")
    bucket = F.shiftrightunsigned("word", 64 - DEPTH)
    known = F.count_if(F.col("first") & (F.col("all") > 0))
    sums = counted.groupBy(bucket.alias("bucket")).agg(F.sum("count").alias("n"), known.alias("known")).collect()
    mass = np.full(1 << DEPTH, 0.1 / (1 << DEPTH))
    for row in sums:
        mass[row["bucket"]] += row["n"] + 0.1 * row["known"]
    n_train = sum(row["n"] for row in sums)

    tables = blocks.drop("doc_ids", "counts").mapInPandas(_context_counts, "counts binary")
    parts = blocks.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // 16)
        tables = tables.repartition(parts).mapInPandas(_add_up, "counts binary")
    contexts = np.frombuffer(tables.first()["counts"], np.int64) if sums else np.zeros(ORDERS * CONTEXTS << DEPTH)
    model = spark.sparkContext.broadcast((mass, contexts))

    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, total = Mixer(*model.value), np.zeros((DEPTH, ORDERS, 1 + ORDERS))
        for batch in batches:
            for row in batch.itertuples():
                tokens = np.frombuffer(zlib.decompress(row.tokens), np.uint32)
                words, lengths = np.asarray(row.words), np.asarray(row.lengths)
                learnt = np.repeat(~np.asarray(row.held_out, bool), lengths)
                starts, preceding = np.cumsum(lengths) - lengths, contexts_of(words)[tokens]
                preceding = [earlier(preceding, starts, order + 1)[learnt] for order in range(ORDERS)]
                total += mixer.slopes(buckets_of(words)[tokens][learnt], preceding)
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    learnt = blocks.select("held_out", "lengths", "tokens", "words").mapInPandas(slopes, "cell int, value double")
    table = np.zeros((DEPTH, ORDERS, 1 + ORDERS))
    for row in learnt.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        table.flat[row["cell"]] = row["value"]
    steps = np.linalg.solve(table[:, :, 1:] + HOLD * np.eye(ORDERS), table[:, :, :1])[:, :, 0]
    first_weights = (WEIGHT + steps.T).astype(np.float32)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = Mixer(*model.value)
        everything = mixer.bucket_mass.sum()
        for batch in batches:
            for row in batch.itertuples():
                tokens = np.frombuffer(zlib.decompress(row.tokens), np.uint32)
                words, lengths = np.asarray(row.words), np.asarray(row.lengths)
                seen = np.zeros(len(words), np.int64)
                seen[row.at] = row.all
                buckets = buckets_of(words)
                in_base = np.log10((seen + 0.1) / everything)
                in_bucket = np.log10((seen + 0.1) / mixer.bucket_mass[buckets])
                starts = np.cumsum(lengths) - lengths
                preceding = contexts_of(words)[tokens]
                preceding = [earlier(preceding, starts, order + 1) for order in range(ORDERS)]
                out = []
                for i, (start, n) in enumerate(zip(starts, lengths)):
                    text = tokens[start : start + n]
                    path = mixer.log10_of_buckets(buckets[text], [c[start : start + n] for c in preceding], first_weights)
                    out.append((n, (seen[text] > 0).sum(), in_base[text].sum(), path + in_bucket[text].sum()))
                scored = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "score"])
                n_bytes = np.where(np.asarray(row.n_bytes) > 0, row.n_bytes, np.nan)
                yield scored.assign(
                    doc_id=pd.Series(row.doc_ids, dtype="Int64"),
                    held_out=row.held_out,
                    train_tokens=n_train,
                    bits_per_byte=-scored["score"] * np.log2(10) / n_bytes,
                )

    seen = counted.groupBy("block").agg(F.collect_list(F.struct("at", "all")).alias("seen"))
    seen = seen.select("block", "seen.at", "seen.all")
    return blocks.drop("counts").join(seen, "block").mapInPandas(score, _SCORES)
