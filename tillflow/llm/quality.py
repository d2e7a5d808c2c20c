"""Classify documents as fit for training or not, from labellers that are often wrong.

Heuristic labellers each look at one symptom and vote unfit, fit, or not at all;
people's reviews of some documents are one more vote. Expectation-maximisation
estimates from all documents how far each labeller can be trusted, and combines
the votes to a probability. Those posterior labels train a linear scorer over
hashed words, beginnings of words and the votes, which then judges every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tokenizing import release_pieces

#: Whole texts that a task hands to Python at a time.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Hashed weights of the scorer.
DIMENSIONS = 1 << 18
#: About how many documents the scorer is trained on, reviewed ones first.
TRAINING_DOCUMENTS = 10_000
#: Lengths of the beginnings of words that count as features.
PREFIXES = (3, 4, 5, 6, 7)

INSULTS = frozenset(
    "asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiotic imbecile jerk loser moron moronic "
    "pathetic scum scumbag stupid trash vermin worthless".split()
)
SYMBOLS = "#$%&*+<=>@\\^_`{|}~"
ABSTAIN, FIT, UNFIT = -1, 0, 1

_WORD = re.compile(r"\w+")


def _grade(value: float, fit: float, unfit: float) -> int:
    return UNFIT if value >= unfit else FIT if value <= fit else ABSTAIN


def votes_of(text: str, words: set[str]) -> tuple[int, ...]:
    """One vote per labeller. ``words`` are the text's distinct words in lower case."""
    runs, lines = text.split(), [line for line in text.split("\n") if line]
    n = max(1, len(runs))
    return (
        _grade(sum(map(text.count, SYMBOLS)) / n, 0.05, 0.3),
        _grade(text.count("!") / n, 0.05, 0.3),
        _grade(sum(map(str.isupper, runs)) / n if n > 9 else 0, 0.1, 0.4),
        _grade(sum(map(eq, runs, runs[1:])) / n, 0.05, 0.2),
        _grade(1 - len(set(lines)) / max(1, len(lines)), 0.3, 0.7) if len(lines) > 4 else ABSTAIN,
        _grade(1 - len(words) / n, 0.85, 0.97) if n < 5_000 else ABSTAIN,
        _grade(len(text) / n, 12, 40),
        UNFIT if not runs else FIT,
        UNFIT if INSULTS & words else FIT,
    )


def features_of(word: str) -> list[int]:
    """Hashed weights that a word adds up: its own and those of its beginnings."""
    parts = [word, *(word[:n] + "-" for n in PREFIXES if n < len(word))]
    return [zlib.crc32(part.encode("utf-8", "replace")) % DIMENSIONS for part in parts]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def combine_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of being unfit for each pattern of votes (patterns x labellers).

    A document is fit, or unfit in one of as many ways as there are labellers; who has the symptom of a
    labeller gets its vote. Expectation-maximisation estimates how common each way is and how often every
    labeller gives each vote to the documents of each, so false alarms and overlaps show. ``counts`` tells
    how many documents have a pattern. It starts from: an unfit vote is right nine times in ten.
    """
    cast = np.stack([votes == v for v in (ABSTAIN, FIT, UNFIT)], axis=2).astype(float)
    alarms = (votes == UNFIT).T
    fit = np.where(alarms.any(axis=0), 0.1, 1.0)
    belief = np.vstack([fit, alarms * (1 - fit) / np.maximum(1, alarms.sum(axis=0))])
    possible = np.vstack([np.ones(len(votes), bool), alarms])
    for _ in range(rounds):
        share = belief * counts
        total = share.sum(axis=1)
        habits = (np.einsum("cp,plv->clv", share, cast) + 0.01) / (total[:, None, None] + 0.03)
        score = np.log(total + 0.01)[:, None] + np.einsum("clv,plv->cp", np.log(habits), cast)
        score = np.where(possible, score, -np.inf)
        belief = np.exp(score - score.max(axis=0))
        belief /= belief.sum(axis=0)
    return 1 - belief[0]


class LinearScorer:
    """Logistic regression over the votes and the distinct words; long and short documents weigh the same."""

    def __init__(self, votes: np.ndarray, words: np.ndarray, bias: float = 0.0):
        self.votes, self.words, self.bias = votes, words, bias
        self._weights: list[float] = []
        self._of_word: dict[str, float] = {}

    def judge(self, text: str | None) -> float:
        """Log odds of being unfit."""
        words = words_of(text)
        return self.score(votes_of(text or "", words), words)

    def score(self, votes: tuple[int, ...], words: set[str]) -> float:
        known = self._of_word
        self._weights = self._weights or self.words.tolist()
        if len(known) > 200_000:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = sum(map(self._weights.__getitem__, features_of(word)))
        return self._odds(votes, sum(map(known.__getitem__, sorted(words))), len(words))

    def _odds(self, votes, total: float, n: int) -> float:
        return self.bias + self.votes[range(len(votes)), votes].sum() + total / max(1, n) ** 0.5

    def train(self, rows: list[tuple], targets: np.ndarray, steps: int = 50_000, rate: float = 0.1) -> None:
        """Fit to rows of votes, features and number of words; a fifth of the rows only sets the threshold."""
        shuffled = np.random.default_rng(7)
        order = shuffled.permutation(len(rows))
        held_out, fitted = order[: len(rows) // 5], order[len(rows) // 5 :]
        balance = (1 - targets).sum() / max(1.0, targets.sum())
        seen = np.full(DIMENSIONS, 1e-3)
        for _ in range(1 + steps // max(1, len(fitted))):
            for i in shuffled.permutation(fitted):
                votes, (features, counts), n = rows[i]
                odds = self._odds(votes, self.words[features] @ counts, n)
                off = targets[i] - 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
                off *= balance if targets[i] > 0.5 else 1
                self.bias += off / 50
                self.votes[range(len(votes)), votes] += rate * off
                step = off * counts / max(1, n) ** 0.5
                seen[features] += step**2
                self.words[features] += rate * step / np.sqrt(seen[features])
        if len(held_out):
            odds = np.array([self._odds(rows[i][0], self.words[rows[i][1][0]] @ rows[i][1][1], rows[i][2]) for i in held_out])
            self.bias -= best_threshold(odds, targets[held_out] > 0.5)


def best_threshold(odds: np.ndarray, unfit: np.ndarray) -> float:
    """The cut with the fewest wrong sides, in the middle of its gap; zero if there is only one side."""
    if unfit.all() or not unfit.any():
        return 0.0
    order = np.argsort(odds)
    odds, unfit = odds[order], unfit[order]
    wrong = np.cumsum(unfit)[:-1] + (~unfit).sum() - np.cumsum(~unfit)[:-1]
    best = np.flatnonzero(wrong == wrong.min())
    gap = best[np.argmax(odds[best + 1] - odds[best])]
    return float(odds[gap] + odds[gap + 1]) / 2


def score_documents(docs: DataFrame, reviews: DataFrame | None = None, accept: float = 0.5) -> DataFrame:
    """``docs`` with quality, the probability of being fit for training, and accepted: whether that reaches ``accept``.

    Reads ``doc_id`` and ``text``; null counts as empty, and texts without words are unfit. Equal texts get
    equal scores. ``reviews`` has doc_id and unfit (boolean) for any of the documents; of repeated ones, a
    single unfit counts, and null ones are ignored. The labellers' accuracies come from all documents, the scorer's
    weights from about ``TRAINING_DOCUMENTS`` chosen by a hash. An empty table gives an empty result.

    Texts can be long, so the session's Arrow batches are limited to ``BATCH_ROWS`` rows from then on.
    """
    spark = docs.sparkSession
    if int(spark.conf.get(_BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))

    @F.pandas_udf("array<int>")
    def votes(texts: pd.Series) -> pd.Series:
        release_pieces()
        return texts.map(lambda text: votes_of(text or "", words_of(text)))

    @F.pandas_udf("votes array<int>, features binary, n int")
    def training_row(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            features = np.array([f for word in words for f in features_of(word)], np.int32)
            rows.append((votes_of(text or "", words), features.tobytes(), len(words)))
        return pd.DataFrame(rows, columns=["votes", "features", "n"])

    if reviews is None:
        reviews = spark.createDataFrame([], "doc_id long, unfit boolean")
    reviewed = reviews.where("doc_id is not null").groupBy("doc_id").agg(F.max("unfit").cast("int").alias("_review"))
    review = F.coalesce("_review", F.lit(ABSTAIN))
    voted = docs.select("doc_id", votes("text").alias("votes")).join(reviewed, "doc_id", "left")
    patterns = voted.groupBy(F.concat("votes", F.array(review)).alias("votes")).count().collect()
    scorer = LinearScorer(np.zeros((len(patterns[0]["votes"]) - 1 if patterns else 0, 3)), np.zeros(DIMENSIONS))
    if patterns:
        cast, counts = np.array([p["votes"] for p in patterns]), np.array([p["count"] for p in patterns])
        unfit = dict(zip(map(tuple, cast.tolist()), combine_votes(cast, counts)))
        known = counts[cast[:, -1] != ABSTAIN].sum()
        of_known = min(1.0, TRAINING_DOCUMENTS / max(1, known))
        of_rest = min(1.0, max(0, TRAINING_DOCUMENTS - known) / max(1, counts.sum() - known))
        lot = F.xxhash64(F.lit(5), "doc_id", "text") / 2.0**64 + 0.5
        chosen = docs.select("doc_id", "text", lot.alias("_lot")).where(F.col("_lot") <= max(of_known, of_rest))
        chosen = chosen.join(reviewed, "doc_id", "left").where(
            F.col("_lot") <= F.when(F.col("_review").isNull(), of_rest).otherwise(of_known)
        )
        sample = chosen.select(training_row("text").alias("row"), review.alias("review")).select("row.*", "review").collect()
        rows = [(tuple(r["votes"]), np.unique(np.frombuffer(r["features"], np.int32), return_counts=True), r["n"]) for r in sample]
        scorer.train(rows, np.array([unfit[*r["votes"], r["review"]] for r in sample]))
    trained = spark.sparkContext.broadcast((scorer.votes, scorer.words, scorer.bias))

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_pieces()
        scorer = LinearScorer(*trained.value)
        for texts in batches:
            odds = np.fromiter(map(scorer.judge, texts), float, len(texts))
            yield pd.Series(1 / (1 + np.exp(np.clip(odds, -50, 50))), dtype="float64")

    scored = docs.withColumn("quality", quality("text"))
    return scored.withColumn("accepted", F.col("quality") >= accept)
