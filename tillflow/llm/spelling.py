"""Group the words of a corpus with the spelling they most likely stand for.

Words one letter apart differ little in how often they use each group of letters:
one group may gain a letter and one may lose one. So words are arranged in a trie,
by their length and then by the count of one letter group after another. A
depth-first search takes all words along at once, each with a budget of one letter
too many and one too few, and drops a word where its budget is overspent. Words
that reach a leaf are compared with those in it, letter by letter.

The first levels of the trie are the key of a shuffle. Each word is sent to its own
subtree and to the few that its budget can reach, so no task needs all words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.staging import stage

#: Groups that letters fall into, by their code; the first ones hold frequent letters.
GROUPS = 16
#: Groups whose counts, after the length, tell the subtrees of different tasks apart.
SHARED = 3
#: A subtree with so few words is a leaf.
LEAF = 8
#: Letters compared at a time, and distinct words counted before they are handed on.
COMPARED, COUNTED = 4_000_000, 200_000

_LETTERS = re.compile(rb"[a-z\xC0-\xFF]+")
_TOO_MANY, _TOO_FEW = 1, 2


def letters_of(text: str | None) -> bytes:
    """The text with one byte for each character: A-Z in lower case, letters up to U+00FF, and others as a question mark."""
    return (text or "").encode("latin-1", "replace").lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z and of those from U+00C0 to U+00FF, A-Z in lower case."""
    return _LETTERS.findall(letters_of(text))


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """word and n, its occurrences in all of ``text``, for words of that length and number at least."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            words = [word for word in seen if len(word) >= least_length]
            texts = pd.Series([w.decode("latin-1") for w in words], dtype=object)
            return pd.DataFrame({"word": texts, "n": pd.Series([seen[w] for w in words], dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    words = docs.select("text").mapInPandas(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters of each group every word has (words x groups)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    groups = (ord("e") - np.frombuffer(b"".join(words), np.uint8).astype(np.int16)) % GROUPS
    cells = np.repeat(np.arange(len(words)), lengths) * GROUPS + groups
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def subtrees_reached(length: int, counts: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The word's own subtree, then those with near words that aren't the ones to look for it themselves."""
    steps = range(len(counts))

    def moved(more: int | None, less: int | None = None) -> tuple[int, ...]:
        return tuple(n + (i == more) - (i == less) for i, n in enumerate(counts))

    same = [moved(i) for i in steps] + [moved(i, j) for i in steps for j in steps[i + 1 :] if counts[j]]
    longer = [counts, *(moved(i) for i in steps)]
    return [(length, *counts), *((length, *x) for x in same), *((length + 1, *x) for x in longer)]


def candidates(tree: np.ndarray, counts: np.ndarray, spent: np.ndarray, own: bool) -> Iterator[tuple[np.ndarray, int, int]]:
    """Words that reach a leaf within their budget, and the leaf's range in ``tree`` (sorted letter counts).

    With ``own``, the words are those of the tree, and each looks only for words after itself.
    """
    stack = [(0, 0, len(tree), np.arange(len(counts)), spent)]
    while stack:
        depth, lo, hi, words, spent = stack.pop()
        if own:
            before = words < hi - 1
            words, spent = words[before], spent[before]
        if not len(words):
            continue
        if depth == GROUPS or hi - lo <= LEAF:
            yield words, lo, hi
            continue
        level, have = tree[lo:hi, depth], counts[words, depth]
        cuts = [0, *(np.flatnonzero(level[1:] != level[:-1]) + 1).tolist(), hi - lo]
        for start, end in zip(cuts, cuts[1:]):
            off = level[start] - have
            cost = np.where(off > 0, _TOO_MANY, np.where(off < 0, _TOO_FEW, 0))
            within = (abs(off) <= 1) & (cost & spent == 0)
            if within.any():
                stack.append((depth + 1, lo + start, lo + end, words[within], (spent | cost)[within]))


def one_letter_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each pair of rows: whether one letter replaced, or one added to the shorter word, makes them equal."""
    width = words.shape[1]
    if width == others.shape[1]:
        return (words != others).sum(axis=1) == 1
    from_front = np.logical_and.accumulate(words == others[:, :width], axis=1).sum(axis=1)
    from_back = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_front + from_back >= width


def near_pairs(tree: list[bytes], words: list[bytes] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (index in ``words``, index in ``tree``) one letter apart; without ``words``, each pair within ``tree`` once.

    All words of ``tree`` have one length, all of ``words`` the same or one less.
    """
    own = words is None
    counts = letter_counts(tree)
    order = np.lexsort(counts.T[::-1])
    letters = np.frombuffer(b"".join(tree), np.uint8).reshape(len(tree), -1)[order]
    counts = counts[order]
    theirs, asking = (letters, counts) if own else (np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1), letter_counts(words))
    spent = np.full(len(asking), 0 if theirs.shape[1] == letters.shape[1] else _TOO_FEW)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held: list[tuple[np.ndarray, np.ndarray]] = []
    most = max(1, COMPARED // letters.shape[1])

    def compare() -> None:
        a, b = (np.concatenate(x) for x in zip(*held))
        for start in range(0, len(a), most):
            x, y = a[start : start + most], b[start : start + most]
            if own:
                x, y = x[x < y], y[x < y]
            near = one_letter_apart(theirs[x], letters[y])
            found.append((x[near], y[near]))
        held.clear()

    size = 0
    for reached, lo, hi in candidates(counts, asking, spent, own):
        for leaf in range(lo, hi):
            held.append((reached, np.full(len(reached), leaf)))
            size += len(reached)
            if size > most:
                compare()
                size = 0
    if held:
        compare()
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(x) for x in zip(*found))
    return order[a] if own else a, order[b]


def _near_in_subtree(rows: pd.DataFrame) -> pd.DataFrame:
    """How many near words each word has here, and the most frequent one; words of the subtree itself are all listed."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words = [w.encode("latin-1") for w in rows["word"]]
    own = rows["own"].to_numpy()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    home = np.flatnonzero(own)
    pairs = []
    if len(home):
        tree = [words[i] for i in home]
        a, b = near_pairs(tree)
        pairs.append((home[a], home[b]))
        for length in (len(tree[0]) - 1, len(tree[0])):
            guests = np.flatnonzero(~own & (lengths == length))
            if len(guests):
                a, b = near_pairs(tree, [words[i] for i in guests])
                pairs.append((guests[a], home[b]))
    a, b = (np.concatenate([home[:0], *side]) for side in zip(*pairs)) if pairs else (home, home)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    near = np.bincount(a, minlength=len(words))
    # Rows are sorted, so the near word to prefer is the first.
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, b)
    listed = np.flatnonzero(own | (near > 0))
    texts, numbers = [*rows["word"], None], [*rows["n"], None]
    return pd.DataFrame(
        {
            "word": pd.Series([texts[i] for i in listed], dtype=object),
            "n": [numbers[i] for i in listed],
            "n_near": near[listed],
            "near": pd.Series([texts[i] for i in best[listed]], dtype=object),
            "near_n": pd.array([numbers[i] for i in best[listed]], "Int64"),
        }
    )


def group_spellings(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """For each of ``words`` (word, n; no word twice): n_near, form, form_n and root.

    Words are near if one letter added, left out or replaced makes them equal. ``form`` is the most frequent near word,
    the first by code points among equals, if it is at least ``ratio`` times as frequent, else null; ``ratio`` must
    exceed 1. ``root`` is where the forms lead from word to word: the word itself if it has none. Words consist of
    letters up to U+00FF. An empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = letter_counts([w.encode("latin-1") for w in batch["word"]])[:, :SHARED].tolist()
            reached = [subtrees_reached(len(w), tuple(c)) for w, c in zip(batch["word"], counts)]
            copies = [len(x) for x in reached]
            yield pd.DataFrame(
                {
                    "subtree": pd.Series([" ".join(map(str, key)) for keys in reached for key in keys], dtype=object),
                    "word": pd.Series(np.repeat(np.array(batch["word"], object), copies), dtype=object),
                    "n": np.repeat(batch["n"].to_numpy(), copies),
                    "own": [i == 0 for keys in reached for i in range(len(keys))],
                }
            )

    sent = words.select("word", "n").mapInPandas(spread, "subtree string, word string, n long, own boolean")
    found = sent.groupBy("subtree").applyInPandas(
        _near_in_subtree, "word string, n long, n_near long, near string, near_n long"
    )
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    merged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    led = -F.col("best.less") >= ratio * F.col("n")
    forms = stage(
        merged.select(
            "word", "n", "n_near", F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n")
        ),
        "spelling-forms",
    )
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word with a form leads to. Every round doubles the steps taken, so few are needed."""
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stage(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        led = roots.join(further, "root", "left")
        if led.where("next is not null").isEmpty():
            return roots
        roots = led.select("word", F.coalesce("next", "root").alias("root"))
