"""Small document tables, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    """Invented words, some frequent."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "ten", "ur", "sa"]) for _ in range(r.randint(1, 5)))
    return " ".join(r.choice(["the", "of", "and"]) if r.random() < 0.3 else word() for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "one", "Two WORDS", "two words", "é É ß 日本語", "a\x00b \x85 c", "x " * 30_000]


def documents(spark, texts, sources=("web", None, "books", ""), **columns):
    """One row per text with ids 0, 1, ..., then a repeated row and one without an id."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    rows += rows[-1:] + [(None, "no id", None, None, None)] if rows else []
    return spark.createDataFrame(rows, SCHEMA)
