import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose
from tillflow.llm import jobs
from tillflow.llm.decontamination import drop_contaminated, find_contamination, words_hit
from tillflow.llm.lm_scoring import score_texts
from tillflow.llm.mixing import mix_sources, repeat_by_copies
from tillflow.llm.page_text import extract
from tillflow.llm.quality import score_documents


def brute_hits(text, items, width=10):
    """Number of words hit and the items that hit, by comparing every window."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    hit, found = set(), set()
    for item, other in items:
        gram = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (other or "").lower())
        n = min(width, len(gram))
        for i in range(len(gram) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == gram[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_contamination_matches_all_windows(spark, block_words):
    items = [(1, prose(50, 30)), (10, "the exam, question"), (2, "One"), (3, None), (4, "..."), (5, prose(51, 12))]
    texts = [*ODD_TEXTS[:-1], prose(1), prose(1) + "\n" + prose(50, 30), "THE exam: question! the", prose(51, 12)[20:]]
    docs = documents(spark, texts)
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    rows = found.select("text", "contamination.*", words_hit().alias("n_hit")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["items"]) == brute_hits(r["text"], items)
    clean = drop_contaminated(found)
    assert clean.columns == docs.columns and clean.count() == sum(r["n_hit"] == 0 for r in rows)


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing the excess again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full) or 1
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_mix_reaches_its_targets(spark):
    texts = [*ODD_TEXTS[:-1], *(prose(i, 5 + i % 90) for i in range(900))]
    sources = ["hot"] * 6 + ["web", None, "books", "", "é", "Z"]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["size"] == size and 0 <= r["copies"] <= 3
        sizes[r["source"]] += size
        taken[r["source"]] += size * r["copies"]
        target[r["source"]] = r["target"]
    assert target == pytest.approx(shares(sizes))
    assert all(abs(taken[s] - target[s]) <= 95 for s in sizes)
    again = mix_sources(docs.repartition(7)).collect()
    assert Counter((r["doc_id"], r["copies"]) for r in again) == Counter((r["doc_id"], r["copies"]) for r in rows)
    assert repeat_by_copies(mix_sources(docs)).count() == sum(r["copies"] for r in rows)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_language_model_scores(spark):
    texts = [*ODD_TEXTS, *(prose(i) for i in range(60))]
    rows = score_texts(documents(spark, texts)).collect()
    by_id = {i: t for i, t in enumerate(texts)} | {None: "no id"}
    words = lambda i: [*(by_id[i] or "").encode().lower().split(), b"\n"]
    held = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 10 == 0
    counts = Counter(w for r in rows if not held(r["doc_id"]) for w in words(r["doc_id"]))
    total = sum(counts.values())
    for r in rows:
        tokens = words(r["doc_id"])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held(r["doc_id"]), len(tokens), total)
        assert r["n_known"] == sum(w in counts for w in tokens)
        assert r["base_score"] == pytest.approx(base)
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_language_model_learns_how_far_to_trust_contexts(spark):
    r = random.Random(3)
    texts = [" ".join(f"w{r.randrange(300)}" for _ in range(100)) for _ in range(400)]
    unrelated = score_texts(documents(spark, texts)).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert unrelated[0] > 1.002 * unrelated[1]


def test_language_model_beats_word_counts_on_held_out_texts(spark, sf001):
    sums = jobs.language_model_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_quality_agrees_with_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    reviews = jobs.document_reviews(spark, sf001).where("doc_id % 2 = 0")
    scored = score_documents(docs, reviews).select("doc_id", "accepted")
    unseen = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    clean = [r["accepted"] for r in unseen if r["quality"] == 1 and r["toxic"] == 0]
    poor = [r["accepted"] for r in unseen if r["quality"] == 0]
    assert sum(clean) > 0.95 * len(clean) and sum(poor) < 0.1 * len(poor)


def test_quality_of_odd_rows(spark):
    # The insults are made up for the test.
    docs = documents(spark, [*ODD_TEXTS, *(prose(i) for i in range(40)), *("you stupid loser " + prose(i) for i in range(9))])
    rows = {r["doc_id"]: r["accepted"] for r in score_documents(docs).collect()}
    assert len(rows) == docs.count() - 1 and not rows[0] and not rows[1]
    assert all(rows[i] for i in range(9, 49)) and not any(rows[i] for i in range(49, 58))
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


# A made-up page with everything that isn't part of its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>My site</h1></header><nav><ul><li><a href=/a>Home</a></li><li>News</li></ul></nav>
<div class="cookie-notice">We use cookies. Accept?</div><div id=main><div class="post">
<h2>A  title</h2><p>First &amp; <b>longest</b> paragraph, with several words; and marks.<p>Second one,<br>two lines.</p>
<ul><li>Point one.</li><li>Point two.</li></ul><form><p>Your name: <input></p></form></div>
<div class="comments"><p>Great text, I liked it, all of it, really. Thank you so much for it, again and again.</p></div></div>
<aside>Other pages.</aside><footer>&copy; me</footer>"""


def test_page_text_keeps_the_article_only():
    article = ["A title", "First & longest paragraph, with several words; and marks.", "Second one, two lines."]
    assert extract(PAGE) == "\n\n".join([*article, "Point one.", "Point two."])


LONG = "A paragraph of the article, long enough to count as prose; it has commas, marks, and several clauses. " * 2


@pytest.mark.parametrize("part", ["<ul>{}</ul>", "<table>{}</table>", "<blockquote>{}</blockquote>", "<section id=one>{}</section>"])
def test_page_text_keeps_what_surrounds_a_long_part(part):
    row = {"<ul>": "<li>{}</li>", "<tab": "<tr><td>{}</td></tr>"}.get(part[:4], "<p>{}</p>")
    html = f"<body><article><h1>Title</h1><p>Intro.</p>{part.format(row.format(LONG) * 10)}<p>The end.</p></article>"
    assert extract(html).split("\n\n") == ["Title", "Intro.", *[LONG.strip()] * 10, "The end."]


def test_page_text_keeps_sections_named_like_other_text():
    html = f"""<article><div class="post-header"><h1>Title</h1></div><p>{LONG}</p>
<section id="related-work"><h2>Related work</h2><p>{LONG}</p></section><div id="social-history"><p>{LONG}</p></div>
<h2 id="search">Search</h2><p>{LONG}</p></article>"""
    text = LONG.strip()
    assert extract(html).split("\n\n") == ["Title", text, "Related work", text, text, "Search", text]


def test_page_text_drops_unlisted_menus_and_notices():
    html = f"""<body><div class="topbar"><ul><li><a href=/>Start</a></li><li><a href=/n>News</a></li></ul></div>
<div class="seitenleiste"><h3>Hinweis</h3><p>Heute zu.</p></div><h1>Title</h1><p>{LONG}</p><p>Short.</p><h2>More</h2><p>{LONG}</p>"""
    assert extract(html).split("\n\n") == ["Title", LONG.strip(), "Short.", "More", LONG.strip()]


def test_page_text_of_a_page_inside_a_form():
    html = f"<body><form action=/ id=page><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><select><option>One</select></form>"
    assert extract(html).split("\n\n") == ["Title", LONG.strip(), LONG.strip()]


@pytest.mark.parametrize(
    "start", ["<section id='comments'><h2>Comments</h2>", "<ol class=commentlist>", "<div class=kommentare>", "<div class=rightcol>"]
)
def test_page_text_drops_comments_and_side_columns(start):
    # The comments are made up for the test.
    html = f"<article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></article>{start}<p>Great text, I liked it, all of it, really.</p><p>So did I, thanks.</p>"
    assert extract(html).split("\n\n") == ["Title", LONG.strip(), LONG.strip()]
    inside = html.replace("</article>", "") + "</article>"
    assert extract(inside).split("\n\n") == ["Title", LONG.strip(), LONG.strip()]


@pytest.mark.parametrize("part", ["<a ", "<a b='c\" ", '<a ">"', "<div>", "<div>word ", "<b>", "<!", "<title ", "</p", "<form><p>a"])
def test_page_text_of_broken_pages_takes_seconds_at_most(part):
    began = time.process_time()
    assert extract("<p>Text." + part * (1_000_000 // len(part))).startswith("Text.")
    assert time.process_time() - began < 30


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("plain", "plain"), ("<p>a<script>b", "a"), ("1 < 2", "1 < 2"), ("<nav>a</nav>", "")])
def test_page_text_of_odd_pages(html, text):
    assert extract(html) == text


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pipeline_writes_what_its_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    fit = corpus_pipeline.keep_fit(spark, docs, sf0001)
    assert fit.columns == docs.columns and 0 < fit.count() < docs.count()
    written = corpus_pipeline.run(spark, sf0001)
    assert 0 < written.count() and written.where("n_tokens < 1").count() == 0
    assert written.join(fit, "doc_id", "left_anti").count() == 0


def test_pipeline_stages_keep_columns_named_like_their_own(spark, sf0001):
    names = ["quality", "accepted", "contamination", "size", "source_size", "target", "copies", "fingerprint", "kept"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, sf0001)
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.distinct().join(docs, docs.columns, "left_anti").count() == 0
