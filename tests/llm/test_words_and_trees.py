"""Spelling groups, dataset manifests and shards, against plain-Python versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose
from tillflow.llm import manifest, spelling
from tillflow.llm.jobs import document_shards
from tillflow.llm.manifest import build_manifest, fold, record_digest
from tillflow.llm.sharding import accepted_shares, shard_documents
from tillflow.llm.spelling import count_words, group_spellings


def near(a, b):
    """One letter added, left out or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(words, ratio=2):
    form, out = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(w, word)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= ratio * n else None
        out[word] = len(others)
    for word, count in out.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (words[word], count, form[word], words.get(form[word]), root)
    return out


def test_spelling_groups_match_all_pairs(spark):
    r = random.Random(4)
    words = {"x" * 3000: 5, "x" * 2999: 10, "éclair": 7, "eclair": 3, "clair": 20, "aaaaa": 4, "aaaaaa": 8, "aaaaaaa": 16}
    for _ in range(700):
        words["".join(r.choice("aetéÿzk") for _ in range(r.randint(5, 7)))] = r.choice([3, 3, 4, 6, 6, 12, 50])
    rows = group_spellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    want = plain_groups(words)
    assert {x["word"]: (x["n"], x["n_near"], x["form"], x["form_n"], x["root"]) for x in rows} == want
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], "word string, n long"), ratio=1)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    docs = documents(spark, [*ODD_TEXTS, "Été ÉTÉS ÉtÉs ÉtÉs many Many-manyX", "x" * 70_000 + " xxxxx" * 3])
    rows = {r["word"]: r["n"] for r in count_words(docs, 4, 2).collect()}
    # The last row occurs twice.
    assert rows == {"ÉtÉs": 3, "many": 2, "xxxxx": 6, "words": 2, "x" * 70_000: 2}
    assert count_words(spark.createDataFrame([], SCHEMA)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The top of a tree, and for each leaf what stands before and after its ancestors."""
    proofs, nodes, holds = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in holds[i]:
                    proofs[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, holds = [digest(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in holds[i]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, stretch, groups", [(2, 1024, 5), (2, 8, 5), (3, 9, 13), (2, 4, 1)])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, fanout, stretch, groups):
    monkeypatch.setattr(manifest, "STRETCH", stretch)
    names = [None, "", "en", "é", "Z", *map(str, range(20))][:groups]
    rows = [(i * 7 % 211 if i % 50 else None, names[min(groups - 1, i % 7 * i % 23)], f"text {i % 90}") for i in range(200)] + [(5, names[-1], "one more")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root string")
    leaves = docs.withColumn("leaf", record_digest("doc_id", "lang", "root"))
    got = build_manifest(leaves.repartition(5), "lang", ["doc_id"], fanout).withColumn("folded", fold("leaf", "proof")).collect()
    write = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[1]].append((row[0] is not None, row[0] or 0, digest(*map(write, row))))
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(by_lang[lang])], fanout) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order], fanout)
    want = Counter(
        (lang, leaf, trees[lang][0], root, (*proof, *upper[i]))
        for i, lang in enumerate(order)
        for (*_, leaf), proof in zip(sorted(by_lang[lang]), trees[lang][1])
    )
    assert Counter((r["lang"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in got) == want
    assert {r["folded"] for r in got} == {root}


def test_manifest_of_an_empty_table(spark):
    leaves = spark.createDataFrame([], SCHEMA).withColumn("leaf", record_digest("doc_id"))
    assert build_manifest(leaves, "lang", ["doc_id"]).count() == 0


def test_shards_are_even_and_keep_links_together(spark):
    links = ["hot"] * 700 + [f"pair {i // 2}" for i in range(400)] + [f"five {i // 5}" for i in range(500)] + [None] * 300 + ["single"] * 1
    rows = [(i, link, "own") for i, link in enumerate(links)] + [(None, None, "own"), (7, "hot", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, link string, slot string")
    got = shard_documents(docs, 8).collect()
    assert Counter((r["doc_id"], r["link"]) for r in got) == Counter(x[:2] for x in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shards = defaultdict(set)
    for r in got:
        shards[r["link"]].add(r["shard"])
    torn = sum(len(x) > 1 for link, x in shards.items() if link not in (None, "hot"))
    assert torn <= 0.05 * len(shards) and len(shards["hot"]) <= 6
    again = shard_documents(docs.repartition(7), 8).collect()
    assert Counter((r["doc_id"], r["shard"]) for r in again if r["link"] != "hot") == Counter((r["doc_id"], r["shard"]) for r in got if r["link"] != "hot")


@pytest.mark.parametrize("texts", [[], ["one"], ["same"] * 40, [prose(i) for i in range(33)], ODD_TEXTS])
def test_shards_of_small_tables(spark, texts):
    docs = documents(spark, texts).withColumn("link", F.col("text"))
    sizes = Counter(r["shard"] for r in shard_documents(docs, 4).collect())
    counts = [sizes[i] for i in range(4)]
    assert sum(counts) == docs.count() and max(counts) - min(counts) <= 1


def test_quotas_respect_capacity():
    wishes = {(0, 1): 50, (1, 0): 10, (2, 1): 40, (1, 2): 5}
    shares = accepted_shares(wishes, [60, 90, 50], 100)
    moved = lambda at: sum(n * shares[m] * ((m[1] == at) - (m[0] == at)) for m, n in wishes.items())
    assert all(load + moved(i) <= 100.2 for i, load in enumerate([60, 90, 50])) and moved(1) > 9


def test_documents_with_equal_texts_share_a_shard(spark, sf0001):
    rows = document_shards(spark, sf0001).collect()
    shards = defaultdict(set)
    for r in rows:
        shards[r["text_crc32"], r["size"]].add(r["shard"])
    assert all(len(x) == 1 for x in shards.values())
