import hashlib
import random
from collections import defaultdict

import pandas as pd
import xxhash

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose
from tillflow.llm.components import connected_components
from tillflow.llm.exact_dedup import exact_duplicates
from tillflow.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_column, link_near_duplicates


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups_match_plain_grouping(spark):
    texts = ODD_TEXTS + [prose(i % 7).upper() if i % 3 else prose(i % 7) for i in range(60)] + ["same"] * 300
    docs = documents(spark, texts)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[lowered(row["text"])].append(row["doc_id"])
    want = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for share in (0.0005, 0.2):
        rows = exact_duplicates(docs, share).collect()
        assert len(rows) == docs.count()
        assert sum(r["kept"] for r in rows) == len(want)
        for r in rows:
            ids = want[r["text_sha256"]]
            assert r["group_size"] == len(ids)
            assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
            assert not r["kept"] or r["doc_id"] == r["keep_id"]


def brute_components(fingerprints, distance):
    """doc_id -> smallest linked doc_id, by comparing all pairs."""
    root = {i: i for i in fingerprints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in fingerprints.items():
        for j, b in fingerprints.items():
            if i < j and bin((a ^ b) & (2**64 - 1)).count("1") <= distance:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in root}


def test_near_duplicate_groups_match_all_pairs(spark):
    r = random.Random(5)
    prints = [r.getrandbits(64) - 2**63 for _ in range(40)]
    for _ in range(260):
        flips = sum(1 << b for b in r.sample(range(63), r.choice([0, 1, 2, 3, 4])))
        prints.append(r.choice(prints) ^ flips)
    rows = dict(enumerate(prints))
    linked = link_near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, fingerprint long")).collect()
    want = brute_components(rows, 2)
    assert {x["doc_id"]: x["component_id"] for x in linked} == want
    assert {x["doc_id"] for x in linked if x["kept"]} == set(want.values())


def test_lone_pairs_are_linked_up_to_the_distance(spark):
    r, rows = random.Random(6), {}
    for i in range(600):
        first = r.getrandbits(64) - 2**63
        rows[2 * i] = first
        flips = sum(1 << b for b in r.sample(range(64), i % 5))
        rows[2 * i + 1] = ((first ^ flips) + 2**63) % 2**64 - 2**63
    linked = link_near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, fingerprint long")).collect()
    assert {x["doc_id"]: x["component_id"] for x in linked} == {i: i if i // 2 % 5 > 2 else i // 2 * 2 for i in rows}


def test_fingerprints_match_a_count_of_each_bit():
    for text in [*filter(None, ODD_TEXTS), prose(3), prose(4, 1000), "a b", "a b c", "a b c d"]:
        words = lowered(text).encode().split()
        n = min(3, len(words))
        shingles = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) % 2**64 == bits


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, prose(1, 400), prose(1, 400) + " end"])
    marked = docs.select("doc_id", "text", fingerprint_column("text").alias("fingerprint"))
    rows = link_near_duplicates(marked).collect()
    assert len(rows) == docs.count()
    assert {r["component_id"] for r in rows if not (r["text"] or "").strip()} == {0}
    assert fingerprint("Two WORDS") == fingerprint("two words") != fingerprint("two  w")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["component_id"] for r in rows})
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7000, 7000)]
    rows = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert len(rows) == 303 and len({rows[i] for i in range(301)}) == 1
    assert rows[1000] == rows[1001] != rows[0]
