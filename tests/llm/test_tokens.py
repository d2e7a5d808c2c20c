import os
import random
import zlib

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillflow.llm import range_coding
from tillflow.llm.token_counts import token_count
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.tokenizing import load_tokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def odd_texts():
    r = random.Random(3)
    mixed = ["".join(r.choice(" ab\n\t▁é'1.\x1c\x85日<") for _ in range(40)) for _ in range(300)]
    return [*ODD_TEXTS, "a<|endoftext|>b <s>", *mixed, prose(1)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_those_of_whole_texts(spark, name):
    path = os.path.join(FOLDER, name)
    docs = documents(spark, odd_texts())
    whole = load_tokenizer(path)
    for text, n in docs.select("text", token_count("text", path)).collect():
        assert n == len(whole.encode(text or "")), repr(text)[:80]


def test_files_give_back_all_ids_in_order(spark, workdir):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = documents(spark, odd_texts())
    write_token_files(docs.repartition(5), path, 2, f"{workdir}/tokens")
    rows = sorted(read_token_files(spark, f"{workdir}/tokens").collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == docs.count()
    whole, texts, start = load_tokenizer(path), {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    for row in rows:
        want = np.array([*whole.encode(texts[row["doc_id"]] or ""), 2], "<u4")
        assert (row["start"], bytes(row["ids"])) == (start, want.tobytes())
        start += len(want)


def test_files_of_an_empty_table(spark, workdir):
    write_token_files(documents(spark, []), os.path.join(FOLDER, "byte_bpe_50k.json"), 2, f"{workdir}/none")
    assert read_token_files(spark, f"{workdir}/none").count() == 0


@pytest.mark.parametrize("n, vocabulary", [(1, 1), (511, 3), (512, 50_000), (300_000, 50_000)])
def test_range_coding_round_trip(n, vocabulary):
    r = np.random.default_rng(n)
    ids = (vocabulary * r.random(n) ** 4).astype(np.uint32)
    segment = range_coding.encode_segment(ids)
    assert (range_coding.decode_segment(segment) == ids).all()
    assert [b["crc32"] for b in segment["blocks"]][0] == zlib.crc32(ids[: range_coding.BLOCK_IDS].tobytes())


def test_damaged_block_is_refused():
    segment = range_coding.encode_segment(np.arange(5_000, dtype=np.uint32) % 97)
    words = bytearray(segment["blocks"][0]["words"])
    words[100] ^= 1
    segment["blocks"][0]["words"] = bytes(words)
    with pytest.raises(ValueError):
        range_coding.decode_segment(segment)
