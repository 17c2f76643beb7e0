import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmine.llm import byte_bpe

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
RANKS = byte_bpe.read_ranks(RANKS_FILE)
LIBRARY = tiktoken.Encoding(
    "own", mergeable_ranks=RANKS, special_tokens={},
    pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Made-up texts with white space, marks and letters where cutting could go wrong.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n", "x\t y", "it's we'll 'tis", "a  b", "\x1c a \x1f",
       "　日本語 テキスト", "naïve café", "é" * 50, "12 345,678 ½ ²", "<|endoftext|>", "\U0001f600 \U0001f468‍\U0001f469", "a b \x85c",
       "x" * 3000, "ab" * 5000, "word " * 400, "\r\n \r\n", "_a_ b_"]


def ids_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(df, RANKS_FILE), RANKS_FILE)
    return {r.doc_id: (list(r.ids), bytes(r.decoded)) for r in out.collect()}


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(5)
    mixed = ["".join(rng.choices(" \n\tab'sé1., 漢", k=rng.randrange(1, 60))) for _ in range(400)]
    got = ids_of(spark, ODD + mixed)
    for i, text in enumerate(ODD + mixed):
        assert got[i] == (LIBRARY.encode_ordinary(text), text.encode()), repr(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(categories=["L"]) | st.sampled_from("etaoin"), min_size=1, max_size=40))
def test_merges_equal_the_library(letters):
    assert byte_bpe.merge_bytes(letters.encode(), RANKS) == LIBRARY.encode_ordinary(letters)


def test_null_repeated_and_clashing_columns(spark):
    df = spark.createDataFrame([(None, None, 1), (7, "one two", 2), (7, "one two", 2)], "doc_id long, text string, ids int")
    out = byte_bpe.encode_texts(df, RANKS_FILE).collect()
    assert sorted((r.doc_id or 0, list(r.ids)) for r in out) == [(0, [])] + [(7, LIBRARY.encode_ordinary("one two"))] * 2
    assert byte_bpe.encode_texts(df.limit(0), RANKS_FILE).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_digests(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = byte_bpe.encode_documents_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = LIBRARY.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
