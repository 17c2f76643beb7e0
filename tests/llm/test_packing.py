import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkmine.llm import packing


def fewest_by_search(lengths, capacity):
    best = len(lengths)
    for places in itertools.product(range(len(lengths)), repeat=len(lengths)):
        fill = np.bincount(places, weights=lengths)
        if fill.max() <= capacity:
            best = min(best, int((fill > 0).sum()))
    return best


def test_small_packings_are_optimal():
    rng = random.Random(3)
    for _ in range(25):
        lengths = sorted((rng.randrange(1, 20) for _ in range(6)), reverse=True)
        bins = packing.evolve(lengths, [], 20, 30, seed=1)
        assert sorted(i for held in bins for i in held) == list(range(6))
        assert all(sum(lengths[i] for i in held) <= 20 for held in bins)
        assert packing.fewest_bins(np.array(lengths), 20) <= len(bins) == fewest_by_search(lengths, 20)


def test_crossover_keeps_every_item_once():
    rng = random.Random(8)
    lengths = sorted((rng.randrange(1, 100) for _ in range(300)), reverse=True)
    one = packing.best_fit([], list(range(300)), lengths, 100)
    other = packing.best_fit([], rng.sample(range(300), 300), lengths, 100)
    for _ in range(20):
        child = packing.crossover(one, other, lengths, 100, rng)
        assert sorted(i for held in child for i in held) == list(range(300))
        assert all(sum(lengths[i] for i in held) <= 100 for held in child)
        one, other = other, child


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_packs_every_id_once(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = packing.pack_documents_job(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, p in enumerate(sorted(pieces, key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at) and (k == 0 or p.length == 1024)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start:at].tobytes())
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    least = packing.fewest_bins(np.array([r.length for r in rows]), 1024)
    assert len(by_sequence) <= least * 1.003 + 1


def test_null_repeated_and_empty_rows(spark):
    df = spark.createDataFrame([(None, None, 1), (4, "a b", 1), (4, "a b", 1), (5, "", 1)],
                               "doc_id long, text string, length int")
    rows = packing.pack_documents(df).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (4, 3), (4, 3), (5, 1)]
    assert len({r.sequence_id for r in rows}) == 1 and sorted(r.offset for r in rows)[0] == 0
    assert packing.pack_documents(df.limit(0)).collect() == []


def test_ids_are_the_tokenizers_whatever_the_white_space(spark):
    texts = ["a b c", "new words  two spaces and more", " x\ty \n z", "end \n", "one two \u0085 three\x1c four", "  ", "it's 'd 42 <|endoftext|> x"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.ids_crc32 for r in packing.cut_documents(df, path, 1024, 2).collect()}
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert found[k] == zlib.crc32(ids.tobytes()), text


def test_kept_chunks_change_nothing(spark):
    df = spark.createDataFrame([(k, f"one two{k % 7} three  four{k} é") for k in range(60)], "doc_id long, text string").repartition(6)
    once = sorted(map(tuple, packing.pack_documents(df).drop("sequence_id", "offset").collect()))
    for _ in range(2):
        assert sorted(map(tuple, packing.pack_documents(df, kept_chunks=20).drop("sequence_id", "offset").collect())) == once
