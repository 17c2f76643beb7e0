import os
import random

import numpy as np
import pyarrow as pa
import pytest

from sparkmine.llm import groups, near_duplicates
from sparkmine.llm.words import shingle_sets


def expected(texts, percent):
    """Shingle set sizes and components by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        for c in "\t\n\x0b\x0c\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for a, i in enumerate(ids):
        for j in ids[a + 1:]:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                component[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def found(df, percent):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(df, percent).collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_components_equal_brute_force(spark, data_root, tables):
    df = spark.read.parquet(os.path.join(data_root, tables, "documents.parquet"))
    texts = {r.doc_id: r.text for r in df.collect()}
    assert found(df, 85) == expected(texts, 85)


def test_large_groups_in_blocks(spark, monkeypatch):
    """Made-up copies of one text with a few words changed, in groups that exceed every limit."""
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 20)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 3000)
    rng = random.Random(2)
    base = [f"w{k}" for k in range(150)]
    texts = {}
    for i in range(120):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 4])):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts[i + 5] = " ".join(words)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(df, 85) == expected(texts, 85)


def test_short_null_repeated_and_clashing(spark):
    rows = [(1, "One  two", 0), (2, "one\ttwo", 0), (3, "two one", 0), (4, None, 0), (5, "", 0), (6, " \n", 0), (7, "É one", 0),
            (8, "é one", 0), (9, "same row here", 0), (9, "same row here", 0), (None, "one two", 0)]
    df = spark.createDataFrame(rows, "doc_id int, text string, component_id int")
    out = near_duplicates.near_duplicates(df)
    got = sorted(((r.doc_id or 0), r.n_shingles, r.component_id, r.kept) for r in out.collect())
    assert got == [(0, 1, None, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 0, 4, True), (5, 0, 5, True),
                   (6, 0, 6, True), (7, 1, 7, True), (8, 1, 8, True), (9, 1, 9, True), (9, 1, 9, True)]
    assert near_duplicates.near_duplicates(df.limit(0)).collect() == []


def test_sketches_tell_similar_sets():
    rng = np.random.default_rng(1)
    limit = near_duplicates.most_differing_bits(0.85)
    for share, passes in ((0.86, True), (0.3, False)):
        for _ in range(50):
            both = rng.integers(0, 2**63, 400).astype(np.uint64)
            cut = int(400 * 2 * share / (1 + share))
            sets = both[:cut], rng.integers(0, 2**63, 400 - cut).astype(np.uint64)
            samples = np.array([near_duplicates.min_hashes(both), near_duplicates.min_hashes(np.concatenate(sets))])
            a, b = near_duplicates.odd_sketches(samples)
            assert (np.bitwise_count(a ^ b).sum() <= limit) == passes


def test_shingles_of_long_words_and_texts():
    long = "a" * 10_000 + " " + "b " * 4
    one, two, three = shingle_sets(pa.array([long, long + "b", "x " * 20_000]))
    assert (len(one), len(two), len(three)) == (1, 2, 1)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    out = groups.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component_id for r in out} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
    assert len(out) == 71
