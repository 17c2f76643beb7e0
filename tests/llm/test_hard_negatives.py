import os

import numpy as np
import pytest

from sparkmine.llm import hard_negatives as hn

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, is_anchor, positives=5, negatives=10):
    """Every anchor against every row."""
    ok = sorted((i, np.floor(256 * np.array(v, np.float64)), label) for i, v, label in rows
                if i is not None and label is not None and v and None not in v and np.isfinite(v).all())
    out = []
    for a, v, label in ok:
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ w), i, other) for i, w, other in ok if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return out


@pytest.mark.parametrize("tables,block", [("sf0.01", 8192), ("odd", 100), ("sf0.1", 300)])
def test_negatives_equal_brute_force(spark, data_root, monkeypatch, tables, block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    df = spark.read.parquet(os.path.join(data_root, tables, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    want = expected(rows, lambda i: i % 50 == 0)
    assert len(want) > 100
    assert sorted(map(tuple, hn.hard_negatives(df, df.vec_id % 50 == 0).collect())) == sorted(want)


@pytest.mark.parametrize("dim", [1, 3, 16])
def test_clustered_vectors_with_ties(spark, monkeypatch, dim):
    """Few dimensions give windows that miss whole subtrees, many equal scores and repeated vectors."""
    for name, value in (("BLOCK_ROWS", 120), ("LEAF_ROWS", 5), ("SPLITS", 4), ("SAMPLE_ROWS", 40), ("ASKED_ROWS", 16)):
        monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(dim)
    centres = rng.standard_normal((6, dim)) * 2
    points = np.round(centres[rng.integers(0, 6, 900)] + 0.3 * rng.standard_normal((900, dim)), 1)
    rows = [(i, p.astype(np.float32).tolist(), int(rng.integers(0, 3)), "x") for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, hn.hard_negatives(df, df.vec_id % 20 == 0).collect()))
    assert got == sorted(expected([r[:3] for r in rows], lambda i: i % 20 == 0))


def test_tree_passes_over_subtrees():
    """A narrow window in clustered vectors is searched without a look at most of them."""
    rng = np.random.default_rng(3)
    points = rng.integers(-9, 9, (40, 8)).repeat(100, axis=0) * 100.0 + rng.integers(-3, 3, (4000, 8))
    length = float(np.linalg.norm(points, axis=1).max())
    tree = hn.build_tree(hn.raised(points, length))
    seen = []

    class Counting(hn.Search):
        def compare(self, asked, ids, labels, vectors):
            seen.append(len(asked) * len(ids))
            super().compare(asked, ids, labels, vectors)

    ids, labels = np.arange(4000), np.zeros(4000, int)
    search = Counting(ids[:5], labels[:5], points[:5], np.full(5, -np.inf), np.full(5, np.inf), True, 10)
    search.visit(tree, np.arange(5), ids, labels, points, length)
    for n in range(5):
        scores = points @ points[n]
        order = [i for i in np.lexsort((ids, -scores)) if i != n][:10]
        assert search.ids[n].tolist() == order
    assert sum(seen) < 0.5 * 5 * 4000


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1, "a"), (1, [0.9, 0.1], 1, "b"), (2, [0.5, 0.0], 2, None), (3, None, 2, "c"), (4, [], 2, "c"), (5, [NAN, 1.0], 2, "c"),
            (6, [0.5, INF], 2, "c"), (7, [0.5, None], 2, "c"), (8, [0.5, 0.0], None, "c"), (9, [0.5, 0.0, 0.0], 2, "c"), (None, [0.5, 0.0], 2, "c"),
            (2, [0.5, 0.0], 2, "c"), (10, [0.0, 0.0], 2, "c"), (11, [0.5, 0.0], 3, "c"), (12, [1.0, 0.0, 0.0], 3, "c"), (13, [1.0, 0.0, 0.0], 3, "c")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, hn.hard_negatives(df, df.vec_id.isin(0, 3, 8, 12)).collect()))
    assert got == [(0, 1, 1, 2, 58880, 32768), (0, 1, 2, 11, 58880, 32768), (12, 13, 1, 9, 65536, 32768)]
    assert hn.hard_negatives(df.limit(0), df.vec_id > 0).collect() == []
    assert hn.hard_negatives(df, df.vec_id < 0).collect() == []
