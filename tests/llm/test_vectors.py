import os

import numpy as np
import pytest

from sparkmine.llm import embedding_links, vector_search

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>"


def clean(df):
    rows = {r.vec_id: r.embedding for r in df.collect()}
    ok = {i: np.array(v, float) for i, v in rows.items() if v and None not in v}
    return rows, {i: v for i, v in ok.items() if np.isfinite(v).all() and v.any()}


def expected_links(df, cosine):
    rows, usable = clean(df)
    ids = sorted(usable)
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    near = units @ units.T >= cosine
    component = {i: i for i in rows}
    for _ in ids:
        changed = False
        for k, i in enumerate(ids):
            low = min(component[ids[j]] for j in np.flatnonzero(near[k]))
            changed |= low < component[i]
            component[i] = low
        if not changed:
            break
    links = dict(zip(ids, (near.sum(axis=1) - 1).tolist()))
    return {i: (links.get(i, 0), component[i]) for i in rows}


def found_links(df, cosine=0.9):
    return {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.similar_vectors(df, cosine).collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_links_equal_brute_force_on_tables(spark, data_root, tables):
    df = spark.read.parquet(os.path.join(data_root, tables, "embeddings.parquet"))
    assert found_links(df) == expected_links(df, 0.9)


@pytest.mark.parametrize("dim,cosine", [(2, 0.999), (3, 0.9), (8, 0.8)])
def test_links_equal_brute_force_over_blocks(spark, monkeypatch, dim, cosine):
    """Few dimensions give links of all lengths, balls that are taken whole, and groups of many blocks."""
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(dim)
    points = rng.standard_normal((400, dim)) * rng.uniform(0.1, 9, (400, 1))
    points[100:200] = points[100] + 0.01 * rng.standard_normal((100, dim))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SCHEMA)
    assert found_links(df, cosine) == expected_links(df, cosine)


def test_pairs_of_blocks_are_not_shuffled(spark, scratch):
    """Every block meets many others, so copies of blocks would outgrow the input by far."""
    blocks = [(2, p * (1 << 32) + k, [p * 10 + k]) for p in (0, 1, 2) for k in range(3)] + [(3, 0, [99])]
    spark.createDataFrame(blocks, "dim int, grp long, ids array<long>").write.parquet(f"{scratch}/blocks")
    partners = spark.createDataFrame([(2, 0, [0, 1]), (2, 1, [0, 1]), (2, 2, [2]), (3, 0, [0])], "dim int, pivot long, near array<long>")
    pairs = embedding_links.pair_blocks(spark.read.parquet(f"{scratch}/blocks"), partners)
    met = sorted((r.ids[0], r.other_ids[0]) for r in pairs.collect())
    near = [range(6), range(6, 9), [9]]
    ids = [0, 1, 2, 10, 11, 12, 20, 21, 22, 99]
    assert met == sorted((ids[a], ids[b]) for own in near for a in own for b in own if a <= b)
    assert "hashpartitioning" not in pairs._jdf.queryExecution().executedPlan().toString()


ODD = [(1, [1.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [NAN, 1.0]), (6, [INF, 0.0]), (7, [None, 1.0]), (8, [2.0, 0.0]),
       (9, [1.0, 0.0, 0.0]), (20, [1e-30, 0.0]), (20, [1e-30, 0.0]), (None, [1.0, 0.0])]


def test_odd_vectors_link_with_nothing(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in embedding_links.similar_vectors(df).collect())
    assert got == [(0, 0, None, True), (1, 2, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True),
                   (7, 0, 7, True), (8, 2, 1, False), (9, 0, 9, True), (20, 2, 1, False), (20, 2, 1, False)]
    assert embedding_links.similar_vectors(df.limit(0)).collect() == []


def test_search_of_odd_vectors(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    out = vector_search.nearest_vectors(df, df.vec_id.isin(1, 2, 20), 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in out) == [(1, 1, 8), (1, 2, 20), (20, 1, 8), (20, 2, 1)]
    assert vector_search.nearest_vectors(df.limit(0), df.vec_id > 0, 5).collect() == []


@pytest.mark.parametrize("tables,block", [("sf0.01", 16_384), ("sf0.1", 3000)])
def test_search_finds_most_of_the_nearest(spark, data_root, monkeypatch, tables, block):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    folder = os.path.join(data_root, tables)
    _, usable = clean(spark.read.parquet(f"{folder}/embeddings.parquet"))
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids])
    got = {}
    for r in vector_search.nearest_embeddings_job(spark, folder).collect():
        got.setdefault(r.query_id, {})[r.rank] = r
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    hits = []
    for q, ranks in got.items():
        scores = matrix @ usable[q]
        order = [i for i in ids[np.lexsort((ids, -scores))].tolist() if i != q][:20]
        assert sorted(ranks) == list(range(1, 21))
        assert all(abs(r.score - usable[q] @ usable[r.vec_id]) < 1e-12 for r in ranks.values())
        assert all(ranks[k].score >= ranks[k + 1].score for k in range(1, 20))
        hits.append(len({r.vec_id for r in ranks.values()} & set(order)) / 20)
    assert np.mean(hits) >= 0.9
