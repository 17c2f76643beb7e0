import os
import random

import numpy as np
import pytest
from sparkmine.operators import series as series_ops
from sparkmine.operators.sampled_clusters import cluster_by_sample
from sparkmine.plans import cli


def propagated_exemplars(away, preference, rounds=50):
    """The exemplars of affinity propagation over all pairs, in plain numpy."""
    s = -away
    np.fill_diagonal(s, preference)
    a, r, every = np.zeros_like(s), np.zeros_like(s), np.arange(len(s))
    for _ in range(rounds):
        both = a + s
        top = both.argmax(axis=1)
        first = both[every, top]
        both[every, top] = -np.inf
        new = s - first[:, None]
        new[every, top] = s[every, top] - both.max(axis=1)
        r = 0.5 * r + 0.5 * new
        positive = np.maximum(r, 0)
        total, own = positive.sum(axis=0), np.diag(r)
        new = np.minimum(0, own + total - positive - np.maximum(own, 0))
        new[every, every] = total - np.diag(positive)
        a = 0.5 * a + 0.5 * new
    return np.unique((a + r).argmax(axis=1))


def check_laws(rows, ids, away):
    at = {i: k for k, i in enumerate(ids)}
    assert sorted(r.series_id for r in rows) == sorted(ids)
    exemplars = sorted({r.exemplar_id for r in rows})
    nearest = away[:, [at[e] for e in exemplars]].min(axis=1)
    for r in rows:
        assert r.distance == pytest.approx(away[at[r.series_id], at[r.exemplar_id]], rel=1e-9, abs=1e-15)
        assert r.distance <= nearest[at[r.series_id]] * (1 + 1e-9) + 1e-15
        assert r.series_id not in exemplars or r.exemplar_id == r.series_id
    return nearest.sum() + len(exemplars) * -rows[0].preference


def test_few_series(spark):
    df = spark.createDataFrame([(5, [0.0, 1.0, 2.0])], "series_id long, values array<double>")
    assert [tuple(r)[:4] for r in cluster_by_sample(df).collect()] == [(5, 5, 0.0, None)]
    assert [tuple(r)[:4] for r in cluster_by_sample(df, -2.0).collect()] == [(5, 5, 0.0, -2.0)]
    assert cluster_by_sample(df.limit(0)).collect() == []
    copies = spark.createDataFrame([(k, [0.0, 1.0, 2.0]) for k in range(4)], df.schema)
    assert len({r.exemplar_id for r in cluster_by_sample(copies).collect()}) == 1
    with pytest.raises(ValueError, match="negative"):
        cluster_by_sample(df, 1.0)


def test_command_writes_lines_and_quarantine(spark, scratch):
    rnd = random.Random(1)
    lines = [" ".join(f"{10 + rnd.random():.2f}" for _ in range(30)) for _ in range(12)] + ["1 2 3", ""]
    os.makedirs(f"{scratch}/prices")
    with open(f"{scratch}/prices/a.txt", "w") as f:
        f.write("\n".join(lines) + "\n")
    for _ in range(2):                           # a second run replaces the first
        assert cli.main(["cluster-many-series", f"{scratch}/prices", f"{scratch}/out"]) == 0
    written = [tuple(map(int, r.value.split(" "))) for r in spark.read.text(f"{scratch}/out").collect()]
    assert sorted(m for m, _ in written) == list(range(12))
    assert all((e, e) in written for _, e in written)
    assert spark.read.parquet(f"{scratch}/out.rejected").count() == 2


def test_exemplars_are_copied_to_few_blocks(spark):
    series = spark.range(3000).selectExpr("id as series_id", "array(0D, id / 7D, id / 3D) as values")
    met = []
    real = series_ops.spread_groups
    series_ops.spread_groups = lambda copies, groups: met.append(copies.count()) or real(copies, groups)
    try:
        assert series_ops.nearest_exemplar(series, series.limit(1000)).where("nearest_id = series_id").count() == 1000
    finally:
        series_ops.spread_groups = real
    assert met[0] <= 3000 + 24 * 1000                        # each series meets one block of exemplars
