import re

import numpy as np
import pytest

from sparkmine.operators import affinity, affinity_rows
from sparkmine.plans import series_jobs


def propagate(s, rounds, damping=0.5):
    """Affinity propagation on whole matrices."""
    a, r, every = np.zeros_like(s), np.zeros_like(s), np.arange(len(s))
    for _ in range(rounds):
        both = a + s
        top = both.argmax(axis=1)
        first = both[every, top].copy()
        both[every, top] = -np.inf
        new = s - first[:, None]
        new[every, top] = s[every, top] - both.max(axis=1)
        r = damping * r + (1 - damping) * new
        positive, own = np.maximum(r, 0), np.diag(r)
        new = np.minimum(0, own + positive.sum(axis=0) - positive - np.maximum(own, 0))
        new[every, every] = positive.sum(axis=0) - np.diag(positive)
        a = damping * a + (1 - damping) * new
    return a, r


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((90, 3)) + 6 * rng.integers(0, 3, (90, 1))
    s = -np.linalg.norm(x[:, None] - x[None], axis=2)
    np.fill_diagonal(s, np.median(s))
    return np.sort(rng.choice(10_000, 90, replace=False)), s


def cells(spark, ids, s):
    rows = [(int(i), int(k), float(s[m, n]), 0.0, 0.0) for m, i in enumerate(ids) for n, k in enumerate(ids)]
    return spark.createDataFrame(rows, "i long, k long, s double, a double, r double").repartition(5)


def test_rounds_equal_whole_matrices(spark, points, monkeypatch):
    ids, s = points
    monkeypatch.setattr(affinity, "CELLS_PER_PARTITION", 900)
    a, r = propagate(s, 12)
    got = affinity.affinity_propagation(cells(spark, ids, s), 12)
    at = {int(i): n for n, i in enumerate(ids)}
    rows = got.collect()
    assert len(rows) == s.size
    for c in rows:
        m, n = at[c.i], at[c.k]
        assert (c.s, c.a, c.r) == pytest.approx((s[m, n], a[m, n], r[m, n]), rel=1e-9, abs=1e-12)
    named = {c.i: c.exemplar for c in affinity.assign_exemplars(got).collect()}
    assert named == {int(i): int(ids[k]) for i, k in zip(ids, (a + r).argmax(axis=1))}


def test_packed_rows_equal_the_steps_over_cells(spark, sf001, monkeypatch):
    state = series_jobs.state(spark, sf001)
    found = lambda: {(c.i, c.k): (c.a, c.r) for c in affinity.affinity_propagation(state, 2).collect()}
    packed = found()
    monkeypatch.setattr(affinity_rows, "MOST_POINTS", 10)        # a state too large for the column sums to be sent along
    by_cells = found()
    assert packed.keys() == by_cells.keys()
    assert all(packed[c] == pytest.approx(by_cells[c], rel=1e-9, abs=1e-12) for c in packed)


def test_a_round_reads_the_state_twice_and_never_shuffles_it(spark, points, scratch):
    ids, s = points
    affinity_rows.pack_rows(cells(spark, ids, s), 4).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    sums = plan(affinity_rows.column_sums(rows, ids, 0.5))
    assert len(re.findall("FileScan", sums)) == 1 and "Join" not in sums
    after = plan(affinity_rows.next_rows(rows, ids, np.zeros(90), np.zeros(90), 0.5))
    assert len(re.findall("FileScan", after)) == 1 and "Exchange" not in after and "Join" not in after


def test_states_with_missing_cells(spark):
    """A row without a diagonal, and one with a single cell."""
    rows = [(0, 0, -3.0), (0, 1, -1.0), (1, 0, -1.0), (2, 2, -2.0), (3, 0, -5.0), (3, 2, -4.0), (3, 3, -1.0)]
    state = spark.createDataFrame([(*r, 0.0, 0.0) for r in rows], "i long, k long, s double, a double, r double")
    want = {(c.i, c.k): (c.a, c.r) for c in affinity.affinity_round(affinity.affinity_round(state)).collect()}
    got = {(c.i, c.k): (c.a, c.r) for c in affinity.affinity_propagation(state, 2).collect()}
    assert got.keys() == want.keys()
    assert all(got[c] == pytest.approx(want[c]) for c in want)
    assert affinity.affinity_propagation(state.limit(0), 2).collect() == []
