import os

import numpy as np
import pytest
from test_affinity_rows import propagate

from sparkmine.operators import affinity
from sparkmine.plans import cli, series_jobs
from sparkmine.sources.affinity import write_affinity_state


def matrices(state):
    rows = state.collect()
    n = max(c.i for c in rows) + 1
    out = np.zeros((3, n, n))
    for c in rows:
        out[:, c.i, c.k] = c.s, c.a, c.r
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refined_clusters_follow_their_rule(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    state = series_jobs.state(spark, folder)
    s, _, _ = matrices(state)
    first = {c.i: c.exemplar for c in affinity.assign_exemplars(affinity.affinity_propagation(state, 10)).collect()}
    final = sorted(i for i, e in first.items() if i == e) or sorted(set(first.values()))
    want = {i: (e, i if i in final else final[int(s[i, final].argmax())]) for i, e in first.items()}
    refined = series_jobs.refine_clusters_job(spark, folder)
    assert {c.i: (c.first_exemplar, c.exemplar) for c in refined.collect()} == want
    again = affinity.refine_exemplars(state, refined.select("i", "exemplar"))
    assert again.where("first_exemplar <> exemplar").count() == 0


def test_no_point_names_itself(spark):
    s = [[-9, -1, -2], [-1, -9, -1], [-3, -3, -9]]
    state = spark.createDataFrame([(i, k, float(v)) for i, row in enumerate(s) for k, v in enumerate(row)], "i long, k long, s double")
    assigned = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "i long, exemplar long")
    assert sorted(map(tuple, affinity.refine_exemplars(state, assigned).collect())) == [(0, 1, 0), (1, 0, 1), (2, 1, 0)]


def test_sweep_equals_separate_runs(spark, sf001):
    s, _, _ = matrices(series_jobs.state(spark, sf001))
    median = float(np.median(s[~np.eye(len(s), dtype=bool)]))
    got = {r.factor: tuple(r)[1:] for r in series_jobs.preference_sweep_job(spark, sf001, (0.5, 4.0, 0.5), rounds=15).collect()}
    assert sorted(got) == [0.5, 4.0]
    for factor, found in got.items():
        np.fill_diagonal(s, factor * median)
        a, r = propagate(s, 15)
        sizes = np.unique((a + r).argmax(axis=1), return_counts=True)[1]
        assert found == (pytest.approx(factor * median), len(sizes), int((sizes == 1).sum()), int(sizes.max()))


def test_command_replaces_output_and_leaves_the_state(spark, sf001, scratch):
    write_affinity_state(series_jobs.state(spark, sf001), f"{scratch}/state")
    before = sorted(r.value for r in spark.read.text(f"{scratch}/state").collect())
    want = sorted(f"{c.i} {c.exemplar}" for c in series_jobs.refine_clusters_job(spark, sf001).collect())
    for _ in range(2):
        assert cli.main(["refine-clusters", "10", f"{scratch}/state", f"{scratch}/out"]) == 0
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == want
    assert sorted(r.value for r in spark.read.text(f"{scratch}/state").collect()) == before
