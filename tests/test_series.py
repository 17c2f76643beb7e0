import math
import os
import random

import numpy as np
import pytest
from oracle import assert_same_rows, sql_rows
from sparkmine.operators import affinity as ap
from sparkmine.operators import series as ser
from sparkmine.plans import series_jobs as jobs
from sparkmine.sources.affinity import read_affinity_state, validate_affinity_state, write_affinity_state
from sparkmine.sources.series import read_series


@pytest.mark.parametrize("job,sql", [
    (jobs.read_series_job, jobs.READ_SERIES_SQL),
    (jobs.rebase_series_job, jobs.REBASE_SERIES_SQL),
    (jobs.read_assignments_job, jobs.READ_ASSIGNMENTS_SQL),
    (jobs.cluster_members_job, jobs.CLUSTER_MEMBERS_SQL),
    (jobs.cluster_summary_job, jobs.CLUSTER_SUMMARY_SQL),
    (jobs.cluster_curves_job, jobs.CLUSTER_CURVES_SQL),
    (jobs.cluster_mean_curves_job, jobs.CLUSTER_MEAN_CURVES_SQL),
    (jobs.cluster_report_job, jobs.CLUSTER_REPORT_SQL),
    (jobs.stray_exemplars_job, jobs.STRAY_EXEMPLARS_SQL),
    (jobs.read_affinity_state_job, jobs.READ_AFFINITY_STATE_SQL),
    (jobs.row_top2_job, jobs.ROW_TOP2_SQL),
    (jobs.column_evidence_job, jobs.COLUMN_EVIDENCE_SQL),
    (jobs.update_responsibility_job, jobs.UPDATE_RESPONSIBILITY_SQL),
    (jobs.update_availability_job, jobs.UPDATE_AVAILABILITY_SQL),
    (jobs.assign_exemplars_job, jobs.ASSIGN_EXEMPLARS_SQL),
    (jobs.rejected_lines_job, jobs.REJECTED_LINES_SQL),
])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_series_jobs_match_sql(spark, data_root, where, job, sql):
    tables = os.path.join(data_root, where)
    assert_same_rows(job(spark, tables), sql_rows(tables, sql))


def _dtw_reference(x, y):
    n, m = len(x), len(y)
    d = [[math.inf] * m for _ in range(n)]
    for p in range(n):
        for q in range(m):
            c = abs(x[p] - y[q])
            if p == 0 and q == 0:
                d[p][q] = c
                continue
            best = math.inf
            if p > 0:
                best = min(best, d[p - 1][q] + c)
            if q > 0:
                best = min(best, d[p][q - 1] + c)
            if p > 0 and q > 0:
                best = min(best, d[p - 1][q - 1] + 2 * c)
            d[p][q] = best
    return d[n - 1][m - 1] / (2 * n)


def test_dtw_pairs_equal_brute_force(spark):
    rnd = random.Random(3)
    series = [(i * 7 + 1, [rnd.uniform(-1, 1) for _ in range(9)]) for i in range(23)]
    series.append((999, list(series[0][1])))  # an exact copy
    df = spark.createDataFrame(series, "series_id long, values array<double>")
    got = {(r["i"], r["k"]): r["distance"] for r in ser.dtw_pairs(df, block_size=4).collect()}
    assert len(got) == 24 * 23 // 2
    vals = dict(series)
    for (i, k), d in got.items():
        assert i < k
        assert d == pytest.approx(_dtw_reference(vals[i], vals[k]), rel=1e-12, abs=1e-15)
        assert d == pytest.approx(_dtw_reference(vals[k], vals[i]), rel=1e-12, abs=1e-15)
    assert got[(1, 999)] == 0.0


def test_rebase_and_validation(spark):
    df = spark.createDataFrame([(1, [10.0, 11.0, 9.0])], "series_id long, values array<double>")
    assert ser.rebase_series(df).collect()[0]["values"] == pytest.approx([0, 0.1, -0.1])
    bad = spark.createDataFrame([(1, [0.0, 1.0, 2.0])], "series_id long, values array<double>")
    with pytest.raises(ValueError, match="zero first value"):
        ser.rebase_series(bad, 3).collect()
    uneven = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0, 3.0])], "series_id long, values array<double>")
    with pytest.raises(ValueError):
        ser.rebase_series(uneven)


def test_read_series_reasons(spark):
    # made-up price lines covering every rejection reason
    lines = spark.createDataFrame(
        [(0, " 1 2 3 \r"), (1, ""), (2, "   "), (3, "1 NaN 3"), (4, "1 - 3"), (5, "1 2"), (6, "0 1 2"),
         (7, "1  2   3")], "series_no long, line string")
    parsed = read_series(lines, 3)
    assert {r["series_id"]: r["values"] for r in parsed.rows.collect()} == {0: [1, 2, 3], 7: [1, 2, 3]}
    assert {r["series_id"]: r["reason"] for r in parsed.rejected.collect()} == {
        1: "blank", 2: "blank", 3: "not_number", 4: "not_number", 5: "length", 6: "zero_base"}


def test_median_rules(spark):
    pairs = spark.createDataFrame([(i, i + 100, float(d)) for i, d in enumerate(range(1, 11))],
                                  "i long, k long, distance double")
    assert ser.median_preference(pairs, 5) == -5.5
    assert ser.median_preference(pairs, 5, "upper_if_odd") == -5.0


def test_exact_median_by_bracketing(spark):
    from sparkmine.functions.ranking import exact_median
    rnd = random.Random(11)
    vals = [rnd.gauss(0, 1) for _ in range(5001)] + [0.25] * 3000
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert exact_median(df.repartition(7), "v") == float(np.median(vals))
    from sparkmine.functions.ranking import values_at_ranks
    s = sorted(vals)
    assert values_at_ranks(df, "v", [0, 17, 4000, 8000], gather_limit=500, accuracy=200) == [s[0], s[17], s[4000], s[8000]]


def test_preference_and_matrix(spark, sf001):
    sp = jobs.SeriesPairs(jobs.rebased(spark, sf001))
    dists = [r["distance"] for r in sp.pairs.collect()]
    assert sp.preference() == pytest.approx(float(np.median([-d for d in dists])), rel=1e-15)
    approx = jobs.approx_median_preference_job(spark, sf001).collect()[0]["preference"]
    sims = sorted(-d for d in dists)
    m = len(sims)
    lo, hi = sims[max(0, int((0.5 - 0.001) * m) - 1)], sims[min(m - 1, int((0.5 + 0.001) * m) + 1)]
    assert lo <= approx <= hi
    mat = jobs.similarity_matrix_job(spark, sf001)
    assert mat.count() == sp.n * sp.n
    assert mat.where("i != k and s > 0").count() == 0


def test_top_neighbors_and_nearest_exemplar(spark, sf001):
    pairs = {(r["i"], r["k"]): r["distance"] for r in jobs.dtw_pairs_job(spark, sf001).collect()}
    ids = sorted({i for p in pairs for i in p})
    dist = lambda a, b: 0.0 if a == b else pairs[(min(a, b), max(a, b))]
    top = jobs.dtw_top_neighbors_job(spark, sf001, 3).collect()
    for sid in ids:
        want = sorted((dist(sid, o), o) for o in ids if o != sid)[:3]
        got = sorted((r["rank"], r["neighbor_id"]) for r in top if r["series_id"] == sid)
        assert [o for _, o in got] == [o for _, o in want]
    assigned = {r["series_id"]: r["exemplar_id"] for r in jobs.read_assignments_job(spark, sf001).collect()}
    exemplars = sorted(set(assigned.values()) & set(ids))
    for r in jobs.nearest_exemplar_job(spark, sf001).collect():
        best = min((dist(r["series_id"], e), e) for e in exemplars)
        assert (r["distance"], r["nearest_id"]) == pytest.approx(best)
        assert r["assigned_id"] == assigned.get(r["series_id"])


def test_neighbors_and_exemplars_are_the_same_in_small_blocks(spark, sf001):
    series = jobs.rebased(spark, sf001)
    some = series.where("series_id % 3 = 0")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(ser.top_neighbors(series, 4, block_size=7)) == rows(ser.top_neighbors(series, 4))
    assert rows(ser.nearest_exemplar(series, some, block_size=5)) == rows(ser.nearest_exemplar(series, some))


def _state(spark, s_rows, a=None, r=None):
    n = len(s_rows)
    rows = [(i, k, float(s_rows[i][k]), float(a[i][k]) if a else 0.0, float(r[i][k]) if r else 0.0)
            for i in range(n) for k in range(n)]
    return spark.createDataFrame(rows, "i long, k long, s double, a double, r double")


def test_one_worked_round(spark):
    s = [[-3, -1, -4], [-1, -3, -3], [-4, -3, -3]]
    st = _state(spark, s)
    top = {r["i"]: (r["max1"], r["max2"], r["argmax"]) for r in ap.row_top2(st).collect()}
    assert top == {0: (-1, -3, 1), 1: (-1, -3, 0), 2: (-3, -3, 1)}
    after = {(r["i"], r["k"]): (r["r"], r["a"]) for r in ap.affinity_round(st).collect()}
    assert [after[(0, k)][0] for k in range(3)] == [-1, 1, -1.5]
    assert [after[(1, k)][0] for k in range(3)] == [1, -1, -1]
    assert [after[(2, k)][0] for k in range(3)] == [-0.5, 0, 0]
    assert [after[(0, k)][1] for k in range(3)] == [0.5, -0.5, 0]
    assert [after[(1, k)][1] for k in range(3)] == [-0.5, 0.5, 0]
    assert [after[(2, k)][1] for k in range(3)] == [0, 0, 0]
    ev = {r["k"]: (r["pos_sum"], r["diag"]) for r in ap.column_evidence(ap.update_responsibility(st)).collect()}
    assert ev == {0: (1, -1), 1: (1, -1), 2: (0, 0)}
    one = ap.affinity_propagation(st, 1)
    assert {r["i"]: r["exemplar"] for r in ap.assign_exemplars(one).collect()} == {0: 1, 1: 0, 2: 1}
    assert {r["i"]: r["exemplar"] for r in ap.assign_exemplars(st).collect()} == {0: 0, 1: 0, 2: 0}


def _rows(df):
    return {(r["i"], r["k"]): (r["s"], r["a"], r["r"]) for r in df.collect()}


def test_rounds_compose_and_resume(spark, sf001, scratch):
    st = jobs.state(spark, sf001)
    full = _rows(ap.affinity_propagation(st, 5))
    split = _rows(ap.affinity_propagation(ap.affinity_propagation(st, 2), 3))
    run_dir = os.path.join(scratch, "run")
    jobs.run_rounds_resumable(st, run_dir, 2)
    os.makedirs(os.path.join(run_dir, "v=00000003"))  # a round cut off before its commit
    resumed = _rows(jobs.run_rounds_resumable(st, run_dir, 5))
    for key, want in full.items():
        assert split[key] == pytest.approx(want, rel=1e-9, abs=1e-12)
        assert resumed[key] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_state_round_trip_and_validation(spark, sf001, scratch):
    st = jobs.state(spark, sf001)
    path = os.path.join(scratch, "state")
    write_affinity_state(st, path)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    from pyspark.sql import functions as F
    lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    assert _rows(read_affinity_state(lines)) == _rows(st)
    assert validate_affinity_state(lines).count() == 0
    # made-up defects: a broken line, an out-of-range index, a NaN and an asymmetric cell
    bad = spark.createDataFrame([(0, "0@0#-1#0 0#-2#0 0#-3#0"), (1, "1@0#-4#0 0#-1#0 0#-5#0"),
                                 (2, "7@0#-3#0 0#-5#0 0#NaN#0"), (3, "x@1#2")],
                                "line_no long, line string")
    got = sorted(tuple(r) for r in validate_affinity_state(bad).collect())
    assert got == [(0, "asymmetric"), (0, "width"), (1, "width"), (2, "bad_index"), (2, "not_finite"),
                   (2, "width"), (3, "bad_line")]


def test_clustering_pipeline_zero_rounds_and_stability(spark, sf001):
    zero = jobs.cluster_series_job(spark, sf001, rounds=0).collect()
    lowest = min(r["series_id"] for r in zero)
    assert all(r["exemplar_id"] == lowest for r in zero)
    out = jobs.cluster_price_series_job(spark, sf001).collect()
    assert all(r["export_line"] == f"{r['series_id']} {r['exemplar_id']}" for r in out)
    stable = jobs.affinity_until_stable_job(spark, sf001, stable=3, max_rounds=40).collect()
    assert len({r["rounds"] for r in stable}) == 1


def test_text_entry_points_never_touch_their_input(spark, scratch):
    prices = os.path.join(scratch, "prices")
    os.makedirs(prices)
    rnd = random.Random(5)
    shapes = [[1 + 0.1 * t for t in range(30)], [3 - 0.05 * t for t in range(30)]]
    lines = []
    for j in range(12):
        base = shapes[j % 2]
        lines.append(" ".join(f"{(10 + j) * v * (1 + rnd.uniform(-0.01, 0.01)):.4f}" for v in base))
    lines.append("0 " + " ".join(["1"] * 29))  # made-up bad line: zero first price
    with open(os.path.join(prices, "p.txt"), "w") as f:
        f.write("\r\n".join(lines) + "\r\n")
    state = os.path.join(scratch, "state")
    cells = jobs.run_build_similarity_state(spark, prices, state)
    assert cells.count() == 12 * 12
    rejected = spark.read.parquet(state + ".rejected").collect()
    assert [(r["series_id"], r["reason"]) for r in rejected] == [(12, "zero_base")]
    before = sorted(os.listdir(state))
    snapshot = {p: open(os.path.join(state, p), "rb").read() for p in before if p.startswith("part-")}
    result = os.path.join(scratch, "result")
    out = jobs.run_affinity_rounds(spark, 10, state, result).collect()
    assert sorted(os.listdir(state)) == before
    assert all(open(os.path.join(state, p), "rb").read() == b for p, b in snapshot.items())
    written = sorted(r[0] for r in spark.read.text(os.path.join(result, "assignments")).collect())
    assert written == sorted(r["export_line"] for r in out)
    clustered = os.path.join(scratch, "clusters")
    direct = jobs.run_cluster_price_series(spark, prices, clustered).collect()
    by_pos = {r["i"]: r["exemplar"] for r in out}
    # state positions 0..11 are series 0..11 here, so both routes agree
    assert {r["series_id"]: r["exemplar_id"] for r in direct} == by_pos
    assert len({r["exemplar_id"] for r in direct}) >= 2


def test_no_sentinel_for_very_negative_scores(spark):
    s = [[-1e12, -2e12], [-3e12, -1e12]]
    top = {r["i"]: (r["max1"], r["max2"], r["argmax"]) for r in ap.row_top2(_state(spark, s)).collect()}
    assert top == {0: (-1e12, -2e12, 0), 1: (-1e12, -3e12, 1)}


def test_user_series_start_with_events_without_a_time(spark):
    inf = float("inf")
    events = [(1, 9, None, 5.0), (1, 2, 20, 2.0), (1, 3, 10, 1.0), (1, 4, 10, 7.0),
              (2, 1, 1, 1.0), (2, 2, 2, inf), (2, 3, 3, 1.0), (3, 1, 1, 1.0), (3, 2, 2, 2.0), (3, 3, 3, 3.0), (3, 4, 4, inf),
              (4, 1, 1, 0.0), (4, 2, 2, 1.0), (4, 3, 3, 1.0), (5, 1, 1, 1.0), (None, 1, 1, 1.0), (6, 1, 1, 1.0), (6, 2, 2, -inf), (6, 3, 3, 1.0)]
    df = spark.createDataFrame(events, "user_id long, event_id long, ts long, value double")
    got = {r.series_id: r["values"] for r in jobs.user_series(df, 3).collect()}
    assert got == {1: [5.0, 1.0, 7.0], 3: [1.0, 2.0, 3.0]}


@pytest.mark.parametrize("value,problem", [("nan", "not_finite"), ("NAN", "not_finite"), ("Inf", "not_finite"), ("-infinity", "not_finite"),
                                           ("+INF", "not_finite"), ("-nan", "bad_line"), ("1e3", None), ("x", "bad_line")])
def test_saved_states_may_write_special_numbers_in_any_case(spark, value, problem):
    lines = spark.createDataFrame([(0, f"0@{value}#1#0 0#2#0"), (1, "1@0#2#0 0#1#0")], "line_no long, line string")
    assert [tuple(r) for r in validate_affinity_state(lines).collect()] == ([(0, problem)] if problem else [])
