import os

import pytest
from oracle import assert_same_rows, sql_rows

from sparkmine.operators import joins
from sparkmine.plans import order_jobs as jobs
from sparkmine.sources.orders import read_facts, read_lookup


@pytest.mark.parametrize("job,sql", [
    (jobs.read_facts_job, jobs.READ_FACTS_SQL),
    (jobs.read_lookup_job, jobs.READ_LOOKUP_SQL),
    (jobs.last_per_key_job, jobs.LAST_PER_KEY_SQL),
    (jobs.lookup_join_job, jobs.LOOKUP_JOIN_SQL),
    (jobs.enrich_order_lines_job, jobs.ENRICH_ORDER_LINES_SQL),
    (jobs.unmatched_order_lines_job, jobs.UNMATCHED_ORDER_LINES_SQL),
    (jobs.lookup_key_conflicts_job, jobs.LOOKUP_KEY_CONFLICTS_SQL),
    (jobs.daily_product_quantities_job, jobs.DAILY_PRODUCT_QUANTITIES_SQL),
    (jobs.current_product_catalog_job, jobs.CURRENT_PRODUCT_CATALOG_SQL),
    (jobs.latest_part_per_name_job, jobs.LATEST_PART_PER_NAME_SQL),
    (jobs.lineitem_part_join_job, jobs.LINEITEM_PART_JOIN_SQL),
])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_join_jobs_match_sql(spark, data_root, where, job, sql):
    tables = os.path.join(data_root, where)
    assert_same_rows(job(spark, tables), sql_rows(tables, sql))


def test_fact_and_lookup_parsing_edge_cases(spark):
    # made-up lines for the test: doubled space, trailing space, CR, short and null lines
    lines = spark.createDataFrame(
        [(1, "o1 d1 p1 2"), (2, "o2  d1 p1 2"), (3, "o3 d1 p1 2 \r"), (4, "o4 d1 p1"),
         (5, None), (6, "o6 d1 p1 2 x y"), (6, "o6 d1 p1 2 x y"), (7, "o7 d1 p1   ")],
        "line_id long, line string")
    parsed = read_facts(lines, keep=())
    rows = {r["line_id"]: (r["f0"], r["f1"], r["product_id"], r["f3"]) for r in parsed.rows.collect()}
    assert rows == {1: ("o1", "d1", "p1", "2"), 2: ("o2", "", "d1", "p1"), 3: ("o3", "d1", "p1", "2"),
                    6: ("o6", "d1", "p1", "2")}
    assert sorted((r["line_id"], r["reason"]) for r in parsed.rejected.collect()) == [
        (4, "short"), (5, "null"), (7, "short")]
    lk = spark.createDataFrame([(0, "k1 a b"), (1, "k2  x \r"), (2, "nospace"), (3, " lead")],
                               "ordinal long, line string")
    p = read_lookup(lk)
    assert sorted(tuple(r) for r in p.rows.collect()) == [(0, "k1", "a b"), (1, "k2", " x "), (3, "", "lead")]
    assert [tuple(r) for r in p.rejected.select("ordinal", "reason").collect()] == [(2, "no_payload")]


def test_enrich_entry_point_worked_example(spark, scratch):
    lookup_dir, facts_dir = os.path.join(scratch, "lookup"), os.path.join(scratch, "facts")
    os.makedirs(lookup_dir)
    os.makedirs(facts_dir)
    with open(os.path.join(lookup_dir, "lookup.txt"), "w") as f:
        f.write("p1 pen 3\np2 ink 9\np1 red pen 4\n")
    with open(os.path.join(facts_dir, "facts.txt"), "w") as f:
        f.write("o1 d1 p1 2\no2 d1 p9 1\no3 d2 p2 5 extra\n")
    out = os.path.join(scratch, "out")
    jobs.run_enrich_order_lines(spark, lookup_dir, facts_dir, out)
    lines = spark.read.text(out).collect()
    assert sorted(r[0] for r in lines) == ["o1 d1 p1 red pen 4 2", "o3 d2 p2 ink 9 5"]
    with pytest.raises(FileExistsError):
        jobs.run_enrich_order_lines(spark, lookup_dir, facts_dir, out)


def test_catalog_upsert_is_order_and_rerun_independent(spark, sf001, scratch):
    rows = jobs.lookup(spark, sf001).rows
    store = os.path.join(scratch, "catalog")
    late = rows.where("ordinal >= 20")
    early = rows.where("ordinal < 20")
    jobs.upsert_catalog(spark, store, late)
    jobs.upsert_catalog(spark, store, early)
    final = jobs.upsert_catalog(spark, store, late)
    assert_same_rows(final, sql_rows(sf001, jobs.CURRENT_PRODUCT_CATALOG_SQL))


def test_join_broadcasts_small_lookup(spark, sf001):
    plan = jobs.lookup_join_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_join_never_adds_rows(spark, sf001):
    joined = jobs.lookup_join_job(spark, sf001)
    assert joined.count() == joined.select("line_id").distinct().count()
    assert joined.count() + jobs.unmatched_order_lines_job(spark, sf001).count() == \
        jobs.read_facts_job(spark, sf001).count()


def test_large_lookup_falls_back_to_shuffle_join(spark, sf001, monkeypatch):
    from sparkmine.functions import sizing
    want = jobs.lookup_join_job(spark, sf001).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original = sizing.broadcast_if_small
    monkeypatch.setattr("sparkmine.operators.joins.broadcast_if_small",
                        lambda df, cols=None, max_bytes=0: original(df, cols, max_bytes=0))
    try:
        df = jobs.lookup_join_job(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "BroadcastHashJoin" not in plan
        assert_same_rows(df, want)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_quantities_too_large_to_total_are_reported(spark):
    rows = [("p", "d", q) for q in ("3", "-1", "1.5", "+2", "", None, "9223372036854775807", "99999999999999999999", "-9223372036854775807")]
    joined = spark.createDataFrame(rows, "product_id string, f1 string, f3 string")
    assert [tuple(r) for r in joins.daily_quantities(joined).collect()] == [("p", "d", 9, 2, 5)]
