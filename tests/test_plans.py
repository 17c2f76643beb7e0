"""Plan shapes and partition independence."""
from hypothesis import strategies as st
import numpy as np
from oracle import assert_same_rows
from sparkmine.plans import basket_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_maximal_itemsets_use_equi_joins_only(spark, sf001):
    plan = _plan(basket_jobs.maximal_itemsets_job(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


series = st.lists(st.floats(-100, 100, allow_nan=False), min_size=1, max_size=12)


def test_ranking_helpers_equal_brute_force(spark):
    import random
    from pyspark.sql import functions as F
    from sparkmine.functions.ranking import consecutive_index, running_total_before
    rnd = random.Random(2)
    rows = [(f"k{rnd.randint(0, 10**6):07d}-{i}", rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, n long").repartition(5)
    ordered = sorted(rows)
    got = {r["key"]: r["pos"] for r in consecutive_index(df, [F.col("key").asc()], "pos", start=1).collect()}
    assert got == {k: i + 1 for i, (k, _) in enumerate(ordered)}
    before, running = {}, 0
    for k, n in ordered:
        before[k] = running
        running += n
    got = {r["key"]: r["t"] for r in running_total_before(df, [F.col("key")], "n", "t", partitions=7).collect()}
    assert got == before
