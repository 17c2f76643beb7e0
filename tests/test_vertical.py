import random

import numpy as np
import pyarrow as pa
import pytest

from sparkmine.functions import vertical
from sparkmine.operators import itemsets


@pytest.mark.parametrize("limit", [10**9, 300])
def test_support_equals_brute_force(spark, monkeypatch, limit):
    """Sets of all sizes, unknown items, blank and null baskets; in one slice and in many."""
    monkeypatch.setattr(itemsets, "MAX_SLICE_BYTES", limit)
    rnd = random.Random(6)
    items = [f"i{k}" for k in range(12)] + ["É", "a b"]
    baskets = [sorted(rnd.sample(items, rnd.randint(0, 9))) for _ in range(400)] + [[], None]
    wanted = {tuple(sorted(rnd.sample([*items, "none"], rnd.randint(1, 5)))) for _ in range(80)}
    df = spark.createDataFrame([(k, b) for k, b in enumerate(baskets)], "basket_id long, items array<string>").repartition(5)
    candidates = spark.createDataFrame([(list(w),) for w in wanted] * 2, "items array<string>")
    got = {tuple(r["items"]): (r.freq, r.support, r["size"]) for r in itemsets.itemset_support(df, candidates).collect()}
    counts = {w: sum(set(w) <= set(b or []) for b in baskets) for w in wanted}
    assert got == {w: (c, c / 402, len(w)) for w, c in counts.items()}


def test_no_candidates_and_no_baskets(spark):
    df = spark.createDataFrame([(1, ["a"])], "basket_id long, items array<string>")
    sets = df.select("items")
    assert itemsets.itemset_support(df, sets.limit(0)).collect() == []
    assert [r.freq for r in itemsets.itemset_support(df.limit(0), sets, 1).collect()] == [0]


def test_baskets_are_not_shuffled(spark, scratch):
    spark.createDataFrame([(1, ["a", "b"])], "basket_id long, items array<string>").write.parquet(f"{scratch}/baskets")
    df = spark.read.parquet(f"{scratch}/baskets")
    plan = itemsets.itemset_support(df, spark.createDataFrame([(["a"],)], "items array<string>"), 1)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("MapInArrow"):]
    assert "Exchange" not in below and "FileScan" in below


def test_bitmaps_hold_every_basket():
    baskets = pa.array([["a", "b"], [], None, ["b"]] * 5, pa.list_(pa.string()))
    bits = vertical.item_bitmaps(baskets, pa.array(["b", "x", "a"]))
    assert np.unpackbits(bits, axis=1, bitorder="little")[:, :20].tolist() == [[1, 0, 0, 1] * 5, [0] * 20, [1, 0, 0, 0] * 5]
