import os
import random

import pytest
from oracle import assert_same_rows, sql_rows

from sparkmine.operators import recommendations
from sparkmine.plans import basket_jobs as jobs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recommendations_match_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same_rows(jobs.recommend_basket_items_job(spark, folder), sql_rows(folder, jobs.RECOMMEND_BASKET_ITEMS_SQL))


@pytest.mark.parametrize("limit", [10**9, 2000])
def test_recommendations_equal_brute_force(spark, monkeypatch, limit):
    """Many ties, several rules for one item, and rules sent in one slice or in many."""
    monkeypatch.setattr(recommendations, "MAX_SLICE_BYTES", limit)
    monkeypatch.setattr(recommendations, "RULES_AT_ONCE", 7)
    rnd = random.Random(8)
    items = [f"i{k}" for k in range(9)] + ["É", "B"]
    baskets = {k: sorted(rnd.sample(items, rnd.randint(0, 7))) for k in range(200)} | {900: [], 901: None}
    rules = {}
    while len(rules) < 60:
        *antecedent, consequent = rnd.sample(items, rnd.randint(2, 4))
        rules[tuple(sorted(antecedent)), consequent] = rnd.randint(3, 10) / 10
    want = []
    for basket, held in baskets.items():
        best = {}
        for (antecedent, consequent), confidence in rules.items():
            if held and set(antecedent) <= set(held) and consequent not in held:
                best[consequent] = max(best.get(consequent, 0), confidence)
        ranked = sorted(best.items(), key=lambda b: (-b[1], b[0].encode()))[:3]
        want += [(basket, rank, item, confidence) for rank, (item, confidence) in enumerate(ranked, 1)]
    df = spark.createDataFrame(list(baskets.items()), "basket_id long, items array<string>").repartition(4)
    known = spark.createDataFrame([(list(a), c, p) for (a, c), p in rules.items()], "antecedent array<string>, consequent string, confidence double")
    assert sorted(map(tuple, recommendations.recommend_items(df, known).collect())) == sorted(want)
    assert recommendations.recommend_items(df, known.limit(0)).collect() == []
    assert recommendations.recommend_items(df.limit(0), known).collect() == []
