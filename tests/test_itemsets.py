import itertools
import os

import pytest
from oracle import assert_same_rows, sql_rows

from sparkmine.operators import itemsets as ops
from sparkmine.plans import basket_jobs as jobs


@pytest.mark.parametrize("job,sql", [
    (jobs.read_baskets_job, jobs.READ_BASKETS_SQL),
    (jobs.distinct_items_job, jobs.DISTINCT_ITEMS_SQL),
    (jobs.basket_size_histogram_job, jobs.BASKET_SIZE_HISTOGRAM_SQL),
    (jobs.frequent_items_job, jobs.FREQUENT_ITEMS_SQL),
    (jobs.frequent_itemsets_job, jobs.FREQUENT_ITEMSETS_SQL),
    (jobs.maximal_itemsets_job, jobs.MAXIMAL_ITEMSETS_SQL),
    (jobs.mine_maximal_itemsets_job, jobs.MINE_MAXIMAL_ITEMSETS_SQL),
    (jobs.candidate_itemsets_job, jobs.CANDIDATE_ITEMSETS_SQL),
    (jobs.itemset_support_job, jobs.ITEMSET_SUPPORT_SQL),
    (jobs.association_rules_job, jobs.ASSOCIATION_RULES_SQL),
])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_basket_jobs_match_sql(spark, data_root, where, job, sql):
    tables = os.path.join(data_root, where)
    assert_same_rows(job(spark, tables), sql_rows(tables, sql))


@pytest.mark.parametrize("job,sql", [
    (jobs.order_type_maximal_itemsets_job, jobs.ORDER_TYPE_MAXIMAL_ITEMSETS_SQL),
    (jobs.order_brand_frequent_itemsets_job, jobs.ORDER_BRAND_FREQUENT_ITEMSETS_SQL),
])
def test_order_baskets_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql_rows(sf001, sql))


def _baskets(spark, lines):
    from sparkmine.sources.baskets import read_baskets
    df = spark.createDataFrame(list(enumerate(lines)), "basket_no long, line string")
    return read_baskets(df)


WORKED = ["a b c", "a b", "a c", "b c", "a b c d"]


@pytest.mark.parametrize("support,n_frequent,maximal", [
    (0.9, 0, []),
    (0.8, 3, [["a"], ["b"], ["c"]]),
    (0.6, 6, [["a", "b"], ["a", "c"], ["b", "c"]]),
    (0.4, 7, [["a", "b", "c"]]),
    (0.2, 15, [["a", "b", "c", "d"]]),
])
def test_worked_itemsets(spark, support, n_frequent, maximal):
    b = _baskets(spark, WORKED)
    freq = ops.frequent_itemsets(b, support)
    assert freq.count() == n_frequent
    got = sorted(r["items"] for r in ops.maximal_itemsets(freq).collect())
    assert got == maximal


def test_threshold_is_inclusive(spark):
    b = _baskets(spark, ["a"] * 7 + ["b"] * 92 + [""])
    got = {tuple(r["items"]): r["freq"] for r in ops.frequent_itemsets(b, 0.07).collect()}
    assert got == {("a",): 7, ("b",): 92}


def test_items_keep_case_tabs_and_drop_blanks(spark):
    b = _baskets(spark, ["  butter Butter BUTTER\r", "", "10 2 x\ty 2 "])
    rows = {r["basket_id"]: r["items"] for r in b.collect()}
    assert rows == {0: ["BUTTER", "Butter", "butter"], 1: [], 2: ["10", "2", "x\ty"]}


def _brute_force(lines, support):
    baskets = [set(x for x in line.split(" ") if x) for line in lines]
    n = len(baskets)
    items = sorted(set().union(*baskets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            f = sum(1 for b in baskets if set(combo) <= b)
            if f / n >= support:
                out[combo] = f
                found = True
        if not found:
            break
    return out


def test_frequent_itemsets_equal_brute_force(spark):
    import random
    rnd = random.Random(7)
    vocab = ["a", "b", "c", "d", "e", "f", "G", "10", "2"]
    lines = [" ".join(rnd.sample(vocab, rnd.randint(0, 6))) for _ in range(120)]
    b = _baskets(spark, lines)
    for support in (0.05, 0.1, 0.25):
        got = {tuple(r["items"]): r["freq"] for r in ops.frequent_itemsets(b, support).collect()}
        assert got == _brute_force(lines, support)
        levels = ops.itemset_levels(b, support).collect()
        assert sum(r["n_frequent"] for r in levels) == len(got)
        maximal = ops.maximal_itemsets(ops.frequent_itemsets(b, support))
        assert sum(r["n_maximal"] for r in levels) == maximal.count()


def test_candidate_generation_methods_agree(spark, sf001):
    b = jobs.baskets(spark, sf001)
    n = b.count()
    frequent = ops.frequent_itemsets(b, 0.01, n)
    for size in (1, 2):
        sets = frequent.where(f"size = {size}")
        inline = sorted(r["items"] for r in ops.candidate_itemsets(sets).collect())
        for group_rows in (3, 1_000):
            joined = ops._candidates_by_shared_subsets(sets.select("items"), group_rows)
            assert inline == sorted(r["items"] for r in joined.collect())


def test_support_is_the_same_with_candidates_too_large_to_broadcast_at_once(spark, sf001, monkeypatch):
    b = jobs.baskets(spark, sf001)
    candidates = ops.candidate_itemsets(ops.frequent_items(b, 0.03))
    small = sorted(map(tuple, ops.itemset_support(b, candidates).select("items", "freq").collect()))
    monkeypatch.setattr(ops, "MAX_SLICE_BYTES", 1000)
    assert small == sorted(map(tuple, ops.itemset_support(b, candidates).select("items", "freq").collect()))


def test_levels_and_sweep(spark, sf001):
    levels = jobs.itemset_levels_job(spark, sf001).collect()
    assert sum(r["n_frequent"] for r in levels) == jobs.frequent_itemsets_job(spark, sf001).count()
    sweep = sorted(jobs.itemset_threshold_sweep_job(spark, sf001).collect(), key=lambda r: -r["min_support"])
    for r in sweep:
        assert r["n_frequent"] == jobs.frequent_itemsets_job(spark, sf001, r["min_support"]).count()
        assert r["n_maximal"] == jobs.maximal_itemsets_job(spark, sf001, r["min_support"]).count()
    counts = [r["n_frequent"] for r in sweep]
    assert counts == sorted(counts)


def test_approx_frequent_items_guarantees(spark, sf001):
    exact = {r["item"]: r["freq"] for r in jobs.distinct_items_job(spark, sf001).collect()}
    n = jobs.baskets(spark, sf001).count()
    for s, e in [(0.03, 0.001), (0.01, 0.005), (0.05, 0.02)]:
        got = {r["item"]: r["est_freq"] for r in jobs.approx_frequent_items_job(spark, sf001, s, e).collect()}
        for item, f in exact.items():
            if f >= s * n:
                assert item in got
            if f < (s - e) * n:
                assert item not in got
        for item, est in got.items():
            assert exact[item] - e * n <= est <= exact[item]


def test_mine_entry_point_writes_one_file(spark, scratch):
    src = os.path.join(scratch, "baskets")
    os.makedirs(src)
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("\n".join(WORKED) + "\n")
    out = os.path.join(scratch, "out")
    jobs.run_mine_maximal_itemsets(spark, src, out, 0.4)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0])).read().split("\n")[:-1] == ["(a b c,0.4,3)"]
    with pytest.raises(FileExistsError):
        jobs.run_mine_maximal_itemsets(spark, src, out, 0.4)


def test_many_baskets_are_mined_in_tasks_of_bounded_size(spark, monkeypatch):
    baskets = _baskets(spark, ["a b c", "a b", "", "b c"] * 100).coalesce(1)
    sets = lambda: sorted((tuple(r["items"]), r["freq"]) for r in ops.frequent_itemsets(baskets, 0.3).collect())
    before, mined, fit = sets(), [], ops.FPGrowth.fit
    monkeypatch.setattr(ops, "BASKETS_PER_TASK", 5)
    monkeypatch.setattr(ops.FPGrowth, "fit", lambda self, df: mined.append(df.rdd.getNumPartitions()) or fit(self, df))
    assert sets() == before
    assert mined == [80]
