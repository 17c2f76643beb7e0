"""Frequent and maximal itemset mining over baskets.

Baskets are ``basket_id, items`` with items distinct and sorted. ``n`` is the
number of baskets, blank ones included; ``support = freq / n`` in doubles and a
set is frequent when ``support >= min_support`` (inclusive).

All frequent sets come from MLlib's parallel FP-growth, which never holds the
baskets in one place. The level-wise operators (candidates, support counting)
are plain DataFrame joins and aggregates and serve the per-level report.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions import kernels
from sparkmine.functions.sizing import estimated_bytes
from sparkmine.functions.vertical import set_counter
from sparkmine.session import cut_lineage, materialize

ITEMSET_COLS = ["items", "freq", "support", "size"]

# Largest vocabulary expanded inline as a literal array; beyond it candidates
# come from a join on shared subsets instead.
MAX_INLINE_VOCABULARY = 20_000

# Baskets that one task mines from: they are kept as objects between the passes over them.
BASKETS_PER_TASK = 200_000

# Candidates that are sent to every task at once.
MAX_SLICE_BYTES = 64 * 1024 * 1024


def basket_count(baskets: DataFrame) -> int:
    return baskets.count()


def min_count(min_support: float, n: int) -> int:
    """The smallest count ``c`` with ``c / n >= min_support`` in doubles."""
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be in (0, 1]")
    if n == 0:
        return 0
    c = max(0, int(math.floor(min_support * n)) - 2)
    while c / n < min_support:
        c += 1
    return c


def _with_support(df: DataFrame, n: int) -> DataFrame:
    return df.select(
        "items", F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
        F.size("items").cast("int").alias("size"),
    )


def distinct_items(baskets: DataFrame) -> DataFrame:
    """``item, freq``: every item with the number of baskets holding it."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("freq"))


def frequent_items(baskets: DataFrame, min_support: float, n: int | None = None) -> DataFrame:
    """Single items whose support reaches ``min_support``."""
    n = basket_count(baskets) if n is None else n
    c = min_count(min_support, n)
    singles = distinct_items(baskets).where(F.col("freq") >= c)
    return _with_support(singles.select(F.array("item").alias("items"), "freq"), n)


def frequent_itemsets(baskets: DataFrame, min_support: float, n: int | None = None,
                      partitions: int | None = None) -> DataFrame:
    """All frequent itemsets of every size, items sorted.

    FP-growth rounds its count threshold up from ``minSupport * n``, which can
    lose sets sitting exactly on the threshold (7 of 100 at 0.07). It is given
    a support half a basket below the exact integer count instead, and the
    result is filtered on the exact rule.
    """
    n = basket_count(baskets) if n is None else n
    if n == 0:
        return _with_support(baskets.select("items", F.lit(0).alias("freq")).limit(0), 1)
    c = min_count(min_support, n)
    if c > n:
        return _with_support(baskets.select("items", F.lit(0).alias("freq")).limit(0), n)
    fp = FPGrowth(itemsCol="items", minSupport=(c - 0.5) / n, minConfidence=1.0)
    # conditional trees are mined in this many partitions; a small input file
    # would otherwise leave them all in one task
    spark = baskets.sparkSession
    fp = fp.setNumPartitions(partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                               spark.sparkContext.defaultParallelism))
    own = baskets.select("items")
    if n > BASKETS_PER_TASK:
        own = own.repartition(max(math.ceil(n / BASKETS_PER_TASK), spark.sparkContext.defaultParallelism))
    model = fp.fit(own)
    found = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") >= c)
    # written once: maximal sets, rules and sweeps each read the mined sets several times
    return materialize(_with_support(found, n), "frequent-itemsets")


def one_smaller_subsets(items: Column) -> Column:
    """Every subset of ``items`` with one item left out (items are distinct)."""
    return F.transform(items, lambda x: F.array_remove(items, x))


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent sets with no frequent proper superset.

    Frequency is downward closed, so a set with a frequent superset has one
    exactly one item larger: an anti-join against the one-smaller subsets of
    all frequent sets decides maximality with an equi-join.
    """
    covered = (frequent.where(F.col("size") > 1)
               .select(F.explode(one_smaller_subsets(F.col("items"))).alias("items")).distinct())
    return frequent.join(covered, "items", "left_anti").select(*ITEMSET_COLS)


def candidate_itemsets(frequent_k: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Distinct (k+1)-sets that are the union of two different frequent k-sets.

    A (k+1)-set is such a union exactly when at least two of its k-subsets are
    frequent. Each frequent k-set is extended by every item that occurs in some
    frequent k-set (a bounded vocabulary) and the extensions are counted per
    resulting set; no pairs of sets are formed. No subset pruning is applied.
    """
    sets = frequent_k.select("items")
    if vocabulary is None:
        items = sets.select(F.explode("items")).distinct()
        vocabulary = [r[0] for r in items.limit(MAX_INLINE_VOCABULARY + 1).collect()]
    if len(vocabulary) > MAX_INLINE_VOCABULARY:
        return _candidates_by_shared_subsets(sets)
    vocab = F.array(*[F.lit(v) for v in sorted(vocabulary)]).cast("array<string>")
    ext = (sets.select("items", F.explode(F.array_except(vocab, F.col("items"))).alias("_extra"))
           .select(F.array_sort(F.array_union("items", F.array("_extra"))).alias("items")))
    return (ext.groupBy("items").agg(F.count(F.lit(1)).alias("_subsets"))
            .where(F.col("_subsets") >= 2)
            .select("items", F.size("items").cast("int").alias("size")))


def _candidates_by_shared_subsets(sets: DataFrame, group_rows: int = 1_000) -> DataFrame:
    """Candidates via a join of k-sets on a shared (k-1)-subset, for huge vocabularies.

    Many sets can share a subset; single items all share the empty one. Both
    sides of the join are therefore dealt to blocks of about ``group_rows``
    sets, and every two blocks with the same subset meet in a group of their own.
    """
    keyed = sets.select("items", F.explode(one_smaller_subsets(F.col("items"))).alias("_common"))
    sizes = keyed.groupBy("_common").agg(F.ceil(F.count(F.lit(1)) / group_rows).alias("_blocks"))
    dealt = keyed.join(sizes, "_common").withColumn("_own", F.pmod(F.xxhash64("items"), F.col("_blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))
    a = dealt.select("items", "_common", F.col("_own").alias("_a"), others.alias("_b")).alias("a")
    b = dealt.select("items", "_common", F.col("_own").alias("_b"), others.alias("_a")).alias("b")
    pairs = a.join(b, ["_common", "_a", "_b"]).where(F.col("a.items") < F.col("b.items"))
    return (pairs.select(F.array_sort(F.array_union("a.items", "b.items")).alias("items"))
            .distinct().select("items", F.size("items").cast("int").alias("size")))


def itemset_support(baskets: DataFrame, candidates: DataFrame, n: int | None = None) -> DataFrame:
    """Count the baskets holding every item of each candidate, zeros included.

    Each task turns its baskets into one bitmap per item and intersects those of
    every candidate, so baskets stay where they are and only counts are
    shuffled. Candidates are sent to the tasks in slices of bounded size.
    """
    n = basket_count(baskets) if n is None else n
    spark = baskets.sparkSession
    cand = candidates.select("items").distinct()
    _, size = estimated_bytes(cand.select(F.array_join("items", " ").alias("text")), ["text"], fixed_bytes_per_row=64)
    slices = math.ceil(size / MAX_SLICE_BYTES)
    if slices > 1:
        cand = materialize(cand, "candidates")
    hits = []
    for k in range(slices):
        own = cand.where(F.pmod(F.xxhash64("items"), F.lit(slices)) == k).toArrow().column("items").combine_chunks()
        if len(own):
            hits.append(baskets.select("items").mapInArrow(set_counter(spark.sparkContext.broadcast(own)), "items array<string>, freq bigint"))
    if not hits:
        return _with_support(cand.select("items", F.lit(0).alias("freq")), max(n, 1))
    counted = reduce(DataFrame.unionByName, hits).groupBy("items").agg(F.sum("freq").alias("freq"))
    return _with_support(cand.join(counted, "items", "left").select("items", F.coalesce("freq", F.lit(0)).alias("freq")), n)


def itemset_levels(baskets: DataFrame, min_support: float, n: int | None = None) -> DataFrame:
    """Level-wise (Apriori) counts: candidates tested, frequent and maximal per size.

    Level 1 tests every distinct item; level k+1 tests the unions of the
    frequent k-sets. Each level is checkpointed so the plan stays flat.
    """
    spark = baskets.sparkSession
    n = basket_count(baskets) if n is None else n
    c = min_count(min_support, n)
    baskets = cut_lineage(baskets.select("items"))
    freq_items = cut_lineage(distinct_items(baskets))
    n_items = freq_items.count()
    level = cut_lineage(freq_items.where(F.col("freq") >= c).select(F.array("item").alias("items"), "freq"))
    rows = []
    n_freq = level.count()
    rows.append([1, n_items, n_freq])
    k = 1
    prev = level
    while n_freq > 0 and k < n_items:
        cands = cut_lineage(candidate_itemsets(prev))
        n_cand = cands.count()
        if n_cand:
            counted = itemset_support(baskets, cands, n)
            nxt = cut_lineage(counted.where(F.col("freq") >= c).select("items", "freq"))
        else:
            nxt = prev.limit(0)
        n_next = nxt.count()
        covered = (nxt.select(F.explode(one_smaller_subsets(F.col("items"))).alias("items")).distinct())
        rows[-1].append(prev.join(covered, "items", "left_anti").count())
        rows.append([k + 1, n_cand, n_next])
        k += 1
        prev, n_freq = nxt, n_next
    if len(rows[-1]) == 3:
        rows[-1].append(n_freq)
    return spark.createDataFrame(
        [(int(s), int(a), int(b), int(m)) for s, a, b, m in rows],
        "size int, n_candidates bigint, n_frequent bigint, n_maximal bigint")


def threshold_sweep(baskets: DataFrame, thresholds: list[float], n: int | None = None) -> DataFrame:
    """Frequent and maximal set counts and the largest size at each threshold.

    Mining runs once at the lowest threshold. Each set records the largest
    frequency among its one-larger frequent supersets; it is maximal at a
    threshold it meets when that superset frequency falls below it. One
    aggregate computes every threshold's counts.
    """
    n = basket_count(baskets) if n is None else n
    lowest = min(thresholds)
    frequent = frequent_itemsets(baskets, lowest, n)
    best_super = (frequent.where(F.col("size") > 1)
                  .select("freq", F.explode(one_smaller_subsets(F.col("items"))).alias("items"))
                  .groupBy("items").agg(F.max("freq").alias("super_freq")))
    marked = frequent.join(best_super, "items", "left")
    structs = []
    for t in thresholds:
        c = min_count(t, n)
        meets = F.col("freq") >= c
        structs.append(F.struct(
            F.lit(float(t)).alias("min_support"),
            F.count_if(meets).alias("n_frequent"),
            F.count_if(meets & (F.col("super_freq").isNull() | (F.col("super_freq") < c))).alias("n_maximal"),
            F.coalesce(F.max(F.when(meets, F.col("size"))), F.lit(0)).cast("int").alias("max_size"),
        ))
    return marked.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def association_rules(frequent: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules 'antecedent implies one item' from frequent sets of size two or more.

    The antecedent of a frequent set is frequent too, so its count comes from
    an equi-join on the sorted item array.
    """
    rules = (frequent.where(F.col("size") >= 2)
             .select(F.col("items").alias("_set"), F.col("freq").alias("_set_freq"),
                     F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("_set", F.col("consequent"))))
    ante = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("_ante_freq"))
    single = frequent.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("_c_freq"))
    out = rules.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("_set_freq") / F.col("_ante_freq")
    return (out.select(
        "antecedent", "consequent",
        (F.col("_set_freq") / F.lit(float(n))).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("_c_freq") / F.lit(float(n)))).alias("lift"))
        .where(F.col("confidence") >= min_confidence))


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """How many baskets hold each number of distinct items (0 for blank lines)."""
    return baskets.groupBy(F.size("items").cast("int").alias("n_items")).agg(
        F.count(F.lit(1)).alias("n_baskets"))


def approx_frequent_items(baskets: DataFrame, min_support: float, error: float) -> DataFrame:
    """Frequent single items from mergeable Misra-Gries summaries.

    A task's counts fall short by at most its item occurrences divided by its
    number of counters, and the shortfalls of all tasks add up. The number of
    counters follows the mean basket size, so that the total stays within
    ``error * n``: estimates never overcount, every item with support
    ``>= min_support`` is returned and none below ``min_support - error``.
    """
    n, occurrences = baskets.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("items")), F.lit(0))).first()
    capacity = max(1, math.ceil(occurrences / (error * max(n, 1))))
    items = baskets.select(F.explode("items").alias("item"))
    partial = items.mapInPandas(kernels.misra_gries_summary(capacity), "item string, cnt long")
    est = partial.groupBy("item").agg(F.sum("cnt").alias("est_freq"))
    return est.where(F.col("est_freq") >= F.lit((min_support - error) * n)).select(
        "item", "est_freq", (F.col("est_freq") / F.lit(float(max(n, 1)))).alias("est_support"))
