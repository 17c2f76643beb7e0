"""Shape similarity of price curves: rebasing, all-pairs DTW and the preference.

All-pairs DTW is quadratic by definition. The series are hashed into blocks of
about ``block_size``; every block pair (g <= h) becomes one group holding the
series of both blocks, so a series is copied once per block and no group grows
with the data. Each group's pairs are computed in one vectorised numpy pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sparkmine.functions import kernels
from sparkmine.functions.ranking import exact_median, values_at_ranks

PAIRS_SCHEMA = "i bigint, k bigint, distance double"


def _check_series(values: Column, length: int | None) -> Column:
    """Fail the job with a clear message on series that cannot be rebased."""
    bad = (
        F.when(values.isNull() | (F.size(values) == 0), F.lit("empty series"))
        .when(F.exists(values, lambda v: v.isNull()), F.lit("null value in series"))
        .when(F.exists(values, lambda v: F.isnan(v)), F.lit("NaN value in series"))
        .when(values[0] == 0, F.lit("zero first value"))
    )
    if length is not None:
        bad = bad.when(F.size(values) != length, F.lit(f"series length differs from {length}"))
    return bad


def rebase_series(series: DataFrame, length: int | None = None, validate: bool = True) -> DataFrame:
    """``(x - x0) / x0`` for every value, x0 the first value.

    With ``validate`` (the default) one aggregate first checks the input and a
    zero first value, null, NaN, empty series or unequal lengths fail the job
    with a message naming the series. Rows from
    :func:`sparkmine.sources.series.read_series` are valid by construction and
    may skip the check. The check is a separate action rather than an
    expression inside the plan, because the optimizer may evaluate pushed-down
    expressions on rows that a reader's own filter would have removed.
    """
    if validate:
        stats = series.agg(F.min(F.size("values")).alias("lo"), F.max(F.size("values")).alias("hi")).collect()[0]
        if stats["lo"] is not None and stats["lo"] != stats["hi"]:
            raise ValueError(f"series have unequal lengths ({stats['lo']} to {stats['hi']})")
        problem = _check_series(F.col("values"), length)
        bad = series.where(problem.isNotNull()).select("series_id", problem.alias("p")).limit(1).collect()
        if bad:
            raise ValueError(f"cannot rebase series {bad[0]['series_id']}: {bad[0]['p']}")
    first = F.get(F.col("values"), 0)
    # try_divide: the optimizer may evaluate this before a reader's filter has
    # removed zero-base rows; valid rows never divide by zero.
    return series.select("series_id",
                         F.transform("values", lambda x: F.try_divide(x - first, first)).alias("values"))


def _in_block_pairs(series: DataFrame, block_size: int, n_series: int | None) -> GroupedData:
    """The series of every two blocks as a group."""
    n = series.count() if n_series is None else n_series
    blocks = max(1, math.ceil(n / block_size))
    tagged = series.select("series_id", "values", _block("series_id", blocks).alias("blk"))
    copies = (tagged.withColumn("_h", _every_block(blocks))
              .withColumn("g1", F.least("blk", "_h")).withColumn("g2", F.greatest("blk", "_h"))
              .drop("_h"))
    return spread_groups(copies, blocks * (blocks + 1) // 2)


def _block(id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(blocks))


def _every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))


def spread_groups(copies: DataFrame, groups: int) -> GroupedData:
    """The copied series are few bytes but carry all the work, so the shuffle is
    sized by the number of groups, not by its bytes (adaptive execution would
    otherwise fold it into a single task)."""
    parts = max(1, min(groups, 16 * copies.sparkSession.sparkContext.defaultParallelism))
    return copies.repartition(parts, "g1", "g2").groupBy("g1", "g2")


def dtw_pairs(series: DataFrame, block_size: int = 128, n_series: int | None = None) -> DataFrame:
    """Exact DTW distance for every pair of series, once with ``i < k``."""
    return _in_block_pairs(series, block_size, n_series).applyInPandas(kernels.block_pair_distances, PAIRS_SCHEMA)


def median_preference(pairs: DataFrame, n_series: int, rule: str = "median") -> float:
    """Median of the off-diagonal similarities ``-distance``.

    Every pair counts in both orders, which leaves the median unchanged, so the
    pairs are used once. 'upper_if_odd' takes the upper middle value when the
    number of series is odd and the true median otherwise.
    """
    if n_series < 2:
        return 0.0          # no pairs: a single series is its own exemplar under any preference
    sims = pairs.select((-F.col("distance")).alias("s"))
    m = n_series * (n_series - 1) // 2
    if rule == "median":
        return exact_median(sims, "s", total=m)
    if rule != "upper_if_odd":
        raise ValueError(f"unknown rule {rule!r}")
    if n_series % 2 == 0:
        return exact_median(sims, "s", total=m)
    return values_at_ranks(sims, "s", [m // 2], total=m)[0]


def approx_median_preference(pairs: DataFrame, error: float = 0.001) -> DataFrame:
    """An approximate median similarity within rank error ``error * M`` (one aggregate)."""
    accuracy = int(math.ceil(2.0 / error))
    return pairs.agg(F.percentile_approx(-F.col("distance"), 0.5, accuracy).alias("preference"))


def similarity_matrix(pairs: DataFrame, series_ids: DataFrame, preference: float) -> DataFrame:
    """The initial clustering state ``i, k, s, a, r``: ``-distance`` off the
    diagonal (both orders), ``preference`` on it, zero messages."""
    zero = F.lit(0.0)
    off = pairs.select("i", "k", (-F.col("distance") + 0.0).alias("s"))
    mirror = pairs.select(F.col("k").alias("i"), F.col("i").alias("k"), (-F.col("distance") + 0.0).alias("s"))
    diag = series_ids.select(F.col("series_id").alias("i"), F.col("series_id").alias("k"),
                             F.lit(float(preference)).alias("s"))
    return off.unionByName(mirror).unionByName(diag).select("i", "k", "s", zero.alias("a"), zero.alias("r"))


def top_neighbors(series: DataFrame, k: int = 5, block_size: int = 128) -> DataFrame:
    """Each series' ``k`` nearest others by DTW distance, ties to the lower id.

    Every block pair returns only the ``k`` best rows of each of its series, so
    the full list of pairs is never written or moved.
    """
    near = _in_block_pairs(series, block_size, None).applyInPandas(
        kernels.nearest_in_block_pair(k), "series_id bigint, neighbor_id bigint, distance double")
    w = Window.partitionBy("series_id").orderBy("distance", "neighbor_id")
    return (near.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("series_id", "rank", "neighbor_id", "distance"))


def nearest_exemplar(series: DataFrame, exemplars: DataFrame, block_size: int | None = None, with_counts: bool = False) -> DataFrame:
    """For every series, the exemplar with the smallest DTW distance (lowest id on a tie).

    Series and exemplars are dealt to blocks; each block of series meets each
    block of exemplars in one group, which returns one row per series. Most
    exemplars are ruled out by bounds on their distance; ``with_counts`` adds
    ``n_compared``, how many were compared. Large blocks rule out more and copy
    less, small ones give every core a share of few series.
    """
    n = series.count()
    s_blocks = max(1, math.ceil(n / (block_size or min(1024, max(128, n // 64)))))
    e_blocks = max(1, math.ceil(exemplars.count() / (block_size or 1024)))
    copies = series.select("series_id", "values", F.lit(False).alias("is_exemplar"),
                           _block("series_id", s_blocks).alias("g1"), _every_block(e_blocks).alias("g2"))
    copies = copies.unionByName(exemplars.select(
        "series_id", "values", F.lit(True).alias("is_exemplar"),
        _every_block(s_blocks).alias("g1"), _block("series_id", e_blocks).alias("g2")))
    scored = spread_groups(copies, s_blocks * e_blocks).applyInPandas(
        kernels.nearest_exemplar_in_group, "series_id bigint, ex_id bigint, d double, compared bigint")
    best = scored.groupBy("series_id").agg(F.min(F.struct("d", "ex_id")).alias("_b"), F.sum("compared").alias("n_compared"))
    counts = ["n_compared"] if with_counts else []
    return best.select("series_id", F.col("_b.ex_id").alias("nearest_id"), F.col("_b.d").alias("distance"), *counts)
