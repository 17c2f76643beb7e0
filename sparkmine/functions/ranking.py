"""Gap-free positions and exact order statistics without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task. Here
the rows are range-partitioned instead, each partition is sorted, the small
per-partition counts become offsets, and a row's position is its partition's
offset plus its place within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def consecutive_index(df: DataFrame, order: list[Column], name: str = "idx",
                      start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = ``start`` + 0-based position of the row in ``order``.

    The range-partitioned, sorted rows are checkpointed so their partition
    boundaries are fixed before they are counted.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    counts = dict(
        tagged.groupBy(F.shiftright(F.col("_mid"), 33).alias("_pid")).count().collect()
    )
    n_max = max(counts) + 1 if counts else 1
    offsets, running = [], start
    for pid in range(n_max):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                             F.shiftright(F.col("_mid"), 33).cast("int") + 1)
    return tagged.withColumn(name, offset_of + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).drop("_mid")


def running_total_before(df: DataFrame, order: list[Column], value_col: str, name: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the sum of ``value_col`` over all rows before this one in ``order``.

    Rows are range-partitioned and checkpointed; each partition's total becomes
    an offset (a handful of numbers on the driver), and the running sum within
    a partition is a window over that partition only.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id()))
    totals = dict(ranged.groupBy("_pid").agg(F.sum(value_col)).collect())
    offsets, running = [], 0
    for pid in range(max(totals) + 1 if totals else 1):
        offsets.append(running)
        running += int(totals.get(pid) or 0)
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    return ranged.withColumn(name, offset_of + F.coalesce(F.sum(value_col).over(within), F.lit(0))).drop("_pid")


def values_at_ranks(df: DataFrame, value_col: str, ranks: list[int],
                    gather_limit: int = 200_000, accuracy: int = 10_000,
                    total: int | None = None) -> list[float]:
    """Exact values at the given 0-based ranks of ``value_col`` in ascending order.

    Approximate quantiles bracket the wanted ranks; counting below and inside
    the bracket pins the ranks down, and the bracket is narrowed until at most
    ``gather_limit`` values fall inside it. Only those few values ever reach
    the driver. Nulls are ignored; ``total``, the number of non-null values,
    saves a pass when the caller knows it.
    """
    vals = df.select(F.col(value_col).alias("v")).where(F.col("v").isNotNull())
    total = vals.count() if total is None else total
    if any(r < 0 or r >= total for r in ranks):
        raise ValueError(f"rank out of range for {total} values")
    lo, hi = None, None          # current bracket (inclusive), None = open
    below = 0                    # number of values < lo
    inside = total
    want = sorted(set(ranks))
    eps = 2.0 / accuracy
    while inside > gather_limit and eps < 0.5:
        sub = vals
        if lo is not None:
            sub = sub.where(F.col("v") >= lo)
        if hi is not None:
            sub = sub.where(F.col("v") <= hi)
        fr_lo = max(0.0, (want[0] - below) / inside - eps)
        fr_hi = min(1.0, (want[-1] - below) / inside + eps)
        new_lo, new_hi = sub.agg(
            F.percentile_approx("v", F.array(F.lit(fr_lo), F.lit(fr_hi)), accuracy)
        ).collect()[0][0]
        row = sub.agg(
            F.count_if(F.col("v") < new_lo).alias("b"),
            F.count_if((F.col("v") >= new_lo) & (F.col("v") <= new_hi)).alias("i"),
        ).collect()[0]
        b, i = int(row["b"]), int(row["i"])
        if not (below + b <= want[0] and want[-1] < below + b + i):
            eps *= 4          # the sketch's bracket missed the ranks: widen it
            continue
        if new_lo == new_hi:  # one value fills the whole bracket
            return [float(new_lo)] * len(ranks)
        if i >= inside:
            break
        lo, hi, below, inside = new_lo, new_hi, below + b, i
    sub = vals
    if lo is not None:
        sub = sub.where(F.col("v") >= lo)
    if hi is not None:
        sub = sub.where(F.col("v") <= hi)
    if inside > gather_limit:
        # Bracketing could not narrow further (e.g. a value repeated many times):
        # locate each rank by distributed counting over the distinct values.
        return [_value_at_rank_by_counts(sub, r - below) for r in ranks]
    gathered = sorted(r[0] for r in sub.collect())
    return [gathered[r - below] for r in ranks]


def _value_at_rank_by_counts(vals: DataFrame, rank: int) -> float:
    """Value at ``rank``: the one whose count, added to those of all smaller values, first exceeds it."""
    counts = running_total_before(vals.groupBy("v").count(), [F.col("v")], "count", "before")
    return counts.where((F.col("before") <= rank) & (F.col("before") + F.col("count") > rank)).first()["v"]


def exact_median(df: DataFrame, value_col: str, total: int | None = None) -> float:
    """The true median (mean of the two middle values for an even count)."""
    n = df.where(F.col(value_col).isNotNull()).count() if total is None else total
    if n == 0:
        raise ValueError("median of no values")
    a, b = values_at_ranks(df, value_col, [(n - 1) // 2, n // 2], total=n)
    return (a + b) / 2.0
