"""Text files as numbered lines.

Spark's text scan gives no line numbers, so they are rebuilt from the split
metadata: within one split, rows keep file order and
``monotonically_increasing_id`` grows by one per row; the splits of a file are
ordered by their start byte. One scan counts the lines of every split; these
counts are written once, and everything else is worked out from them, so a huge
file never lands in one task and the text is read once more, for its lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.ranking import running_total_before
from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.session import materialize


def decoded_path(c):
    """A file path as plain text: percent-escapes decoded, a literal '+' kept,
    and a local 'file:' scheme dropped."""
    plain = F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, r"^file:(?=/)", "")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``.

    Columns: ``file_path`` (decoded), ``line_no`` (0-based within its file),
    ``ordinal`` (0-based position over all files taken in path order) and
    ``line``. Line terminators (LF, CRLF or CR) are not part of ``line``.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    splits = materialize(raw.groupBy("_uri", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    ), "text-splits")
    before = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    files = splits.groupBy("_uri").agg(F.sum("_n").alias("_file_rows"))
    files = running_total_before(files, [F.col("_uri")], "_file_rows", "_file_offset")
    splits = splits.join(files.select("_uri", "_file_offset"), "_uri")
    # One summary row per split: about one per 128 MB of input.
    n_splits = splits.count()
    splits = broadcast_if_few(splits, n_splits, 200)
    return (
        raw.join(splits, ["_uri", "_block"])
        .select(
            decoded_path(F.col("_uri")).alias("file_path"),
            (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_no"),
            (F.col("_file_offset") + F.col("_offset") + F.col("_mid") - F.col("_first")).alias("ordinal"),
            F.col("line"),
        )
    )


# Scans smaller than this stay as they are even when they fill few partitions.
SPREAD_MIN_BYTES = 1024 * 1024

# Larger scans are never shuffled just to fill more cores: they come in many splits.
SPREAD_MAX_BYTES = 4 * 1024 ** 3

# Rows dealt out by a key are counted within their tasks, in many times the size of their files: a task gets no more of these.
KEYED_TASK_BYTES = 16 * 1024 * 1024


def load_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False, together: list[Column] | None = None) -> DataFrame:
    """One Parquet table of a tables folder (``<dir>/<name>.parquet``).

    With ``spread``, a table read into fewer partitions than there are cores
    is spread over them first (see :func:`spread_scan`); jobs whose first
    stage is heavy and narrow, such as tokenising, ask for it.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_scan(df, together=together) if spread else df


def scan_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def keyed_tasks(df: DataFrame, task_bytes: int = KEYED_TASK_BYTES) -> int:
    """How many tasks a scan is dealt out to by a key: about ``task_bytes`` of its files to each, and one for each core at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(scan_bytes(df) / task_bytes))


def spread_scan(df: DataFrame, min_bytes: int = SPREAD_MIN_BYTES, together: list[Column] | None = None,
                task_bytes: int = KEYED_TASK_BYTES) -> DataFrame:
    """Deal a scan out over the cluster's cores when it reads into fewer partitions.

    A big input is read in many splits and is returned unchanged; a single
    large file or row group would otherwise run every following narrow stage
    (tokenising, parsing, exploding) in one task. Filters and column pruning
    still reach the scan below the repartition.

    Rows equal in ``together`` stay in one task. Such scans are dealt out at any size, to
    tasks of about ``task_bytes``, so that what a task counts does not grow with the table.
    """
    size = scan_bytes(df)
    wanted = keyed_tasks(df, task_bytes) if together else df.sparkSession.sparkContext.defaultParallelism
    if size < min_bytes or df.rdd.getNumPartitions() >= wanted or not together and size > SPREAD_MAX_BYTES:
        return df
    return df.repartition(wanted, *(together or []))
