"""Shards whose files can be skipped by several metadata columns at once.

Rows are ordered along a Hilbert curve through the space of a few metadata
columns and the order is cut into runs of equal row counts. Neighbours on the
curve are close in every column, so each shard covers a small range of each and
a reader that filters on any of them opens few shards. A sort by one column
would serve only filters on that column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkmine.functions.ranking import consecutive_index

# Bytes per document besides its text: id, lengths and offsets in the shard file.
ROW_BYTES = 16


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (one column per dimension,
    values below ``2**bits``)."""
    x = [c.astype(np.int64) for c in cells.T]
    dims = len(x)
    for level in range(bits - 1, 0, -1):       # undo the turns of each quadrant, from large to small
        bit, below = 1 << level, (1 << level) - 1
        for d in range(dims):
            flip = (x[d] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[d]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0]) ^ swap
            x[d] = x[d] ^ swap if d else x[0]
    for d in range(1, dims):                   # Gray code
        x[d] = x[d] ^ x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | (((x[d] ^ turn) >> level) & 1)
    return index


def as_number(df: DataFrame, name: str) -> Column:
    """A number that keeps the column's order; for a string, made of its first seven bytes. Null is lowest."""
    if isinstance(df.schema[name].dataType, StringType):
        first = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(first, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.col(name).cast("double"), F.lit(-1.0))


def hilbert_order(df: DataFrame, dimensions: list[str], bits: int = 6) -> Column:
    """Curve position of each row. Each dimension is cut into at most ``2**bits`` cells of
    about equally many rows, at quantiles of all rows."""
    steps = [k / 2**bits for k in range(1, 2**bits)]
    numbers = [as_number(df, d) for d in dimensions]
    cuts = df.agg(*[F.percentile_approx(n, steps, 10_000).alias(f"d{k}") for k, n in enumerate(numbers)]).first()
    edges = [np.array(c or [0.0]) for c in cuts]

    @F.pandas_udf("long")
    def place(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            cells = np.column_stack([np.searchsorted(e, c.to_numpy(), side="left") for e, c in zip(edges, columns)])
            yield pd.Series(curve_index(cells, bits))

    return place(*numbers)


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int, id_col: str = "doc_id",
                  text_col: str = "text", bits: int = 6) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row.

    Shards are runs of the curve order whose row counts differ by at most one;
    ``slot`` is the place within the shard. A null text has no bytes. Repeated
    rows and null ids each keep a place of their own; rows equal in every
    dimension are ordered by id. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    placed = docs.select(F.col(id_col).alias("_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), hilbert_order(docs, dimensions, bits).alias("_curve"))
    ranked = consecutive_index(placed, [F.col("_curve").asc(), F.col("_id").asc()], "_rank")
    rows = ranked.count()
    shard = F.expr(f"_rank * {shards} div {max(rows, 1)}")
    start = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("slot", F.col("_rank") - start)
            .select(F.col("_id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int"), "slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write the documents as one folder per shard, each in slot order."""
    placed = docs.join(assigned.select(id_col, "shard", "slot"), id_col)
    (placed.repartition("shard").sortWithinPartitions("shard", "slot")
     .drop("slot").write.partitionBy("shard").parquet(folder))


def shard_documents_job(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Put all documents into shards that can be skipped by source, language and length."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = assign_shards(docs, ["source", "lang", "n_chars"], shards)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
