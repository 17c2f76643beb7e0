"""Size-checked broadcasting.

A side is broadcast only after a cheap aggregate proves it small; otherwise
the join stays a shuffle join, where adaptive execution can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) of a side that is replicated to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rough per-row overhead of an UnsafeRow in a broadcast hash relation.
_ROW_OVERHEAD = 32


def estimated_bytes(df: DataFrame, variable_cols: list[str] | None = None,
                    fixed_bytes_per_row: int = 16) -> tuple[int, int]:
    """Row count and an estimate of the in-memory size, from one aggregate job.

    ``variable_cols`` are string or binary columns measured by their length;
    other columns are counted as ``fixed_bytes_per_row``.
    """
    exprs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for name in variable_cols or []:
        exprs.append(F.sum(F.coalesce(F.octet_length(F.col(name)), F.lit(0))).alias(f"len_{name}"))
    row = df.agg(*exprs).collect()[0]
    rows = int(row["rows"])
    var = sum(int(row[f"len_{n}"] or 0) for n in variable_cols or [])
    return rows, rows * (fixed_bytes_per_row + _ROW_OVERHEAD) + var


def broadcast_if_small(df: DataFrame, variable_cols: list[str] | None = None,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       fixed_bytes_per_row: int = 16) -> DataFrame:
    """``broadcast(df)`` when its measured size is under ``max_bytes``, else ``df``."""
    _, size = estimated_bytes(df, variable_cols, fixed_bytes_per_row)
    return F.broadcast(df) if size <= max_bytes else df


def broadcast_if_few(df: DataFrame, row_count: int, bytes_per_row: int,
                     max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast a side whose row count is already known (for example N summary rows)."""
    return F.broadcast(df) if row_count * (bytes_per_row + _ROW_OVERHEAD) <= max_bytes else df
