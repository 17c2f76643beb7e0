"""Vectors packed into blocks, one row each, for numpy code that works on matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.groups import read_groups


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v, dim`` of the rows with an id and a vector that is not zero and has only finite numbers."""
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("v", lambda x: x != 0)).withColumn("dim", F.size("v"))


def matrix_of(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def pack_blocks(vectors: DataFrame, block: Column, blocks: int,
                index: Callable[[np.ndarray], bytes] | None = None) -> DataFrame:
    """``dim, grp, ids, data, index``: one row per length of vectors and ``block`` (a whole number).

    ``data`` is the matrix in single precision where the vectors are, else in double;
    ``index`` is whatever bytes that function makes of it.
    """
    wide = "double" in vectors.schema["v"].dataType.simpleString()
    dtype = np.float64 if wide else np.float32

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in read_groups(batches):
            for at, end in zip(starts[:-1], starts[1:]):
                own = table.slice(at, end - at).combine_chunks()
                matrix = matrix_of(own.column("v").chunk(0))
                yield pa.RecordBatch.from_pylist([{
                    "dim": own.column("dim")[0].as_py(), "grp": own.column("block")[0].as_py(),
                    "ids": own.column("id").to_pylist(), "data": matrix.astype(dtype).tobytes(),
                    "index": index(matrix) if index else b""}], schema)

    schema = pa.schema([("dim", pa.int32()), ("grp", pa.int64()), ("ids", pa.list_(pa.int64())),
                        ("data", pa.binary()), ("index", pa.binary())])
    keyed = vectors.withColumn("block", block.cast("long"))
    rows = keyed.select(F.xxhash64("dim", "block").alias("key"), F.col("id").cast("long").alias("id"), "v", "dim", "block")
    return (rows.repartition(max(1, blocks), "key").sortWithinPartitions("key", "id")
            .mapInArrow(pack, "dim int, grp long, ids array<long>, data binary, index binary"))


def matrix_from(data: bytes, rows: int, dim: int) -> np.ndarray:
    """The matrix of a packed block, in double precision."""
    return np.frombuffer(data, f"<f{len(data) // (rows * dim)}").reshape(rows, dim).astype(np.float64)
