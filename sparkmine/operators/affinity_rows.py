"""Affinity propagation rounds over a state packed into one table row per matrix row.

What a responsibility needs lies in its own matrix row, so no join or shuffle finds
the row's best values. A round reads the state twice: once to add up the new
responsibilities of every column, and once to make the new state with these sums at
hand. Only the sums, one per column and task, cross the network. The numbers of a
matrix row are kept as their bytes, which are written and read as a whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "i bigint, k binary, s binary, a binary, r binary"
CELL_SCHEMA = "i bigint, k bigint, s double, a double, r double"


# Points whose column sums (24 bytes each) are sent to every task; a state of more has over 6 * 10^12 cells.
MOST_POINTS = 2_500_000


def pack_rows(state: DataFrame, partitions: int) -> DataFrame:
    """Cells ``i, k, s, a, r`` as packed rows in ascending ``k``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells")
            ends = np.append(0, np.cumsum(cells.value_lengths().to_numpy())).tolist()
            flat = [c.to_numpy() for c in cells.flatten().flatten()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("i"), *(pa.array([c[at:end].tobytes() for at, end in zip(ends[:-1], ends[1:])], pa.binary()) for c in flat)],
                ["i", "k", "s", "a", "r"])

    cells = F.sort_array(F.collect_list(F.struct("k", "s", "a", "r"))).alias("cells")
    return state.repartition(partitions, "i").groupBy("i").agg(cells).mapInArrow(pack, ROW_SCHEMA)


def matrix_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each row's ``i`` and its numbers ``k, s, a, r``."""
    for n, i in enumerate(batch.column("i").to_pylist()):
        yield i, [np.frombuffer(batch.column(c)[n].as_buffer(), np.int64 if c == "k" else np.float64) for c in "ksar"]


def unpack_rows(rows: DataFrame) -> DataFrame:
    """The cells ``i, k, s, a, r`` of packed rows."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, numbers in matrix_rows(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(numbers[0]), i)), *map(pa.array, numbers)], ["i", "k", "s", "a", "r"])

    return rows.select("i", "k", "s", "a", "r").mapInArrow(unpack, CELL_SCHEMA)


def responsibilities(s: np.ndarray, a: np.ndarray, r: np.ndarray, damping: float) -> np.ndarray:
    """A matrix row's damped responsibilities: each similarity less the best ``a + s`` of the other columns."""
    both = a + s
    top = int(both.argmax())
    others = np.full(len(s), both[top])
    both[top] = -np.inf
    others[top] = both.max() if len(s) > 1 else 0.0
    return damping * r + (1.0 - damping) * (s - others)


def places(k: np.ndarray, points: np.ndarray) -> np.ndarray | slice:
    """Where the columns of a matrix row stand among all points."""
    return slice(None) if len(k) == len(points) else np.searchsorted(points, k)


def column_sums(rows: DataFrame, points: np.ndarray, damping: float) -> DataFrame:
    """``place, total, own``: each column's sum of positive new responsibilities, and that of the point itself."""
    shared = rows.sparkSession.sparkContext.broadcast(points)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = shared.value
        total, own = np.zeros(len(points)), np.full(len(points), np.nan)
        for batch in batches:
            for i, (k, s, a, r) in matrix_rows(batch):
                new, at = responsibilities(s, a, r, damping), places(k, points)
                total[at] += np.maximum(new, 0.0)
                diagonal = np.searchsorted(k, i)
                if diagonal < len(k) and k[diagonal] == i:
                    own[np.searchsorted(points, i)] = new[diagonal]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(points))), pa.array(total), pa.array(own, from_pandas=True)],
                                         ["place", "total", "own"])

    summed = rows.mapInArrow(add_up, "place long, total double, own double")
    return summed.groupBy("place").agg(F.sum("total").alias("total"), F.max("own").alias("own"))


def next_rows(rows: DataFrame, points: np.ndarray, total: np.ndarray, own: np.ndarray, damping: float) -> DataFrame:
    """The state after a round, given the column sums of its responsibilities."""
    shared = rows.sparkSession.sparkContext.broadcast((points, total, own))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, total, own = shared.value
        for batch in batches:
            new_a, new_r = [], []
            for i, (k, s, a, r) in matrix_rows(batch):
                new, at = responsibilities(s, a, r, damping), places(k, points)
                rest = total[at] - np.maximum(new, 0.0)
                available = np.fmin(0.0, own[at] + rest - np.fmax(own[at], 0.0))
                available = np.where(k == i, rest, available)
                new_a.append((damping * a + (1.0 - damping) * available).tobytes())
                new_r.append(new.tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(new_a, pa.binary()), pa.array(new_r, pa.binary())], ["i", "k", "s", "a", "r"])

    return rows.select("i", "k", "s", "a", "r").mapInArrow(update, ROW_SCHEMA)


def affinity_round(rows: DataFrame, points: np.ndarray, damping: float) -> DataFrame:
    """One round over packed rows; ``points`` are all columns in ascending order."""
    sums = column_sums(rows, points, damping).toArrow()                # one row a column
    order = np.argsort(sums.column("place").to_numpy())
    total, own = (sums.column(c).to_numpy()[order] for c in ("total", "own"))
    return next_rows(rows, points, total, own, damping)


def exemplars(rows: DataFrame) -> DataFrame:
    """``i, exemplar``: per row the column with the largest ``a + r``, the lowest on a tie."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [int(k[(a + r).argmax()]) for _, (k, _, a, r) in matrix_rows(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("i"), pa.array(named, pa.int64())], ["i", "exemplar"])

    return rows.mapInArrow(best, "i long, exemplar long")
