"""Counting itemsets by bitmaps: one for each item, with a bit for each basket of a batch.

The module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of bitmaps intersected at once.
WORK_BYTES = 1 << 24


def item_bitmaps(baskets: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    """For each item of the vocabulary, the baskets that hold it, eight to a byte."""
    lengths = pc.fill_null(pc.list_value_length(baskets), 0).to_numpy()
    item = pc.fill_null(pc.index_in(baskets.flatten(), vocabulary), -1).to_numpy()
    basket = np.repeat(np.arange(len(baskets)), lengths)[item >= 0]
    bits = np.zeros((len(vocabulary), -(-len(baskets) // 8)), np.uint8)
    np.bitwise_or.at(bits, (item[item >= 0], basket >> 3), (1 << (basket & 7)).astype(np.uint8))
    return bits


def count_sets(bits: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """How many baskets hold all items of each row of ``sets`` (item numbers; short sets repeat one)."""
    counts = np.zeros(len(sets), np.int64)
    possible = np.flatnonzero(bits.any(axis=1)[sets].all(axis=1))
    step = max(1, WORK_BYTES // max(1, bits.shape[1]))
    for at in range(0, len(possible), step):
        own = sets[possible[at:at + step]]
        held = bits[own[:, 0]]
        for column in own.T[1:]:
            held &= bits[column]
        counts[possible[at:at + step]] = np.bitwise_count(held).sum(axis=1)
    return counts


def set_counter(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task code: ``items, freq`` of the broadcast candidates (a list array) that the task's baskets hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = shared.value
        flat = candidates.flatten().dictionary_encode()
        sizes = candidates.value_lengths().to_numpy()
        first = np.cumsum(sizes) - sizes
        places = first[:, None] + np.minimum(np.arange(sizes.max()), sizes[:, None] - 1)
        sets = flat.indices.to_numpy()[places]
        total = np.zeros(len(candidates), np.int64)
        for batch in batches:
            total += count_sets(item_bitmaps(batch.column(0), flat.dictionary), sets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([candidates.take(pa.array(met)), pa.array(total[met])], ["items", "freq"])
    return count
