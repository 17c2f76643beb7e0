"""Items that association rules expect in a basket and that it lacks.

Every task indexes its baskets by item, as bitmaps. The baskets that satisfy a rule
are the intersection of its antecedent's bitmaps less the consequent's, so all
rules that a basket satisfies are found without moving a basket.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.sizing import estimated_bytes
from sparkmine.functions.vertical import item_bitmaps
from sparkmine.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SLICE_BYTES = 64 * 1024 * 1024       # rules that are sent to every task at once
RULES_AT_ONCE = 256                      # rules held against a batch of baskets at once


def best_items(baskets: pa.ListArray, rules: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """``(basket, rank, item, confidence)`` of each basket's ``k`` best items; ``rules`` come best first."""
    sizes = rules.column("antecedent").combine_chunks().value_lengths().to_numpy()
    antecedents, consequents = (rules.column(c).combine_chunks() for c in ("antecedent", "consequent"))
    flat = pa.concat_arrays([antecedents.flatten(), consequents]).dictionary_encode()
    number = flat.indices.to_numpy()
    ends, wanted = np.cumsum(sizes), number[sizes.sum():]
    confidence = rules.column("confidence").to_numpy()
    bits = item_bitmaps(baskets, flat.dictionary)
    found = np.zeros((3, 0), np.int64)                            # basket, item, rule; each basket's items best first
    for at in range(0, len(sizes), RULES_AT_ONCE):
        rows = []
        for rule in range(at, min(at + RULES_AT_ONCE, len(sizes))):
            held = np.bitwise_and.reduce(bits[number[ends[rule] - sizes[rule]:ends[rule]]], axis=0) & ~bits[wanted[rule]]
            basket = np.flatnonzero(np.unpackbits(held, bitorder="little"))
            rows.append(np.array([basket, np.full(len(basket), wanted[rule]), np.full(len(basket), rule)]))
        found = np.concatenate([found, *rows], axis=1)
        found = found[:, np.lexsort((found[2], found[1], found[0]))]                       # one rule for each item
        found = found[:, np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0))[:found.shape[1]]]
        found = found[:, np.lexsort((found[2], found[0]))]
        first = np.searchsorted(found[0], found[0])
        found = found[:, np.arange(found.shape[1]) - first < k]
    rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) + 1
    return found[0], rank, flat.dictionary.take(pa.array(found[1])), confidence[found[2]]


def recommend_items(baskets: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """``basket_id, rank, item, confidence``: up to ``k`` items for each basket (``basket_id, items``).

    A rule (``antecedent, consequent, confidence``) applies to a basket that holds its antecedent but not its
    consequent. An item counts with its most confident rule; ties go to the item first in binary order. Baskets
    to which no rule applies have no rows.
    """
    spark = baskets.sparkSession
    rules = materialize(rules.select("antecedent", "consequent", "confidence"), "rules")
    text = rules.select(F.concat("consequent", F.array_join("antecedent", " ")).alias("text"))
    slices = max(1, math.ceil(estimated_bytes(text, ["text"], fixed_bytes_per_row=64)[1] / MAX_SLICE_BYTES))
    kind = baskets.schema["basket_id"].dataType.simpleString()

    def recommender(own: pa.Table):
        shared = spark.sparkContext.broadcast(own)

        def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                basket, rank, item, confidence = best_items(batch.column(1), shared.value, k)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(basket)), pa.array(rank.astype(np.int32)), item, pa.array(confidence)],
                                                 ["basket_id", "rank", "item", "confidence"])
        return recommend

    found = []
    for n in range(slices):
        own = rules.where(F.pmod(F.xxhash64("consequent"), F.lit(slices)) == n)          # all rules for an item together
        own = own.toArrow().sort_by([("confidence", "descending"), ("consequent", "ascending")])
        if own.num_rows:
            found.append(baskets.select("basket_id", "items").mapInArrow(recommender(own), f"basket_id {kind}, rank int, item string, confidence double"))
    if not found:
        return baskets.limit(0).select("basket_id", F.lit(1).alias("rank"), F.lit("").alias("item"), F.lit(0.0).alias("confidence"))
    if len(found) == 1:
        return found[0]
    order = F.row_number().over(Window.partitionBy("basket_id").orderBy(F.desc("confidence"), "item"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", order.cast("int")).where(F.col("rank") <= k)
