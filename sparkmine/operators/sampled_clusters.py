"""Clustering of series sets too large to compare every pair.

Exemplars are chosen from a sample: candidates are added while they save the
sampled series, taken for all, more distance than an exemplar costs. Every
series then goes to its nearest exemplar; bounds on the distance rule most
exemplars out without a full comparison. Series that still lie farther from
all exemplars than a new one costs belong to shapes the sample missed; they
are dealt to blocks, and each block chooses further exemplars for itself.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions import kernels
from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.operators.series import nearest_exemplar
from sparkmine.session import materialize

SAMPLE_ROWS = 4096           # series that reach Spark's driver at most
CLIENTS, CANDIDATES = 512, 128
LEAST_CANDIDATES = 32
PREFERENCE_PAIRS = 4096
BLOCK_ROWS = 256


def sampled_preference(sample: np.ndarray) -> float:
    """The median similarity of about ``PREFERENCE_PAIRS`` pairs in which every series occurs equally often."""
    n = len(sample)
    shifts = range(1, min(n // 2, max(1, PREFERENCE_PAIRS // n)) + 1)
    return -float(np.median(np.concatenate([kernels.dtw_many(sample, np.roll(sample, -s, axis=0)) for s in shifts])))


def cluster_by_sample(series: DataFrame, preference: float | None = None) -> DataFrame:
    """``series_id, exemplar_id, distance, preference, n_compared`` for every row of ``series`` (``series_id, values``).

    ``preference``, a negative number, is what an exemplar costs; by default the median similarity,
    estimated from sampled pairs. Every exemplar names itself and every other series its nearest exemplar (the lowest id on a
    tie), by exact DTW distance. ``n_compared`` counts the exemplars it was compared with, not those ruled out by bounds.
    A single series is its own exemplar and has no default preference.
    """
    if preference is not None and not preference < 0:
        raise ValueError(f"the preference must be negative, not {preference}")
    spark = series.sparkSession
    series = materialize(series.select("series_id", "values"), "series")
    n = series.count()
    picked = series.orderBy(F.xxhash64("series_id"), "series_id").limit(SAMPLE_ROWS).collect()
    sample = np.array([r["values"] for r in picked], float)
    if preference is None and n > 1:
        preference = sampled_preference(sample)
    opening = -(preference or 0.0)
    if n > CLIENTS + CANDIDATES:
        clients, candidates = np.arange(CLIENTS), np.arange(CLIENTS, CLIENTS + CANDIDATES)
    else:
        clients, candidates = np.arange(n), np.arange(min(n, max(LEAST_CANDIDATES, n // 8)))
    exemplars = []
    if n:
        away = kernels.dtw_many(np.repeat(sample[clients], len(candidates), axis=0), np.tile(sample[candidates], (len(clients), 1)))
        chosen = kernels.choose_exemplars(away.reshape(len(clients), -1), n / len(clients), opening)
        exemplars = [(picked[k]["series_id"], picked[k]["values"]) for k in candidates[chosen]]
    known = spark.createDataFrame(exemplars, series.schema)
    near = materialize(nearest_exemplar(series, known, with_counts=True), "nearest-exemplars")

    far = near.where(F.col("distance") > opening).select("series_id")
    n_far = far.count()
    if n_far:
        blocks = math.ceil(n_far / BLOCK_ROWS)
        missed = series.join(broadcast_if_few(far, n_far, 8), "series_id")
        more = (missed.withColumn("_block", F.pmod(F.xxhash64("series_id"), F.lit(blocks))).repartition(blocks, "_block").groupBy("_block")
                .applyInPandas(kernels.exemplars_in_block(opening), series.schema))
        more = materialize(more, "further-exemplars")
        both = near.unionByName(nearest_exemplar(series, more, with_counts=True))
        near = both.groupBy("series_id").agg(F.min(F.struct("distance", "nearest_id")).alias("_b"), F.sum("n_compared").alias("n_compared")).select(
            "series_id", "_b.*", "n_compared")
        known = known.unionByName(more)
    own = known.select("series_id", F.lit(True).alias("_own"))
    own = broadcast_if_few(own, own.count(), 16)
    return near.join(own, "series_id", "left").select(
        "series_id", F.when(F.col("_own"), F.col("series_id")).otherwise(F.col("nearest_id")).alias("exemplar_id"),
        F.when(F.col("_own"), F.lit(0.0)).otherwise(F.col("distance")).alias("distance"),
        F.lit(preference).cast("double").alias("preference"), "n_compared")
