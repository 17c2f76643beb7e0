"""Near-duplicate documents: those whose sets of word shingles are nearly equal.

Documents with equal sets are merged first. The others get MinHash samples; two
documents that agree on all samples of some band are candidates. Samples are
also folded into an odd sketch, a bitmap that keeps the parity of the samples
at each bit: the bits in which two sketches differ estimate high similarities
closely, so most false candidates go without another look at their text. What
remains is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.llm.groups import connected_components, deal_groups, read_groups, spanning_links
from sparkmine.llm.words import mix, shingle_sets
from sparkmine.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 25, 4        # misses a pair of similarity 0.8 twice in a million, of 0.85 once in 100 million
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 256

BUCKET_ROWS = 4096                 # sketches compared in one task's group
GROUP_SHINGLES = 1 << 20           # of the full sets compared in one task's group

_SEEDS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:SAMPLES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (_SEEDS[SAMPLES:] >> np.uint64(32)).astype(np.uint32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One sample of the set by each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        hashed = _FACTORS[:, None] * short[at:at + 4096] + _TERMS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each band of each row of ``samples``."""
    keys = np.zeros((len(samples), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for column in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + samples[:, column::BAND_SAMPLES])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps (as bytes) that hold, for each bit, whether an odd number of samples fell on it."""
    bits = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    at = bits.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def most_differing_bits(similarity: float, deviations: float = 4.5) -> int:
    """How many bits the sketches of a pair with this similarity differ in, at most but for a few in a million.

    ``d`` samples that differ leave ``n/2 (1 - (1 - 2/n)^2d)`` bits different in the mean.
    """
    differing = 2 * SAMPLES * (1 - similarity)
    spread = 2 * math.sqrt(SAMPLES * similarity * (1 - similarity))
    bits = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)
    slope = (1 - 2 / SKETCH_BITS) ** differing
    noise = math.sqrt(SKETCH_BITS / 4 * (1 - (1 - 4 / SKETCH_BITS) ** differing))
    return math.ceil(bits + deviations * math.hypot(spread * slope, noise))


def sign(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, n_shingles, set_key, bands, sketch`` for every row; the last three null for an empty set."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, samples = [], [], []
            for s in shingle_sets(batch.column(1), SHINGLE_WORDS):
                sizes.append(len(s))
                keys.append(np.array([s.sum(), np.bitwise_xor.reduce(mix(s), initial=0)], np.uint64).tobytes() if len(s) else None)
                samples.append(min_hashes(s))
            empty = np.array(sizes, int) == 0
            table = np.array(samples, np.uint32).reshape(-1, SAMPLES)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(table).ravel().view(np.int64)), BANDS)
            sketches = [None if e else s.tobytes() for e, s in zip(empty, odd_sketches(table))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), bands.cast(pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())], ["id", "n_shingles", "set_key", "bands", "sketch"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(signatures, "id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def likely_links(most_bits: int):
    """Task code: links between rows of a group whose sketches differ in at most ``most_bits`` bits."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in read_groups(batches):
            ids = table.column("id").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<u8").reshape(len(ids), -1)
            begin = np.array(starts)
            size = np.diff(begin)
            pairs = begin[:-1][size == 2]
            bits = np.bitwise_count(sketches[pairs] ^ sketches[pairs + 1]).sum(axis=1)
            links = [np.column_stack([pairs, pairs + 1])[bits <= most_bits]]
            for at, n in zip(begin[:-1][size > 2].tolist(), size[size > 2].tolist()):
                own = sketches[at:at + n]
                near = lambda u, rest: np.bitwise_count(own[rest] ^ own[u]).sum(axis=1) <= most_bits
                links.append(np.array(spanning_links(n, near), int).reshape(-1, 2) + at)
            found = ids[np.concatenate(links)]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return link


def confirmed_links(percent: int):
    """Task code: links between texts of a group whose shingle sets have at least ``percent`` of their union in common."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in read_groups(batches):
            ids, texts = table.column("id").to_numpy(), table.column("text").combine_chunks()
            if isinstance(texts, pa.ChunkedArray):
                texts = pa.concat_arrays(texts.chunks)
            links = []
            for at, end in zip(starts[:-1], starts[1:]):
                if end - at < 2:
                    continue
                sets = list(shingle_sets(texts.slice(at, end - at), SHINGLE_WORDS))
                sizes = np.array([len(s) for s in sets])
                kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)
                begin = np.cumsum(sizes) - sizes
                mark = np.zeros(len(kinds), np.int32)

                def near(u: int, rest: np.ndarray) -> np.ndarray:
                    own = flat[begin[u]:begin[u] + sizes[u]]
                    mark[own] = 1
                    shared = np.add.reduceat(mark[flat], begin)[rest]
                    mark[own] = 0
                    return 100 * shared >= percent * (sizes[u] + sizes[rest] - shared)

                links += [(ids[at + u], ids[at + v]) for u, v in spanning_links(end - at, near)]
            found = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return link


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of five-word shingles have at least
    ``percent`` of their union in common. ``component_id`` is the smallest id
    reachable by links and ``kept`` marks the row that bears it. A text with fewer
    than five words has one shingle, its whole sequence; one that is null or has no
    words is linked with nothing. A row with a null id is linked with nothing and
    kept; rows that repeat an id share its component. Ids are integers.
    """
    signed = materialize(sign(docs, id_col, text_col), "signatures")
    sets = signed.where("id IS NOT NULL AND set_key IS NOT NULL")
    merged = materialize(sets.groupBy("set_key").agg(
        F.min(F.struct("id", "n_shingles", "bands", "sketch")).alias("one"), F.count(F.lit(1)).alias("rows")), "merged-sets")
    ones = merged.select("one.*")
    buckets = ones.select(F.explode("bands").alias("grp"), "id", "sketch")
    candidates = deal_groups(buckets, BUCKET_ROWS).mapInArrow(likely_links(most_differing_bits(percent / 100)), "a long, b long")
    clusters = materialize(connected_components(candidates).withColumnRenamed("component_id", "grp"), "clusters")
    members = clusters.join(ones.select("id", "n_shingles"), "id")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    full = texts.join(broadcast_if_few(members, clusters.count(), 24), "id").select("grp", "id", "text", "n_shingles")
    links = deal_groups(full, GROUP_SHINGLES, "n_shingles").select("grp", "id", "text").mapInArrow(confirmed_links(percent), "a long, b long")
    joined = connected_components(links)
    # Each set's component, for the sets that stand for several documents or are linked with others.
    found = materialize(merged.select("set_key", "rows", F.col("one.id").alias("id")).join(joined, "id", "left")
                        .where("rows > 1 OR component_id IS NOT NULL")
                        .select("set_key", F.coalesce("component_id", "id").alias("component_id")), "components")
    placed = signed.join(broadcast_if_few(found, found.count(), 40), "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    kind = docs.schema[id_col].dataType
    return placed.select(F.col("id").cast(kind).alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that have at least 85 percent of their shingles in common."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85)
