"""Importance resampling: draw the documents that read most like a target text collection.

A document's features are its runs of one to three words, dealt to buckets. A
bucket that is more frequent in the target than in the corpus gains, a rarer one
loses, and a document weighs the sum over its features. Random noise from each
id turns the highest weights into a weighted draw without replacement.

Inside a task the n-grams of a batch are interned in an open-addressed table:
each is looked up by its xxhash64, checked byte by byte, and gets a slot. Slots
keep the bucket and the count, so every different n-gram of a batch is dealt to
a bucket once, and the slot numbers of all occurrences gather counts and gains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.ranking import consecutive_index
from sparkmine.llm.words import byte_classes, chunks
from sparkmine.session import materialize

BUCKETS = 10_000
LONGEST = 3                  # words of a feature

# Words are runs of digits, letters and all that is not ASCII.
WORD_BYTE = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Grams:
    """The n-grams of some texts: each is ``length`` bytes of ``data`` from ``start``. Text k has
    the n-grams from ``bounds[k]`` on, and ``words[k]`` words."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    bounds: np.ndarray
    words: np.ndarray


def grams_of(data: np.ndarray, offsets: np.ndarray) -> Grams:
    """All runs of 1 to ``LONGEST`` words of each text, lower-cased and joined by single spaces."""
    inside = WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    word = np.cumsum(first[inside]) - 1                             # of each letter
    bounds = np.searchsorted(np.flatnonzero(first), offsets)
    joined = np.full(len(word) + bounds[-1] + 7, ord(" "), np.uint8)   # a few more, to read eight at a time
    joined[np.arange(len(word)) + word] = LOWER[data[inside]]
    at = np.flatnonzero(first[inside]) + np.arange(bounds[-1])
    end = np.append(at[1:] - 1, len(word) + bounds[-1] - 1)[:len(at)]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(at))       # words from here to the text's end
    runs = np.minimum(left, LONGEST)
    before = np.cumsum(runs) - runs
    start = np.repeat(at, runs)
    last = np.repeat(np.arange(len(at)) - before, runs) + np.arange(len(start))
    return Grams(joined, start, end[last] - start, np.append(before, len(start))[bounds], np.diff(bounds))


def eight_bytes(grams: Grams) -> np.ndarray:
    """The eight bytes from each place of the data on, as one number each."""
    return np.ndarray(len(grams.data) - 7, "<u8", grams.data, strides=(1,))


def by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each length with the places that have it."""
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        yield int(lengths[own[0]]), own


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


# The five primes of xxHash64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def gram_keys(grams: Grams) -> np.ndarray:
    """The xxhash64 of every n-gram; those of one length, if short, are hashed together."""
    eight, view = eight_bytes(grams), grams.data.data
    keys = np.zeros(len(grams.start), np.uint64)
    for length, own in by_length(grams.length):
        at = grams.start[own]
        if length >= 32:
            keys[own] = [xxhash.xxh64_intdigest(view[a:a + length]) for a in at.tolist()]
            continue
        x = np.full(len(own), P5 + np.uint64(length))
        for _ in range(length // 8):
            x = _turn(x ^ (_turn(eight[at] * P2, 31) * P1), 27) * P1 + P4
            at = at + 8
        if length % 8 >= 4:
            x = _turn(x ^ ((eight[at] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
            at = at + 4
        for k in range(length % 4):
            x = _turn(x ^ (grams.data[at + k] * P5), 11) * P1
        x = (x ^ (x >> np.uint64(33))) * P2
        x = (x ^ (x >> np.uint64(29))) * P3
        keys[own] = x ^ (x >> np.uint64(32))
    return keys


def same_bytes(grams: Grams, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the n-grams numbered ``one`` and ``other``, pairwise of equal length, are equal."""
    eight = eight_bytes(grams)
    equal = np.ones(len(one), bool)
    open_pairs = np.flatnonzero(one != other)
    done = 0
    while len(open_pairs):
        a, b = one[open_pairs], other[open_pairs]
        left = grams.length[a] - done
        spare = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        differ = (eight[grams.start[a] + done] ^ eight[grams.start[b] + done]) << spare != 0
        equal[open_pairs[differ]] = False
        done += 8
        open_pairs = open_pairs[~differ & (left > 8)]
    return equal


def intern(grams: Grams) -> tuple[np.ndarray, np.ndarray]:
    """``(slots, holders)``: the slot of every n-gram, and the n-gram that each slot holds (-1: none)."""
    keys = gram_keys(grams)
    size = 1 << max(4, (2 * len(keys)).bit_length())
    holders = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    waiting = np.arange(len(keys))
    while len(waiting):
        at = slots[waiting]
        free = holders[at] < 0
        holders[at[free]] = waiting[free]
        held = holders[at]
        same = (keys[held] == keys[waiting]) & (grams.length[held] == grams.length[waiting])
        same[same] = same_bytes(grams, held[same], waiting[same])
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return slots, holders


# How CRC-32 changes with the next byte: what the checksums of single bytes leave of the first state.
CRC_STEPS = np.array([~zlib.crc32(bytes([255 - b])) & 0xFFFFFFFF ^ 0x00FFFFFF for b in range(256)], np.uint32)


def slot_buckets(grams: Grams, holders: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each slot's n-gram: its CRC-32 modulo ``buckets``."""
    out = np.zeros(len(holders), np.int64)
    taken = np.flatnonzero(holders >= 0)
    held, view = holders[taken], grams.data.data
    for length, own in by_length(grams.length[held]):
        at = grams.start[held[own]]
        if length > 64:
            out[taken[own]] = [zlib.crc32(view[a:a + length]) % buckets for a in at.tolist()]
            continue
        crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for k in range(length):
            crc = CRC_STEPS[(crc ^ grams.data[at + k]) & np.uint32(255)] ^ (crc >> np.uint32(8))
        out[taken[own]] = ~crc % np.uint32(buckets)
    return out


def bucket_counts(texts: DataFrame, text_col: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                grams = grams_of(data, offsets)
                slots, holders = intern(grams)
                counts = np.bincount(slots, minlength=len(holders))
                np.add.at(total, slot_buckets(grams, holders, buckets), counts)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    found = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in found.collect():                 # one row a bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share of the target and of the corpus, each
    count raised by one, rounded down."""
    wide = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(wide)) / ((corpus + 1.0) * (target.sum() + float(wide)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id_col, n_words, n_features, weight`` for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            words, features, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, data, offsets in chunks(batch.column(1)):
                grams = grams_of(data, offsets)
                slots, holders = intern(grams)
                each = gain[slot_buckets(grams, holders, len(gain))][slots]
                running = np.append(0, np.cumsum(each))
                words.append(grams.words)
                features.append(np.diff(grams.bounds))
                weights.append(np.diff(running[grams.bounds]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(c)) for c in (words, features, weights))],
                                             ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred
    are drawn (rounded down), those with the highest ``score``; ``rank`` counts them from 1,
    ties to the smaller id, and is null for the others. ``score`` is the weight plus noise
    that depends only on ``seed`` and the id, so rows that repeat an id get the same noise,
    and each is drawn for itself. A null or empty text has no features and weighs 0, a row
    with a null id has the noise of an empty one and loses ties. Without any target text all
    features of the corpus lose, the frequent ones most. No other column is read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    drawn_from = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_from.cast("double") + 0.5) / 4294967296.0)))
    scored = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise)
    scored = materialize(scored.withColumn("_long", F.col("n_words") >= least_words), "weights")
    draw = scored.where("_long").count() * percent // 100
    placed = consecutive_index(scored, [F.desc("_long"), F.desc("score"), F.asc_nulls_last(id_col)], "_place", start=1)
    rank = F.when(F.col("_long") & (F.col("_place") <= draw), F.col("_place"))
    return placed.select(id_col, "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resample_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that reads most like the benchmark."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    drawn = resample(read("documents"), read("benchmark"))
    return drawn.select(F.col("doc_id").cast("long").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
