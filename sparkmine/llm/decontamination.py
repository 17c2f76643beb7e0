"""Benchmark decontamination: find every passage that documents share with benchmark items.

Texts are winnowed: of the hashes of all runs of a few words, only the least of
each sliding window is kept as a fingerprint. Two texts that share a passage as
long as such a window share its least hash too, so no passage is missed though
most hashes are dropped. Documents and items are joined by their fingerprints,
and each hit is extended to the whole passages around it.

The fingerprints of the benchmark also fill a bitmap of fixed size. Tasks look
fingerprints up there first, so only documents that may share something leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.words import byte_classes, chunks, hash_words, mix
from sparkmine.session import materialize

FILTER_BITS = 1 << 26        # 8 MB, whatever the benchmark's size
_PER_ROW = 1 << 15           # bits in one row of a bitmap aggregate

# Words are runs of digits, letters and all that is not ASCII; A-Z count as a-z.
WORD_BYTE = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))

PASSAGE = "fingerprint long, start int, words int, passage long"


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    runs = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(runs)])
    return runs


def winnow(runs: np.ndarray, window: int) -> np.ndarray:
    """Places of the hashes that are the least of some ``window`` neighbours (all of them, if equal)."""
    if len(runs) < window:
        return np.zeros(0, np.int64)
    n = len(runs) - window + 1
    least = reduce(np.minimum, (runs[k:k + n] for k in range(window)))
    kept = np.zeros(len(runs), bool)
    for k in range(window):
        kept[k:k + n] |= runs[k:k + n] == least
    return np.flatnonzero(kept)


def passages(words: np.ndarray, bounds: np.ndarray, size: int, known: np.ndarray | None, short: tuple[int, ...] = (),
             whole: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
    """Fingerprints, each with every run of ``size`` words around it: ``(text, columns of PASSAGE)``, sorted by text.

    With ``known``, a bitmap, only fingerprints that it may hold. A text's runs of ``short``
    numbers of words are their own fingerprints; with ``whole``, only those that are the whole text.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    maybe = lambda h: np.ones(len(h), bool) if known is None else (
        known[(h % np.uint64(FILTER_BITS)) >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8) & 1 == 1)
    piece = (size + 1) // 2                                   # two pieces cover a run
    found = []
    pieces = run_hashes(words, piece)
    if len(pieces):
        inside = text[:len(pieces)] == text[piece - 1:]
        at = winnow(np.where(inside, pieces, np.uint64(2**64 - 1)), size - piece + 1)
        at = at[inside[at]]
        at = at[maybe(pieces[at])]
        for back in range(size - piece + 1):
            start = at - back
            fits = (start >= 0) & (start + size <= len(text))
            start, hit = start[fits], at[fits]
            fits = (text[start] == text[hit]) & (text[start + size - 1] == text[hit])
            start, hit = start[fits], hit[fits]
            found.append((start, pieces[hit], size, mix(pieces[start] * np.uint64(3) + pieces[start + size - piece])))
    for few in short:
        runs = run_hashes(words, few)
        start = np.flatnonzero(maybe(runs))
        start = start[text[start] == text[start + few - 1]]
        if whole:
            start = start[np.diff(bounds)[text[start]] == few]
        found.append((start, runs[start], few, runs[start]))
    if not found:
        return np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 4
    start = np.concatenate([f[0] for f in found])
    order = np.argsort(text[start], kind="stable")
    owner = text[start][order]
    columns = [np.concatenate([f[1] for f in found]).view(np.int64), start - bounds[:-1][text[start]],
               np.concatenate([np.full(len(f[0]), f[2]) for f in found]), np.concatenate([f[3] for f in found]).view(np.int64)]
    return owner, [c[order] for c in columns]


def scan(texts: DataFrame, size: int, known: bytes | None, short: tuple[int, ...], whole: bool) -> DataFrame:
    """``id, copy, n_words, found`` of ``texts`` (``id, copy, text``); ``found`` is an array of :data:`PASSAGE`."""
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared is None else np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(2)):
                words, bounds, _ = hash_words(data, offsets, WORD_BYTE)
                owner, columns = passages(words, bounds, size, bits, short, whole)
                kinds = [f.type for f in inner]
                flat = pa.StructArray.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, kinds)], fields=inner)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(last - first + 1)), pa.int32()), flat)
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(np.diff(bounds).astype(np.int64)), lists],
                                                 ["id", "copy", "n_words", "found"])

    inner = [pa.field("fingerprint", pa.int64()), pa.field("start", pa.int32()), pa.field("words", pa.int32()), pa.field("passage", pa.int64())]
    kind = texts.schema["id"].dataType.simpleString()
    fields = PASSAGE.replace(" ", ":").replace(",:", ",")
    return texts.mapInArrow(find, f"id {kind}, copy long, n_words long, found array<struct<{fields}>>")


def bitmap_of(hashes: DataFrame, name: str) -> bytes:
    """A bitmap of ``FILTER_BITS`` bits, those of the hashes' last bits set."""
    place = F.col(name).bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = hashes.groupBy(F.shiftright(place, 15).alias("row")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(_PER_ROW - 1))).alias("bits"))
    out = np.zeros((FILTER_BITS // _PER_ROW, _PER_ROW // 8), np.uint8)
    for row in rows.collect():                       # at most FILTER_BITS in all
        out[row.row] = np.frombuffer(row.bits, np.uint8)
    return out.tobytes()


def merged_spans(hits: DataFrame) -> DataFrame:
    """``copy, spans``: the stretches of words that the hits (``copy, start, words``) cover."""
    stop = F.col("start") + F.col("words")
    before = Window.partitionBy("copy").orderBy("start", "words").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("copy").orderBy("start", "words").rowsBetween(Window.unboundedPreceding, 0)
    marked = hits.withColumn("_new", (F.col("start") > F.coalesce(F.max(stop).over(before), F.lit(-1))).cast("int"))
    spans = marked.withColumn("_span", F.sum("_new").over(upto)).groupBy("copy", "_span").agg(
        F.min("start").alias("start"), F.max(stop).alias("stop"))
    return spans.groupBy("copy").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id_col, n_words, spans, items`` for every row of ``docs``.

    ``spans`` are the stretches of words, from ``start`` to before ``stop``, that lie in
    runs of ``size`` words of a benchmark item; an item of fewer words counts as a whole.
    ``items`` are the ids, as text in ascending order, of the items with such runs. Both are empty,
    not null, where nothing is shared. A text that is null or has no word shares nothing.
    Repeated rows and ids are judged one by one; an item without an id marks words but is not
    named. Only the id and text columns are read. Words and runs are told apart by 64-bit hashes.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.lit(0).cast("long").alias("copy"),
                             F.col(item_text_col).cast("string").alias("text"))
    marks = materialize(scan(items, size, None, tuple(range(1, size)), True).select("id", F.inline("found")), "benchmark-passages")
    short = tuple(sorted(r.words for r in marks.where(F.col("words") < size).select("words").distinct().collect()))

    # Passages that the same items hold form a class, so that a document is joined with few classes, not with many items.
    holders = marks.groupBy("passage").agg(F.array_sort(F.collect_set("id")).alias("items")).withColumn("class", F.xxhash64("items"))
    holders = materialize(holders, "passage-holders")
    classes = holders.groupBy("class").agg(F.any_value("items").alias("items"))
    known = marks.select("fingerprint", "passage").distinct().join(holders.select("passage", "class"), "passage")

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("copy"),
                        F.col(text_col).cast("string").alias("text"))
    scanned = materialize(scan(texts, size, bitmap_of(marks, "fingerprint"), short, False), "scanned-documents")
    suspects = scanned.where(F.size("found") > 0)
    once = suspects.groupBy("copy").agg(F.any_value("found").alias("found"))           # exact copies are judged once
    hits = once.select("copy", F.inline("found")).join(known, ["fingerprint", "passage"])
    hits = materialize(hits.select("copy", "start", "words", "class").distinct(), "shared-passages")

    held = materialize(hits.groupBy("copy").agg(F.array_sort(F.collect_set("class")).alias("held")).withColumn("mix", F.xxhash64("held")), "held-classes")
    named = (held.groupBy("mix").agg(F.any_value("held").alias("held")).select("mix", F.explode("held").alias("class"))
             .join(classes, "class").select("mix", F.explode_outer("items").alias("item"))
             .groupBy("mix").agg(F.array_sort(F.collect_set("item")).alias("items")))
    judged = merged_spans(hits.select("copy", "start", "words").distinct()).join(held.select("copy", "mix"), "copy").join(named, "mix")
    no_spans, no_items = F.array().cast("array<struct<start:int,stop:int>>"), F.array().cast("array<string>")
    dirty = suspects.select("id", "copy", "n_words").join(judged, "copy", "left").select(
        "id", "n_words", F.coalesce("spans", no_spans).alias("spans"), F.coalesce("items", no_items).alias("items"))
    clean = scanned.where(F.size("found") == 0).select("id", "n_words", no_spans.alias("spans"), no_items.alias("items"))
    return clean.unionByName(dirty).withColumnRenamed("id", id_col)


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    found = contaminated_spans(read("documents"), read("benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")
