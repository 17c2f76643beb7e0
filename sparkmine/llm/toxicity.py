"""Toxicity scores learned from document labels by multiple-instance learning.

Labels say that a document is toxic, not where. Each sentence gets a logistic
score from the words in it, and a document is toxic unless every sentence is
clean (noisy-or): ``1 - prod(1 - p)`` over its sentences. Fitting the weights
through that product lets document labels teach sentence scores, which then
also show the sentences that gave a document away.

Evidence is words and the first few letters of words, so that other endings of
a known word count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.language_id import is_held_out
from sparkmine.llm.text_chunks import result_schema
from sparkmine.llm.words import byte_classes, chunks, hash_words

# Labelled documents to learn from, picked by a hash of their id.
TRAINING_ROWS = 20_000
# Of the documents with a telling feature, at least this share is toxic.
PURITY = 0.5

PREFIXES = (4, 5, 6)
_LETTERS = byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
_ENDS = ~byte_classes(b".!?\n")


@dataclass
class Model:
    """Weights of the features with the sorted hashes ``keys``, and a clean sentence's logit."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass
class Evidence:
    """Known features by sentence: ``feature[k]`` stands in sentence ``sentence[k]`` (numbered over all
    texts), which belongs to text ``owner`` and starts at byte ``start`` of it; ``sentences`` counts each text's."""

    feature: np.ndarray
    sentence: np.ndarray
    owner: np.ndarray
    sentences: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def find_evidence(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> Evidence:
    """Where the features ``keys`` stand in some texts. Sentences end at ``.``, ``!``, ``?`` or a line's end."""
    hashes, bounds, starts = hash_words(data, offsets, _LETTERS, PREFIXES)
    texts = len(offsets) - 1
    owner_of_word = np.repeat(np.arange(texts), np.diff(bounds))
    part = np.cumsum(_ENDS[data], dtype=np.int64)[starts] if len(starts) else np.zeros(0, np.int64)
    opens = np.ones(len(starts), bool)
    opens[1:] = (part[1:] != part[:-1]) | (owner_of_word[1:] != owner_of_word[:-1])
    number = np.cumsum(opens) - 1
    first = starts[opens]
    owner = owner_of_word[opens]
    maybe = np.zeros(1 << 16, bool)
    maybe[keys & np.uint64(0xFFFF)] = True
    word, column = np.nonzero(maybe[hashes & np.uint64(0xFFFF)]) if len(keys) else (np.zeros(0, int),) * 2
    wanted = hashes[word, column] if len(word) else np.zeros(0, np.uint64)
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    real = keys[at] == wanted if len(wanted) else np.zeros(0, bool)
    found = np.unique(np.column_stack([number[word[real]], at[real]]), axis=0)
    begin = first - offsets[owner]
    last = np.append(first[1:], offsets[-1])
    return Evidence(found[:, 1], found[:, 0], owner, np.bincount(owner, minlength=texts), begin,
                    np.minimum(last, offsets[owner + 1]) - offsets[owner])


def clean_log_odds(model: Model, e: Evidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the log-probability that all sentences are clean; the sentences with evidence and their logits."""
    told, at = np.unique(e.sentence, return_inverse=True)
    logits = model.bias + np.bincount(at, weights=model.weights[e.feature], minlength=len(told))
    plain = e.sentences - np.bincount(e.owner[told], minlength=len(e.sentences))
    clean = -np.bincount(e.owner[told], weights=np.logaddexp(0, logits), minlength=len(e.sentences))
    return clean - plain * np.logaddexp(0, model.bias), told, logits


def fit(keys: np.ndarray, e: Evidence, toxic: np.ndarray, rounds: int = 300, decay: float = 1e-3) -> Model:
    """Weights that make the document labels likeliest, by gradient steps (Adam) on the noisy-or."""
    model = Model(keys, np.full(len(keys), 6.0), -9.0)
    told, at = np.unique(e.sentence, return_inverse=True)
    owner = e.owner[told]
    plain = e.sentences - np.bincount(owner, minlength=len(toxic))
    slope, size = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    for k in range(1, rounds + 1):
        clean, _, logits = clean_log_odds(model, e)
        clean = np.minimum(clean, -1e-12)
        # The likelihood's slope by the log-probability of "all clean": 1 for clean labels.
        pull = np.where(toxic, -np.exp(clean) / -np.expm1(clean), 1.0)
        p = 1 / (1 + np.exp(-logits))
        by_sentence = pull[owner] * p
        gradient = np.bincount(e.feature, weights=by_sentence[at], minlength=len(keys)) / len(toxic) + decay * model.weights / len(toxic)
        leak = (by_sentence.sum() + (pull * plain).sum() / (1 + np.exp(-model.bias))) / len(toxic)
        step = np.append(gradient, leak)
        slope, size = 0.9 * slope + 0.1 * step, 0.99 * size + 0.01 * step**2
        move = 0.05 * (slope / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-9)
        model.weights = np.maximum(model.weights - move[:-1], 0.0)
        model.bias = min(model.bias - move[-1], -4.0)
    return model


def learn(labelled: DataFrame) -> Model:
    """Learn from ``text, toxic`` rows (bounded by the caller). Without toxic rows every text scores near 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, last, data, offsets in chunks(batch.column(0)):
                hashes, bounds, _ = hash_words(data, offsets, _LETTERS, PREFIXES)
                held = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                for label in (True, False):
                    own = [h for h, t in zip(held, toxic[first:last]) if t == label]
                    keys, n = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n * label), pa.array(n * (not label))],
                                                     ["key", "toxic", "clean"])

    total = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not total.toxic:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -20.0)
    share = total.toxic / total.all
    counts = (labelled.select("text", "toxic").mapInArrow(count, "key long, toxic long, clean long")
              .groupBy("key").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("key != 0"))
    # The log-likelihood gained by giving a feature a toxic share of its own. Among the features met
    # several times, chance alone hardly reaches the logarithm of their number.
    n = F.col("t") + F.col("c")
    gain = (F.col("t") * F.log(F.col("t") / n / share)
            + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / n / (1 - share))).otherwise(0.0))
    frequent = counts.where(n >= 3).select("key", F.when(F.col("t") / n >= PURITY, gain).otherwise(0.0).alias("gain")).cache()
    chance = np.log(max(2, frequent.count()))
    best = frequent.where(F.col("gain") > chance).collect()
    frequent.unpersist()
    keys = np.sort(np.array([r.key for r in best], np.int64).view(np.uint64))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(0)):
                e = find_evidence(data, offsets, keys)
                rows = [[] for _ in range(last - first)]
                for s, f in zip(e.sentence.tolist(), e.feature.tolist()):
                    rows[e.owner[s]].append([s, f])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, last - first).cast(pa.int32()), pa.array(e.sentences, pa.int64()),
                     pa.array(rows, pa.list_(pa.list_(pa.int64())))], ["toxic", "sentences", "found"])

    rows = labelled.select("text", "toxic").mapInArrow(gather, "toxic int, sentences long, found array<array<long>>").collect()
    feature, sentence, owner = [], [], []
    for d, row in enumerate(rows):
        last = None
        for s, f in row.found:
            if s != last:
                owner.append(d)
                last = s
            sentence.append(len(owner) - 1)
            feature.append(f)
    none = np.zeros(0, int)
    e = Evidence(np.array(feature, int), np.array(sentence, int), np.array(owner, int),
                 np.array([r.sentences for r in rows]), none, none)
    return fit(keys, e, np.array([r.toxic == 1 for r in rows]))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted, offending`` for every row of ``docs``.

    ``offending`` holds the sentences that are toxic by themselves (a score of
    0.5 or more). A text that is null or has no words has no toxic sentence and
    scores 0. Repeated rows and null ids are scored like any other; other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                e = find_evidence(data, offsets, m.keys)
                clean, told, logits = clean_log_odds(m, e)
                scores = np.clip(-np.expm1(clean), 0.0, 1.0)
                offending = [[] for _ in scores]
                for s in told[logits >= 0]:
                    d = e.owner[s]
                    text = data[offsets[d] + e.start[s]:offsets[d] + e.stop[s]].tobytes()
                    offending[d].append(text.decode("utf-8", "replace").strip())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                     pa.array(offending, pa.list_(pa.string()))], ["id", "score", "predicted", "offending"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(score, result_schema(docs, id_col, "score double, predicted int, offending array<string>"))
    return found.withColumnRenamed("id", id_col)


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from at most ``rows`` of the labelled documents that are not held out. Where a document has
    several labels, one toxic label makes it toxic; null labels teach nothing."""
    usable = labels.where(~is_held_out(F.col("doc_id"), 5) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    picked = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(rows)
    return learn(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from the labels of four in five."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_from_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (score_toxicity(docs, model)
            .select("doc_id", is_held_out(F.col("doc_id"), 5).alias("held_out"), "score", "predicted"))
