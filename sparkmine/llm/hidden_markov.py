"""A hidden Markov language model over the words of a corpus.

A document is a run of words and one end mark, emitted by a few latent states
that follow each other. Baum-Welch training starts on a small sample and then
passes over all training documents, each task returning expected counts that
are summed across tasks. The scaled forward recursion gives a text's exact
probability.

Every frequent word has an emission probability in every state, in a table that
grows with the vocabulary. The rarer ones are emitted in two steps: the state
emits a class (words with the same first letters), the class emits the word in
proportion to its count. Texts are held in blocks that list their different
words, and each block fetches the rows of its own words by a join, so no table
of all words is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmine.llm.language_id import is_held_out
from sparkmine.llm.text_chunks import result_schema
from sparkmine.llm.words import chunks, hash_words
from sparkmine.session import discard, materialize

STATES = 6
FREQUENT = 10                # words met so often have emission probabilities of their own
CLASSES = 256
CLASS_LETTERS = 3            # bytes of a word that decide its class

ADD = 0.1                    # added to every word count
PRIOR = 0.05                 # share of the overall distribution in every state's own
WARM_UP_TEXTS, WARM_UP_ROUNDS = 600, 30
PASSES = 2                   # over all training documents
WARM_UP_RUN = 512            # the first model learns from runs of so many tokens, all passes from whole texts
BLOCK_BYTES = 8 << 20        # text in a block, about; a longer text is a block of its own

BY_STATE = [f"s{k}" for k in range(STATES)]
# Blocks fetch expected counts three to a number, each as the steps of its logarithm above a least one (0: no count).
# A step is a factor of 1.00003, and 21 bits of them reach counts beyond any corpus.
PACKED = [f"p{k}" for k in range(0, STATES, 3)]
CODE_BITS, LEAST_LOG, STEPS = 21, -21.0, 1 << 15


@dataclass
class Vocabulary:
    """What all tasks know of the training words: the number of texts, the frequent words, all tokens and
    all different ones (end marks count as one), and for each class its rarer words and their tokens."""

    documents: int
    frequent: int
    tokens: int
    distinct: int
    kinds: np.ndarray
    rest: np.ndarray

    def overall(self, counts: np.ndarray) -> np.ndarray:
        """The share of all tokens that symbols with these counts have."""
        return (counts + ADD) / (self.tokens + ADD * (1 + self.frequent + CLASSES))


@dataclass
class Expected:
    """Expected counts by state that do not grow with the vocabulary: ``emits`` of the end mark
    and the classes, and ``totals`` of all symbols."""

    starts: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    totals: np.ndarray


@dataclass
class Model:
    start: np.ndarray            # by state
    move: np.ndarray             # from state, to state
    emit: np.ndarray             # by symbol, state


def words_with_class(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, word classes, and the bounds of each text's words."""
    hashes, bounds, _ = hash_words(data, offsets, prefixes=(CLASS_LETTERS,))
    head = np.where(hashes[:, 1] == 0, hashes[:, 0], hashes[:, 1])
    return hashes[:, 0], (head >> np.uint64(32)).astype(np.int64) % CLASSES, bounds


def block_of(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """From word hashes, classes and words per text: the tokens of all texts, where 0 is the end mark and
    k + 1 the block's word k, the bounds of each text's tokens, and the block's different words, frequent ones first."""
    hashes, kinds, sizes = (np.concatenate(p) for p in zip(*parts))
    keys, first, local, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    place = np.empty(len(keys), np.uint32)
    place[order] = np.arange(1, len(keys) + 1)
    columns = [keys.view(np.int64)[order], kinds[first][order].astype(np.int32), n[order].astype(np.int64)]
    return (np.insert(place[local], np.cumsum(sizes), 0), np.concatenate([[0], np.cumsum(sizes + 1)]),
            pa.StructArray.from_arrays([pa.array(c) for c in columns], ["key", "class", "n"]))


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of ``values``."""
    ends = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def from_binary(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column made by ``as_binary``, and the bounds of its runs."""
    whole = pa.concat_arrays(column.chunks)
    _, ends, data = whole.buffers()
    ends = np.frombuffer(ends, np.int32)[whole.offset:whole.offset + len(whole) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return values.view(dtype), (ends - ends[0]) // np.dtype(dtype).itemsize


def encode_texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, block, low, high, classes, words`` for every row: the lower and upper halves of its tokens (the
    upper ones are nearly all 0 and compress well), and in a block's first row the classes and all else of its words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, parts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def finish() -> pa.RecordBatch:
            tokens, bounds, words = block_of(parts)
            ends = np.full(len(bounds), len(words))
            ends[0] = 0
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.array(np.full(len(bounds) - 1, block)), as_binary(tokens.astype(np.uint16), bounds),
                 as_binary((tokens >> 16).astype(np.uint16), bounds), as_binary(words.field("class").to_numpy().astype(np.uint8), ends),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)],
                ["id", "block", "low", "high", "classes", "words"])

        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                hashes, kinds, bounds = words_with_class(data, offsets)
                ids.append(batch.column(0).slice(first, last - first))
                parts.append((hashes, kinds, np.diff(bounds)))
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield finish()
                    block, ids, parts, held = block + 1, [], [], 0
        if parts:
            yield finish()

    schema = result_schema(rows, id_col, "block long, low binary, high binary, classes binary, "
                                         "words array<struct<key: long, class: int, n: long>>")
    return materialize(rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema), "encoded-texts")


def count_words(encoded: DataFrame) -> DataFrame:
    """``key, class, n`` for every word of the texts."""
    return (encoded.select(F.inline("words")).groupBy("key")
            .agg(F.first("class").alias("class"), F.sum("n").alias("n")))


def build_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    rare = F.col("n") < FREQUENT
    by_class = counts.groupBy("class").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct"), F.count(F.when(rare, 1)).alias("kinds"),
        F.coalesce(F.sum(F.when(rare, F.col("n"))), F.lit(0)).alias("rest")).toPandas()
    kinds, rest = np.zeros(CLASSES), np.zeros(CLASSES)
    kinds[by_class["class"]], rest[by_class["class"]] = by_class["kinds"], by_class["rest"]
    distinct = int(by_class["distinct"].sum())
    return Vocabulary(documents, distinct - int(kinds.sum()), int(by_class["n"].sum()) + documents, distinct + (documents > 0), kinds, rest)


class Block:
    """Texts as symbols of their block: 0 is the end mark, then come its frequent words, then all classes."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, kinds: np.ndarray, n: np.ndarray, v: Vocabulary):
        """``kinds`` and ``n`` are the classes and training counts of the block's words."""
        self.tokens, self.bounds = tokens, bounds
        self.frequent = n >= FREQUENT
        own = int(self.frequent.sum())
        self.symbols = np.concatenate([[0], np.where(self.frequent, np.cumsum(self.frequent), 1 + own + kinds)]).astype(np.int32)[self.tokens]
        self.overall = v.overall(np.concatenate([[v.documents], n[self.frequent], v.rest]))

    def model(self, e: Expected, by_word: np.ndarray) -> Model:
        """The part of the model that concerns this block; ``by_word`` are its words' expected counts by state."""
        return model_from(e.starts, e.moves, np.concatenate([e.emits[:1], by_word[self.frequent], e.emits[1:]]), self.overall, e.totals)

    def split(self, emits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the end mark and the classes, and rows of the frequent words."""
        own = len(emits) - CLASSES
        return np.concatenate([emits[:1], emits[own:]]), emits[1:own]


def words_of_blocks(encoded: DataFrame) -> DataFrame:
    """``of, at, key``: the place of each word in the blocks that have it."""
    words = encoded.select(F.col("block").alias("of"), F.posexplode("words").alias("at", "word"))
    return words.select("of", "at", F.col("word.key").alias("key"))


def pack_counts(counts: DataFrame, by_word: DataFrame) -> DataFrame:
    """``key, n`` and the packed expected counts by state of every word of ``counts``."""
    codes = [F.when(F.log(c) > LEAST_LOG, F.round((F.log(c) - LEAST_LOG) * STEPS)).otherwise(0).cast("long") for c in BY_STATE]
    packed = [sum((F.shiftleft(code, CODE_BITS * j) for j, code in enumerate(codes[3 * k:3 * k + 3])), F.lit(0).cast("long")).alias(p)
              for k, p in enumerate(PACKED)]
    return counts.select("key", "n").join(by_word.select("key", *packed), "key", "left")


def unpack_counts(packed: list[np.ndarray]) -> np.ndarray:
    """Expected counts by word and state."""
    codes = np.column_stack([(packed[k // 3] >> CODE_BITS * (k % 3)) & ((1 << CODE_BITS) - 1) for k in range(STATES)])
    return np.where(codes > 0, np.exp(codes / STEPS + LEAST_LOG), 0.0)


def per_block(encoded: DataFrame, words: DataFrame, v: Vocabulary, e: Expected,
              work: Callable[[pa.Array, Block, Model, np.ndarray, np.ndarray], pa.Table], schema: StructType | str) -> DataFrame:
    """Give each block the rows of its ``words`` (joined with ``pack_counts``) and call ``work`` with the ids of
    its texts, the block, its model, and the hashes and training counts of its words. Other words have count 0."""

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        kinds = from_binary(texts["classes"], np.uint8)[0].astype(np.int64)
        at = found["at"].to_numpy()
        keys, n, by_word = np.zeros(len(kinds), np.int64), np.zeros(len(kinds), np.int64), np.zeros((len(kinds), STATES))
        keys[at], n[at] = found["key"].to_numpy(), found["n"].to_numpy()
        by_word[at] = unpack_counts([found[p].fill_null(0).to_numpy() for p in PACKED])
        low, bounds = from_binary(texts["low"], np.uint16)
        tokens = low + (from_binary(texts["high"], np.uint16)[0].astype(np.uint32) << 16)
        block = Block(tokens, bounds, kinds, n, v)
        return work(texts["id"], block, block.model(e, by_word), keys, n)

    return encoded.drop("words").groupBy("block").cogroup(words.groupBy("of")).applyInArrow(run, schema)


def forward(symbols: np.ndarray, bounds: np.ndarray, m: Model) -> np.ndarray:
    """Natural log-probability of each run of symbols, all runs side by side."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, active = bounds[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    total = np.zeros(len(order))
    state = np.tile(m.start, (len(order), 1))
    for t, n in enumerate(active):
        state = (state[:n] @ m.move if t else state[:n]) * m.emit[symbols[first[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty_like(total)
    out[order] = total
    return out


def expected_counts(symbols: np.ndarray, bounds: np.ndarray, m: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: how often each state is expected to start a run, to follow another, and to emit each symbol."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, active = bounds[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    states = len(m.start)
    ahead = np.empty((len(symbols), states), np.float32)          # scaled forward probabilities
    scales = np.empty(len(symbols), np.float32)
    state = np.tile(m.start, (len(order), 1))
    for t, n in enumerate(active):
        at = first[:n] + t
        state = (state[:n] @ m.move if t else state[:n]) * m.emit[symbols[at]]
        scales[at] = scale = state.sum(axis=1)
        state /= scale[:, None]
        ahead[at] = state
    moves = np.zeros((states, states))
    back = np.ones((0, states))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        here = np.ones((n, states))                                # runs that end here have nothing behind them
        if len(back):
            nxt = at[:len(back)] + 1
            weighed = back * m.emit[symbols[nxt]] / scales[nxt][:, None]
            moves += m.move * (ahead[at[:len(back)]].T @ weighed)
            here[:len(back)] = weighed @ m.move.T
        if t == 0:
            starts = (ahead[at] * here).sum(axis=0)
        ahead[at] *= here
        back = here
    emits = np.column_stack([np.bincount(symbols, weights=ahead[:, k], minlength=len(m.emit)) for k in range(states)])
    return (starts if len(active) else np.zeros(states)), moves, emits


def model_from(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, overall: np.ndarray,
               totals: np.ndarray | None = None) -> Model:
    """Probabilities from expected counts. Every state keeps a share of the overall distribution of symbols.
    ``totals`` are the counts of all symbols by state, where ``emits`` holds only some."""
    moves = moves + 0.1
    own = (emits + 1e-9 * overall[:, None]) / ((emits.sum(axis=0) if totals is None else totals) + 1e-9)
    return Model((starts + 0.1) / (starts + 0.1).sum(), moves / moves.sum(axis=1, keepdims=True),
                 (1 - PRIOR) * own + PRIOR * overall[:, None])


def warm_up(texts: DataFrame, counts: DataFrame, v: Vocabulary) -> tuple[Expected, DataFrame]:
    """First expected counts from a few different texts, picked by hash, with states that start at random."""
    spark = texts.sparkSession
    rows = texts.toDF("text").select("text", F.xxhash64("text").alias("h"))
    picked = [r.h for r in rows.select("h").distinct().orderBy("h").limit(WARM_UP_TEXTS).collect()]
    found = rows.where(F.col("h").isin(picked)).groupBy("h").agg(F.first("text").alias("text")).orderBy("h").collect()
    parts = [words_with_class(data, offsets) for _, _, data, offsets in chunks(pa.array([r.text for r in found], pa.string()))]
    nothing = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    tokens, bounds, words = block_of([(hashes, kinds, np.diff(bounds)) for hashes, kinds, bounds in parts] or [nothing])
    keys = words.field("key").to_numpy()
    met = spark.createDataFrame(pa.table({"key": keys})).join(counts, "key").select("key", "n").toPandas().sort_values("key")
    n = np.zeros(len(keys), np.int64)
    by_key = np.argsort(keys)
    n[by_key[np.searchsorted(keys, met["key"], sorter=by_key)]] = met["n"]
    block = Block(tokens, bounds, words.field("class").to_numpy(), n, v)
    rng = np.random.default_rng(0)
    share = np.repeat(rng.dirichlet(np.full(STATES, 0.3), len(found)), np.diff(block.bounds), axis=0) if found else np.ones((0, STATES))
    emits = np.column_stack([np.bincount(block.symbols, weights=share[:, k], minlength=len(block.overall)) for k in range(STATES)])
    starts, moves = np.ones(STATES), np.eye(STATES) * 50 + 1
    runs = np.unique(np.concatenate([block.bounds, *[np.arange(a, b, WARM_UP_RUN) for a, b in zip(block.bounds[:-1], block.bounds[1:])]]))
    for _ in range(WARM_UP_ROUNDS if found else 0):
        starts, moves, emits = expected_counts(block.symbols, runs, model_from(starts, moves, emits, block.overall))
    shared, own = block.split(emits)
    by_word = spark.createDataFrame(pa.table({"key": keys[block.frequent], **dict(zip(BY_STATE, own.T.copy()))}))
    return Expected(starts, moves, shared, emits.sum(axis=0)), by_word


def train_pass(encoded: DataFrame, words: DataFrame, known: DataFrame, v: Vocabulary, e: Expected) -> tuple[Expected, DataFrame]:
    """One Baum-Welch round over all texts: expected counts of every block, summed by Spark."""

    def expect(_: pa.Array, block: Block, model: Model, keys: np.ndarray, n: np.ndarray) -> pa.Table:
        starts, moves, emits = expected_counts(block.symbols, block.bounds, model)
        shared, own = block.split(emits)
        fixed = np.vstack([shared, moves, starts, emits.sum(axis=0)])
        rows = np.concatenate([np.arange(len(fixed)), np.full(len(own), -1)]).astype(np.int32)
        return pa.table({"row": rows, "key": np.concatenate([np.zeros(len(fixed), np.int64), keys[block.frequent]]),
                         **dict(zip(BY_STATE, np.vstack([fixed, own]).T.copy()))})

    found = per_block(encoded, words.join(known, "key"), v, e, expect, "row int, key long, " + ", ".join(f"{c} double" for c in BY_STATE))
    summed = materialize(found.groupBy("row", "key").agg(*[F.sum(c).alias(c) for c in BY_STATE]), "expected-counts")
    total = np.zeros((1 + CLASSES + STATES + 2, STATES))
    fixed = summed.where("row >= 0").toPandas()
    total[fixed["row"]] = fixed[BY_STATE]
    return Expected(total[-2], total[1 + CLASSES:-2], total[:1 + CLASSES], total[-1]), summed.where("row < 0").drop("row")


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model of the ``training`` rows.

    Returns ``id_col, n_tokens, n_known, train_tokens, base_score, score``: tokens
    (words and the end mark), those among the training tokens, the number of
    training tokens, and the log10 probability of the text by word frequencies
    alone and by the hidden Markov model. A null text is empty: its one token is
    the end mark. Repeated rows and null ids are scored like any other. Without
    training rows every text is as good as unknown words can make it.
    """
    texts = training.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = encode_texts(texts.withColumn("id", F.lit(0)), "id", "text")
    counts = materialize(count_words(encoded), "word-counts")
    v = build_vocabulary(counts, encoded.count())
    expected, by_word = warm_up(texts, counts, v)
    frequent = counts.where(F.col("n") >= FREQUENT)
    places = materialize(words_of_blocks(encoded).join(frequent, "key", "left_semi"), "frequent-words")
    for _ in range(PASSES):
        last = by_word
        expected, by_word = train_pass(encoded, places, pack_counts(frequent, last), v, expected)
        discard(last)
    discard(encoded, places)

    def score(ids: pa.Array, block: Block, model: Model, keys: np.ndarray, n: np.ndarray) -> pa.Table:
        counts = np.concatenate([[v.documents], n])
        logs = np.log10(counts + ADD)
        total = lambda x: np.add.reduceat(x, block.bounds[:-1])
        own = len(block.overall) - CLASSES
        # A class emits each of its words by the word's count over that of the class.
        within = np.concatenate([np.zeros(own), np.log10(v.rest + ADD * (v.kinds + 1))])
        by_class = np.where(block.symbols >= own, logs[block.tokens] - within[block.symbols], 0)
        sizes = np.diff(block.bounds)
        return pa.table({"id": ids, "n_tokens": sizes, "n_known": total((counts > 0)[block.tokens].astype(np.int64)),
                         "base_score": total(logs[block.tokens]) - sizes * np.log10(v.tokens + ADD * (v.distinct + 1)),
                         "score": forward(block.symbols, block.bounds, model) / np.log(10) + total(by_class)})

    asked = encode_texts(docs, id_col, text_col)
    words = words_of_blocks(asked).join(pack_counts(counts, by_word), "key")
    scored = per_block(asked, words, v, expected, score,
                       result_schema(docs, id_col, "n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(v.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of nine in ten."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"), 10)
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
