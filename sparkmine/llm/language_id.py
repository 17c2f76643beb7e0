"""Language identification by cross-parsing.

A text is parsed, from left to right, into the longest phrases that occur in a
reference text of some language. Text of that language needs few, long phrases;
any other needs many short ones. Suffix automata of the reference texts yield
the phrases in one step per character. A phrase costs the logarithm of the
reference length in bits, to point at its place there; the language whose
phrases cost the fewest bits wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.text_chunks import in_runs, result_schema

UNDETERMINED = "und"

# Letters with a code of their own; all others share one. Everything else is a space.
ALPHABET_LETTERS = 60
SPACE, OTHER_LETTER = 0, 1

# Texts are parsed in lanes of this many characters, side by side. A phrase that
# crosses the end of a lane counts as two.
LANE = 2048


@dataclass
class Model:
    """``codes``: the code of each Unicode character. ``steps[start[k] + code]``: where language k's
    automaton goes from its root, as twice the offset of the next state's row, odd when a phrase ends."""

    languages: list[str]
    codes: np.ndarray
    steps: np.ndarray
    start: np.ndarray
    phrase_bits: np.ndarray


def letter_codes(texts: list[str]) -> np.ndarray:
    """Codes for all Unicode characters, with letter case ignored."""
    common = [c for c, _ in Counter(c for t in texts for c in t.lower() if c.isalpha()).most_common(ALPHABET_LETTERS)]
    code = {c: k + 2 for k, c in enumerate(common)}
    return np.array([code.get(c.lower(), OTHER_LETTER) if c.isalpha() else SPACE
                     for c in map(chr, range(0x110000))], np.uint8)


def encode(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts end to end, runs of spaces as one, and the offsets of each text."""
    raw = codes[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")]
    offsets = np.cumsum([0, *map(len, texts)])
    keep = raw != SPACE
    keep[1:] |= raw[:-1] != SPACE
    kept = np.concatenate([[0], np.cumsum(keep)])
    return raw[keep], kept[offsets]


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text`` from state 0."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in text.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = state
    return moves


def build_model(references: dict[str, list[str]]) -> Model:
    """A model from reference texts per language."""
    languages = sorted(references)
    codes = letter_codes([t for lang in languages for t in references[lang]])
    width = int(codes.max()) + 1
    tables, start, bits, base = [], [], [], 0
    for lang in languages:
        text, _ = encode([" ".join(references[lang])], codes)
        moves = suffix_automaton(text)
        root = np.array([moves[0].get(c, 0) for c in range(width)])
        table = np.tile(root * 2 * width + 1, (len(moves), 1))     # no longer match: a new phrase starts here
        for state, found in enumerate(moves):
            for c, to in found.items():
                table[state, c] = to * 2 * width
        tables.append((table + 2 * base).ravel())
        start.append(base)
        bits.append(np.log2(max(2, len(text))))
        base += table.size
    steps = np.concatenate(tables).astype(np.int32) if tables else np.zeros(0, np.int32)
    return Model(languages, codes, steps, np.array(start, np.int32), np.array(bits))


def count_phrases(model: Model, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases of each text (rows) in each language (columns)."""
    lanes_of = -(-np.diff(offsets) // LANE)
    owner = np.repeat(np.arange(len(lanes_of)), lanes_of)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(lanes_of) - lanes_of, lanes_of)
    lengths = np.minimum(LANE, np.diff(offsets)[owner] - nth * LANE)
    lanes = np.zeros((len(owner), LANE), np.uint8)
    lanes[np.arange(LANE) < lengths[:, None]] = text
    order = np.argsort(-lengths, kind="stable")
    columns = np.ascontiguousarray(lanes[order].T)
    active = np.searchsorted(-lengths[order], -np.arange(LANE), side="left")    # lanes longer than t
    state = np.repeat(model.start[:, None], len(owner), axis=1)
    phrases = np.ones(state.shape, np.int32)
    for t in range(int(lengths.max(initial=0))):
        n = active[t]
        step = model.steps[state[:, :n] + columns[t, :n]]
        phrases[:, :n] += step & 1
        state[:, :n] = step >> 1
    total = np.zeros((len(lanes_of), len(model.languages)), np.int64)
    np.add.at(total, owner[order], phrases.T)
    return total


def sample_references(labelled: DataFrame, rows_per_language: int = 24, ordinary_length: int = 4000,
                      text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """Whole texts to learn from: per language, ``rows_per_language`` different ones picked by hash,
    first among those of ordinary length. Rows without a text or language teach nothing."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    keys = rows.groupBy("lang", F.xxhash64("text").alias("h")).agg(F.max(F.length("text")).alias("n"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n") > ordinary_length, "h"))
    picked = keys.withColumn("nth", nth).where(F.col("nth") <= rows_per_language).select("lang", "h").collect()
    if not picked:
        return {}
    texts = rows.where(F.xxhash64("text").isin([r.h for r in picked])).groupBy("lang", F.xxhash64("text").alias("h"))
    found: dict[str, list[str]] = {}
    wanted = {(r.lang, r.h) for r in picked}
    for r in texts.agg(F.first("text").alias("text")).orderBy("lang", "h").collect():
        if (r.lang, r.h) in wanted:
            found.setdefault(r.lang, []).append(r.text)
    return found


def identify_languages(docs: DataFrame, references: dict[str, list[str]], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, bits_per_letter`` for every row of ``docs``.

    ``score`` is the share of the winning language when each language weighs two
    to the power of minus its bits; ``bits_per_letter`` is the winner's cost, low
    for text like the references. A text that is null or has no letter, or any
    text when there are no references, is ``und`` with score 0. Repeated rows and
    null ids are judged like any other; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(build_model(references))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for batch in batches:
            at = 0
            for run in in_runs(batch.column(1)):
                text, offsets = encode(run, m.codes)
                letters = np.diff(np.concatenate([[0], np.cumsum(text != SPACE)])[offsets])
                cost = np.full((len(run), 1), np.inf)
                if m.languages:
                    cost = count_phrases(m, text, offsets) * m.phrase_bits
                best = np.where((letters > 0) & np.isfinite(cost[:, 0]), cost.argmin(axis=1), len(m.languages))
                known = best < len(m.languages)
                least = np.where(known, cost.min(axis=1), 0.0)
                share = 1 / np.exp2(np.where(known[:, None], least[:, None] - cost, 0.0)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(run)), pa.array(names[best], pa.string()),
                     pa.array(np.where(known, share, 0.0)), pa.array(least / np.maximum(letters, 1))],
                    ["id", "lang_pred", "score", "bits_per_letter"])
                at += len(run)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(identify, result_schema(docs, id_col, "lang_pred string, score double, bits_per_letter double"))
    return found.withColumnRenamed("id", id_col)


def is_held_out(id_col: Column, folds: int) -> Column:
    """Whether a row is kept from training: one in ``folds``, by the checksum of its id (null: as empty)."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds == 0


def identify_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every document, learning from the labels of four in five."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"), 5)
    found = identify_languages(docs, sample_references(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_letter")
