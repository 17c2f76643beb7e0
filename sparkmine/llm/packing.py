"""Training sequences of bounded length, packed from tokenised documents.

Documents longer than a sequence are cut into full sequences and one shorter
first piece; what is shorter than a sequence is then packed by a grouping
genetic algorithm. Its individuals are whole packings. Crossover injects
well-filled sequences of one parent into the other, removes the sequences that
would then hold a document twice, and puts the displaced documents back by best
fit. Documents are dealt to groups of bounded size, and each group evolves on
several islands, Spark rows that exchange their best packing between epochs.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm.text_chunks import MAX_REMEMBERED, ChunkEncoder, in_runs, result_schema, worker_memory
from sparkmine.session import materialize

# Documents packed together. Groups of this size waste well under one percent of their sequences.
GROUP_ROWS = 8192

# Encoded chunks that Python workers keep for later tasks when packing is all they do, of about 200 bytes each.
KEPT_CHUNKS = 600_000

# How byte-level vocabularies write a space.
SPACE_SIGN = "\u0120"

Bins = list[list[int]]


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text", kept_chunks: int = 0) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut at ``capacity``.

    Only the first piece of a longer document may be shorter than ``capacity``.
    A null or empty text is the end id alone. ``ids_crc32`` is taken over the ids
    as little-endian 32-bit integers. Repeated rows and null ids are cut like any other.

    Encoded chunks of text are remembered within a task. With ``kept_chunks``, Python workers
    keep about so many for their later tasks; this saves time, but holds the memory until the workers end.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    model = docs.sparkSession.sparkContext.broadcast(text)
    name = f"tokenizer {hashlib.sha256(text.encode()).hexdigest()}"

    def make_encoder() -> ChunkEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"       # a task has one core
        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.encode_special_tokens = True

        def new_chunks(chunks: list[str]) -> Iterator[list[int]]:
            for at in range(0, len(chunks), 1000):           # the tokenizer returns much more than ids for each
                for encoded in tokenizer.encode_batch_fast(chunks[at:at + 1000], add_special_tokens=False):
                    yield encoded.ids

        starts = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that start with a space
        for token, number in tokenizer.get_vocab().items():
            starts[number] = token.startswith(SPACE_SIGN)

        def later_chunks(chunks: list[str]) -> Iterator[Iterable[int]]:
            """Encodes many chunks as one text, which is faster. Each begins with a space, so the
            ids are cut at such tokens, unless some chunk has further spaces."""
            for at in range(0, len(chunks), 1000):
                some = chunks[at:at + 1000]
                ids = np.array(next(new_chunks(["".join(some)])), "<u4")
                cuts = np.flatnonzero(starts[ids]).tolist()
                if len(cuts) == len(some):
                    yield from (ids[a:b] for a, b in zip(cuts, [*cuts[1:], len(ids)]))
                else:
                    yield from new_chunks(some)

        return ChunkEncoder(new_chunks, later_chunks, kept_chunks or MAX_REMEMBERED)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_memory(name, make_encoder) if kept_chunks else make_encoder()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            at, rows, out = 0, [], []
            for run in in_runs(batch.column(1)):
                for ids in encoder.encode(run):
                    ids += end
                    n = len(ids) // 4
                    stops = range((n - 1) % capacity + 1, n + 1, capacity)
                    start = 0
                    for piece, stop in enumerate(stops):
                        rows.append(at)
                        out.append((piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                        start = stop
                    at += 1
            columns = np.array(out, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                 *map(pa.array, columns[1:])], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut_rows = rows.mapInArrow(cut, result_schema(docs, id_col, "piece int, start long, length long, ids_crc32 long"))
    return cut_rows.withColumnRenamed("id", id_col)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound: lengths over half a bin never share one, and only the rest of the volume can
    fill them up. The best bound over all ways to leave out the shortest lengths."""
    count = np.bincount(lengths, minlength=capacity + 1)
    volume = count * np.arange(capacity + 1)
    half = capacity // 2
    best = -(-int(volume.sum()) // capacity)
    big = int(count[half + 1:].sum())
    for k in range(1, half + 1):
        joined = slice(half + 1, capacity - k + 1)           # big ones that leave room for length k
        room = int(count[joined].sum()) * capacity - int(volume[joined].sum())
        best = max(best, big + max(0, -(-(int(volume[k:half + 1].sum()) - room) // capacity)))
    return best


def best_fit(bins: Bins, items: list[int], lengths: list[int], capacity: int) -> Bins:
    """Put each item into the fullest bin that has room for it, or into a new one."""
    by_room: dict[int, list[int]] = {}
    rooms = 0                                                # bit r: some bin has room r
    for b, held in enumerate(bins):
        room = capacity - sum(lengths[i] for i in held)
        by_room.setdefault(room, []).append(b)
        rooms |= 1 << room
    for i in items:
        fits = rooms >> lengths[i]
        if fits:
            room = (fits & -fits).bit_length() - 1 + lengths[i]
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        by_room.setdefault(room - lengths[i], []).append(b)
        rooms |= 1 << room - lengths[i]
    return bins


def crossover(one: Bins, other: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """``one`` with some of the fullest bins of ``other`` in place of those they clash with.
    Items are numbered by falling length, so the displaced ones go back longest first."""
    fill = lambda held: sum(lengths[i] for i in held)
    full = sorted(other, key=fill, reverse=True)[:max(1, len(other) // 2)]
    injected = rng.sample(full, max(1, len(full) // 4))
    taken = {i for held in injected for i in held}
    kept, displaced = [], []
    for held in one:
        if taken.isdisjoint(held) and (fill(held) == capacity or rng.random() > 0.1):
            kept.append(list(held))
        else:
            displaced += [i for i in held if i not in taken]
    return best_fit([list(h) for h in injected] + kept, sorted(displaced), lengths, capacity)


def evolve(lengths: list[int], parents: list[Bins], capacity: int, generations: int, seed: int) -> Bins:
    """The best packing found from ``parents`` and the best-fit packing; stops early at the lower bound."""
    rng = random.Random(seed)
    score = lambda bins: (len(bins), -sum(sum(lengths[i] for i in held) ** 2 for held in bins))
    population = [*parents, best_fit([], list(range(len(lengths))), lengths, capacity)]
    least = fewest_bins(np.array(lengths), capacity) if lengths else 0
    while len(population) < 4 and len(population[-1]) > least:
        loose = sorted(range(len(lengths)), key=lambda i: -lengths[i] * rng.uniform(0.9, 1))
        population.append(best_fit([], loose, lengths, capacity))
    scored = sorted(((score(p), p) for p in population), key=lambda x: x[0])
    for _ in range(generations):
        if scored[0][0][0] <= least:
            break
        one, other = rng.sample(scored, 2)
        child = crossover(one[1], other[1], lengths, capacity, rng)
        scored = sorted([*scored, (score(child), child)], key=lambda x: x[0])[:-1]
    return scored[0][1]


def pack_pieces(pieces: DataFrame, capacity: int, islands: int = 2, epochs: int = 2, generations: int = 12) -> DataFrame:
    """``pieces`` (with a column ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Every row has a place of its own, repeated rows too, and rows of one sequence
    lie end to end from offset 0. An empty table gives no rows.
    """
    columns = pieces.columns
    fixed = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    short = fixed.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // GROUP_ROWS))
    dealt = short.groupBy(F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("grp")).agg(
        F.sort_array(F.collect_list(F.struct("length", "_row")), asc=False).alias("items"))
    state = dealt.select("grp", "items.length", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                         F.array().cast("array<int>").alias("own"), F.array().cast("array<int>").alias("guest"))

    def epoch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = []
            for row in frame.itertuples():
                parents = []
                for numbers in (row.own, row.guest):
                    if len(numbers):
                        bins: Bins = [[] for _ in range(max(numbers) + 1)]
                        for i, b in enumerate(numbers):
                            bins[b].append(i)
                        parents.append(bins)
                found = evolve([int(x) for x in row.length], parents, capacity, generations, seed=row.island)
                numbers = np.zeros(len(row.length), np.int32)
                for b, held in enumerate(found):
                    numbers[held] = b
                best.append(numbers)
            yield frame.assign(own=best)

    for _ in range(epochs):
        spread = state.repartition(groups * islands, "grp", "island")
        state = materialize(spread.mapInPandas(epoch, state.schema), "islands")
        guests = state.select("grp", F.expr(f"(island + 1) % {islands}").alias("island"), F.col("own").alias("guest"))
        state = state.drop("guest").join(guests, ["grp", "island"]).select("grp", "length", "island", "own", "guest")
    best = state.groupBy("grp").agg(F.min_by("own", F.struct(F.array_max("own"), "island")).alias("own"))
    packed = (dealt.join(best, "grp").select("grp", F.posexplode(F.arrays_zip("items._row", "own")))
              .select("col._row", F.expr("(grp << 32 | col.own) * 2").alias("sequence_id"), "pos"))
    before = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1))
    placed = fixed.join(packed, "_row").withColumn("offset", F.coalesce(before, F.lit(0)).cast("long"))
    whole = fixed.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("_row") * 2 + 1, "offset": F.lit(0).cast("long")})
    return placed.select(*columns, "sequence_id", "offset").unionByName(whole.select(*columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end_id: int = 2,
                   kept_chunks: int = 0) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (``doc_id, text``); see ``cut_documents`` and ``pack_pieces``."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(cut_documents(docs, tokenizer_file, capacity, end_id, kept_chunks=kept_chunks), capacity)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), kept_chunks=KEPT_CHUNKS)
