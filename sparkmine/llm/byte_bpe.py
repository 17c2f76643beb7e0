"""Byte-level BPE encoding and decoding with public rank files.

A text is split by a pattern; within each match, the neighbouring pair of
lowest rank is merged, the leftmost first, until no pair has a rank. A segment
tree over the match's byte positions holds each live pair's rank, with the
lowest and leftmost at its root, so a merge costs a few updates of logarithmic
length and even a match of a million bytes takes no quadratic time.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.text_chunks import MAX_REMEMBERED, ChunkEncoder, in_runs, result_schema, worker_memory

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern. A match that is itself a token is taken whole."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * width)                # leaf i: the pair whose left token starts at byte i
    rank_of = ranks.get
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i     # compares by rank, then by position
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    end = list(range(1, n + 1))                    # of the token that starts at i
    before = list(range(-1, n))                    # start of the token before the one that starts at i
    while tree[1] != _NO_PAIR:
        i = tree[1] & (width - 1)
        j = end[i]
        stop = end[i] = end[j]
        changed = [(width + j, None)]
        if stop < n:
            before[stop] = i
            changed.append((width + i, rank_of(piece[i:end[stop]])))
        else:
            changed.append((width + i, None))
        if i:
            left = before[i]
            changed.append((width + left, rank_of(piece[left:stop])))
        for k, rank in changed:
            low = _NO_PAIR if rank is None else rank * width + k - width
            tree[k] = low
            while k > 1:
                if tree[k ^ 1] < low:
                    low = tree[k ^ 1]
                k >>= 1
                if tree[k] == low:
                    break
                tree[k] = low
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the token ids of every whole text, in row order of ``docs``.

    A null or empty text has no ids. Repeated rows and null ids are encoded like
    any other; other columns are not read.
    """
    table_of_file = read_ranks(ranks_file)
    ranks = docs.sparkSession.sparkContext.broadcast(table_of_file)
    name = f"byte pairs {hashlib.sha256(repr(table_of_file).encode()).hexdigest()}"

    def make_encoder() -> ChunkEncoder:
        matches = regex.compile(SPLIT_PATTERN).findall
        table = ranks.value
        merged: dict[str, list[int]] = {}

        def new_chunks(chunks: list[str]) -> Iterator[list[int]]:
            for chunk in chunks:
                ids: list[int] = []
                for match in matches(chunk):
                    found = merged.get(match)
                    if found is None:
                        found = merge_bytes(match.encode(), table)
                        if len(merged) < 2 * MAX_REMEMBERED:
                            merged[match] = found
                    ids += found
                yield ids

        return ChunkEncoder(new_chunks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_memory(name, make_encoder)
        for batch in batches:
            at = 0
            for run in in_runs(batch.column(1)):
                encoded = encoder.encode(run)
                offsets = np.cumsum([0, *map(len, encoded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(run)), ids], ["id", "ids"])
                at += len(run)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, result_schema(docs, id_col, "ids array<int>")).withColumnRenamed("id", id_col)


def decode_ids(ids: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``ids`` with a binary column ``decoded``: the bytes that each row's tokens stand for."""
    ranks = read_ranks(ranks_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = ids.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        of = shared.value.__getitem__
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        return pa.array([b"".join(map(of, values[a:b].tolist())) for a, b in zip(offsets[:-1], offsets[1:])],
                        pa.binary())

    return ids.withColumn("decoded", decode(F.col(ids_col)))


def encode_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report length and digests of both."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    decoded = decode_ids(encode_texts(docs, ranks_file), ranks_file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
