"""Nearest neighbours by inner product, from forests of random-projection trees.

Vectors are dealt to blocks, and each block keeps a few trees that split it by
random directions at the median. A query walks all trees of a block through one
priority queue: the branch that its own side of the splits favours most comes
next, whichever tree it is in, until enough candidates have been met. These are
ranked by their exact inner products, and the best of all blocks win.

An added coordinate gives all vectors of a block the same length, so that the
largest inner product is also the smallest angle, which the splits preserve.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.vector_blocks import matrix_from, pack_blocks, usable_vectors
from sparkmine.session import materialize

BLOCK_ROWS = 16_384
QUERY_ROWS = 4096
TREES = 8
LEAF_ROWS = 128
# A query stops when it has met this share of a block, and so many vectors. In tens of dimensions without
# structure the nearest vectors are hardly nearer than others: recall is 0.93 here, 0.85 at half of a block.
SHARE, LEAST_MET = 0.6, 2048


@dataclass
class Forest:
    """Node k splits by ``directions[k]`` at ``cuts[k]``; ``children[k]`` are its lower and upper side, and
    a negative child ``-1 - n`` is leaf n."""

    roots: list[int]
    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    leaves: list[np.ndarray]


def build_forest(matrix: np.ndarray, seed: int = 0) -> Forest:
    rng = np.random.default_rng(seed)
    squares = (matrix**2).sum(axis=1)
    points = np.column_stack([matrix, np.sqrt(np.maximum(squares.max() - squares, 0))])
    directions, cuts, children, leaves = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            return -len(leaves)
        node = len(cuts)
        directions.append(rng.standard_normal(points.shape[1]))
        along = points[rows] @ directions[node]
        order = np.argsort(along, kind="stable")
        half = len(rows) // 2
        cuts.append(along[order[half]])
        children.append([0, 0])
        children[node] = [grow(rows[order[:half]]), grow(rows[order[half:]])]
        return node

    roots = [grow(np.arange(len(points))) for _ in range(TREES)]
    return Forest(roots, np.array(directions).reshape(-1, points.shape[1]), np.array(cuts),
                  np.array(children, int).reshape(-1, 2), leaves)


def candidates(forest: Forest, margins: np.ndarray, wanted: int, rows: int) -> np.ndarray:
    """Rows met until there are ``wanted`` different ones. ``margins``: how far above each split the query lies."""
    met = np.zeros(rows, bool)
    n = 0
    queue = [(0.0, root) for root in forest.roots]
    children, margins = forest.children, margins.tolist()
    while queue and n < wanted:
        cost, node = heapq.heappop(queue)
        if node < 0:
            leaf = forest.leaves[-1 - node]
            n += len(leaf) - int(met[leaf].sum())
            met[leaf] = True
            continue
        low, high = children[node]
        margin = margins[node]
        heapq.heappush(queue, (max(cost, margin), int(low)))         # costs what the query lies on the wrong side by
        heapq.heappush(queue, (max(cost, -margin), int(high)))
    return np.flatnonzero(met)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` best rows found for each row of ``vectors`` that ``is_query``.

    ``score`` is the inner product in double precision; ties go to the smaller id.
    A query is not compared with its own id, nor with vectors of another length.
    Vectors that are null, empty, zero or hold null or non-finite numbers, and rows
    with a null id, take no part. Rows that repeat an id count as one vector, the
    smallest. A query with fewer than ``k`` candidates gets all that were found.
    """
    asked_ids = vectors.where(is_query).select(F.col(id_col).alias("id")).distinct()
    usable = usable_vectors(vectors, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v")).withColumn("dim", F.size("v"))
    usable = materialize(usable, "vectors")
    wanted = materialize(usable.join(asked_ids, "id", "left_semi"), "queries")
    blocks = max(1, -(-usable.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-wanted.count() // QUERY_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    index = materialize(pack_blocks(usable, deal(blocks), blocks, lambda m: pickle.dumps(astuple(build_forest(m)))), "forests")
    queries = pack_blocks(wanted, deal(query_blocks), query_blocks).select(
        "dim", F.col("grp").alias("query_grp"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(r, 1).to_pylist()[0] for r in range(batch.num_rows)):
                ids, query_ids = np.array(row["ids"]), np.array(row["query_ids"])
                matrix = matrix_from(row["data"], len(ids), row["dim"])
                asked = matrix_from(row["query_data"], len(query_ids), row["dim"])
                forest = Forest(*pickle.loads(row["index"]))
                scale = np.linalg.norm(asked, axis=1, keepdims=True)
                margins = asked / scale @ forest.directions[:, :-1].T - forest.cuts / max(np.linalg.norm(matrix, axis=1).max(), 1e-300)
                enough = max(int(SHARE * len(ids)), min(len(ids), LEAST_MET))
                out = []
                for q, vector, margin in zip(query_ids, asked, margins):
                    at = candidates(forest, margin, enough, len(ids))
                    at = at[ids[at] != q]
                    scores = matrix[at] @ vector
                    best = np.lexsort((ids[at], -scores))[:k] if len(at) <= 4 * k else _top(scores, ids[at], k)
                    out.append((np.full(len(best), q), ids[at][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    pairs = index.join(queries, "dim")       # the stated queries, in blocks, meet every block
    found = (pairs.repartition(blocks * query_blocks, "grp", "query_grp")
             .mapInArrow(search, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to smaller ids."""
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    maybe = np.flatnonzero(scores >= least)
    return maybe[np.lexsort((ids[maybe], -scores[maybe]))[:k]]


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)
