"""All pairs of embeddings with a cosine of at least a threshold, by cover trees.

On the unit sphere a cosine bound is a distance bound. Vectors are grouped
around a few pivots, and each group's vectors are nested in balls whose radii
halve from level to level. Two trees are traversed together: a pair of balls is
dropped when even their nearest points would be too far apart, taken whole when
even their farthest points are near enough, and opened otherwise. Only what is
left is compared vector by vector, so the result is exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.llm.groups import connected_components, spanning_links
from sparkmine.llm.vector_blocks import matrix_from, pack_blocks, usable_vectors
from sparkmine.session import discard, materialize

BLOCK_ROWS = 4096
MAX_PIVOTS = 256
RADII = (0.25, 0.125)        # of the balls within a block; coarser balls are the pivots' work
SLACK = 1e-3                 # more than single precision can be wrong by
BATCH_BYTES = 1 << 26        # of block pairs handed to a Python worker at once


@dataclass
class Tree:
    """``order`` lists the vectors so that every ball is a run of it, centre first. ``levels`` holds, from
    wide to narrow balls, the n + 1 bounds of the runs and the distance of each ball's farthest member."""

    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


def unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)      # no square can overflow or vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_tree(points: np.ndarray) -> Tree:
    """Cover unit vectors by nested balls."""
    single = points.astype(np.float32)
    cosines = single @ single.T
    balls = [np.arange(len(points))]
    bounds = []
    for radius in RADII:
        least, inner = 1 - radius**2 / 2, []
        for ball in balls:
            while len(ball):
                near = cosines[ball[0], ball] >= least
                near[0] = True
                inner.append(ball[near])
                ball = ball[~near]
        balls = inner
        bounds.append(np.cumsum([0, *map(len, balls)]))
    order = np.concatenate(balls)
    levels = []
    for b in bounds:
        centre = np.repeat(order[b[:-1]], np.diff(b))
        away = np.linalg.norm(points[order] - points[centre], axis=1)
        levels.append((b, np.maximum.reduceat(away, b[:-1])))
    return Tree(order, levels)


def count_links(one: np.ndarray, tree: Tree, other: np.ndarray, other_tree: Tree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors of ``other`` each of ``one`` is linked with, and the reverse."""
    reach = np.sqrt(2 - 2 * cosine)
    a, b = one[tree.order], other[other_tree.order]
    found = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64)     # changes from one place to the next

    def take(side: int, bounds: np.ndarray, balls: np.ndarray, counts: np.ndarray) -> None:
        np.add.at(found[side], bounds[balls], counts)
        np.add.at(found[side], bounds[balls + 1], -counts)

    pairs = None
    for (bounds, radius), (other_bounds, other_radius) in zip(tree.levels, other_tree.levels):
        left, right = a[bounds[:-1]], b[other_bounds[:-1]]
        if pairs is None:
            near = left.astype(np.float32) @ right.T.astype(np.float32)
            widest = reach + radius.max() + other_radius.max() + SLACK
            i, j = np.nonzero(near >= 1 - min(widest, 2.0) ** 2 / 2 - SLACK)
        else:
            i, j = _inner_pairs(pairs, outer, bounds, other_outer, other_bounds)
        away = np.concatenate([np.linalg.norm(left[i[k:k + 65536]] - right[j[k:k + 65536]], axis=1)
                               for k in range(0, len(i), 65536)] or [np.zeros(0)])
        wide = radius[i] + other_radius[j]
        whole = away + wide <= reach - 1e-9
        take(0, bounds, i[whole], np.diff(other_bounds)[j[whole]])
        take(1, other_bounds, j[whole], np.diff(bounds)[i[whole]])
        opened = ~whole & (away - wide <= reach + 1e-9)
        pairs, outer, other_outer = (i[opened], j[opened]), bounds, other_bounds
    for i, j in zip(*pairs):
        near = a[outer[i]:outer[i + 1]] @ b[other_outer[j]:other_outer[j + 1]].T >= cosine
        take(0, np.arange(len(a) + 1), np.arange(outer[i], outer[i + 1]), near.sum(axis=1))
        take(1, np.arange(len(b) + 1), np.arange(other_outer[j], other_outer[j + 1]), near.sum(axis=0))
    counts = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    counts[0][tree.order] = np.cumsum(found[0])[:-1]
    counts[1][other_tree.order] = np.cumsum(found[1])[:-1]
    return counts


def _inner_pairs(pairs, outer, bounds, other_outer, other_bounds) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the next level's balls within pairs of balls."""
    first, last = np.searchsorted(bounds, outer[pairs[0]]), np.searchsorted(bounds, outer[pairs[0] + 1])
    other_first, other_last = np.searchsorted(other_bounds, other_outer[pairs[1]]), np.searchsorted(other_bounds, other_outer[pairs[1] + 1])
    width = other_last - other_first
    size = (last - first) * width
    pair = np.repeat(np.arange(len(size)), size)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    return first[pair] + nth // width[pair], other_first[pair] + nth % width[pair]


def link_blocks(cosine: float):
    """Task code: each vector's number of links within a pair of blocks, and links that connect them."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None                                                      # pairs with the same first block follow each other
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                same = row["grp"] == row["other_grp"]
                if held != (row["dim"], row["grp"]):
                    held, ids = (row["dim"], row["grp"]), np.array(row["ids"])
                    one, tree = unit(matrix_from(row["data"], len(ids), row["dim"])), Tree(*pickle.loads(row["index"]))
                other_ids = np.array(row["other_ids"])
                other, other_tree = (one, tree) if same else (
                    unit(matrix_from(row["other_data"], len(other_ids), row["dim"])), Tree(*pickle.loads(row["other_index"])))
                counts, other_counts = count_links(one, tree, other, other_tree, cosine)
                if same:
                    counts = counts - 1                                  # each vector is near itself
                    linked, names = one[counts > 0], ids[counts > 0]
                    seen, n = ids, counts
                else:
                    linked = np.concatenate([one[counts > 0], other[other_counts > 0]])
                    names = np.concatenate([ids[counts > 0], other_ids[other_counts > 0]])
                    seen, n = np.concatenate([ids, other_ids]), np.concatenate([counts, other_counts])
                ties = np.array(spanning_links(len(linked), lambda u, rest: linked[rest] @ linked[u] >= cosine), int).reshape(-1, 2)
                a = np.concatenate([seen[n > 0], names[ties[:, 0]]])
                b = pa.array(np.concatenate([seen[n > 0], names[ties[:, 1]]]))
                links = np.concatenate([n[n > 0], np.zeros(len(ties), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(links)], ["a", "b", "links"])

    return link


def pair_blocks(blocks: DataFrame, partners: DataFrame) -> DataFrame:
    """Every two blocks (``dim, grp`` and more) of one length whose pivots are ``partners`` (``dim, pivot, near``), once.

    Each task reads a few stored blocks and pairs them with a few others, so nothing is copied to disk,
    however many pairs there are.
    """
    pivot = F.shiftright("grp", 32)
    one = blocks.withColumn("pivot", pivot).join(F.broadcast(partners), ["dim", "pivot"]).drop("pivot")
    other = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))
    meet = ((F.col("dim") == F.col("other_dim")) & (F.col("grp") <= F.col("other_grp"))
            & F.array_contains("near", F.shiftright("other_grp", 32)))
    return one.hint("shuffle_replicate_nl").join(other, meet).drop("near", "other_dim")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``. ``component_id`` is the smallest id reachable by links, and ``kept``
    marks the row that bears it. Vectors that are null, empty, zero or hold null or
    non-finite numbers are linked with nothing, nor are vectors of different length.
    Rows that repeat an id count as one vector, the smallest, and share its result;
    a row with a null id is linked with nothing and kept. Ids are integers.
    """
    usable = usable_vectors(vectors, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v")).withColumn("dim", F.size("v"))
    usable = materialize(usable, "vectors")
    rows = usable.count()
    picked = usable.orderBy(F.xxhash64("id")).limit(min(MAX_PIVOTS, max(1, rows // BLOCK_ROWS))).collect()
    pivots = {}
    for dim in {r.dim for r in picked}:
        pivots[dim] = unit(np.array([r.v for r in picked if r.dim == dim], np.float64))
    first = dict(zip(pivots, np.cumsum([0, *(len(p) for p in pivots.values())]).tolist()))

    @F.pandas_udf("pivot int, away double")
    def nearest(v: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"pivot": -1, "away": 2.0}, index=v.index)
        lengths = v.map(len)
        for dim, centres in pivots.items():
            own = lengths == dim
            if own.any():
                points = unit(np.stack(v[own]).astype(np.float64))
                best = (points @ centres.T).argmax(axis=1)
                out.loc[own, "pivot"] = best + first[dim]
                out.loc[own, "away"] = np.linalg.norm(points - centres[best], axis=1)
        return out

    placed = usable.withColumn("near", nearest("v")).select("id", "v", "dim", "near.pivot", "near.away")
    placed = materialize(placed, "placed-vectors")
    discard(usable)
    groups = placed.groupBy("dim", "pivot").agg(F.count(F.lit(1)).alias("rows"), F.max("away").alias("radius"))
    groups = materialize(groups.withColumn("parts", F.ceil(F.col("rows") / BLOCK_ROWS).cast("long")), "vector-groups")
    dealt = placed.join(F.broadcast(groups.select("dim", "pivot", "parts")), ["dim", "pivot"])
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    blocks = materialize(pack_blocks(dealt.select("id", "v", "dim", (F.col("pivot").cast("long") * (1 << 32) + part).alias("_block")),
                                     F.col("_block"), max(1, rows // BLOCK_ROWS * 2), lambda m: pickle.dumps(astuple(build_tree(unit(m))))), "blocks")
    discard(placed)

    reach = float(np.sqrt(2 - 2 * cosine))
    summary = {(r.dim, r.pivot): r.radius for r in groups.collect()}
    near = {(dim, p): [q for other, q in summary if dim == other and (p == q or min(p, q) >= 0 and float(np.linalg.norm(
        pivots[dim][p - first[dim]] - pivots[dim][q - first[dim]])) <= reach + summary[dim, p] + summary[dim, q] + 1e-9)]
        for dim, p in summary}
    partners = vectors.sparkSession.createDataFrame([(*key, own) for key, own in near.items()], "dim int, pivot long, near array<long>")
    at_once = max(1, BATCH_BYTES // (2 * 8 * BLOCK_ROWS * max((dim for dim, _ in summary), default=1)))
    found = materialize(pair_blocks(blocks, partners).mapInArrow(link_blocks(cosine), "a long, b long, links long"), "vector-links",
                        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(at_once)})
    discard(blocks)
    counts = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    result = counts.join(connected_components(found.where("links = 0")), "id")
    kind = vectors.schema[id_col].dataType
    every = vectors.select(F.col(id_col).cast("long").alias("id"))
    component = F.coalesce("component_id", "id")
    return every.join(broadcast_if_few(result, rows, 24), "id", "left").select(
        F.col("id").cast(kind).alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def similar_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
