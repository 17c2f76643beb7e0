"""Hard negatives for contrastive training: vectors of other labels that are nearly as close as the positives.

Each anchor's positives are the nearest vectors of its own label. The negatives of
an anchor and a positive are the nearest vectors of other labels whose score lies in
a window below the positive's, so that mislabelled near copies stay out.

All vectors get one more coordinate that puts them at the same distance from the
origin. A window of scores is then an annulus around the anchor. Vectors are kept
in a tree in which every node deals its vectors to the nearest of several split
points and keeps, for each split point, the range of its distances to the vectors
of every sibling. A sibling whose range misses the annulus is passed over; the
leaves that remain are compared exactly. The root's children are Spark partitions,
cut further where they are large; the nodes below are built and searched in tasks.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import materialize

BLOCK_ROWS = 8192            # vectors whose tree one task searches
ASKED_ROWS = 4096            # searches in one task
SPLITS = 16                  # split points of a node
LEAF_ROWS = 64
SAMPLE_ROWS = 4096           # vectors that the root's split points are chosen from, and that give first bounds
MOST_GROUPS = 64             # split points of the root
SLACK = 1e-6                 # of the vectors' length: more than rounding can move a distance


def distances(points: np.ndarray, others: np.ndarray, squares: float | np.ndarray) -> np.ndarray:
    """Distances between rows; ``squares`` is the sum of both squared lengths."""
    return np.sqrt(np.maximum(squares - 2 * (points @ others.T), 0))


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Rows that lie far from each other: each next one is the farthest from those before."""
    chosen = [0]
    away = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def build_tree(points: np.ndarray, seed: int = 0):
    """A leaf is an array of row numbers, a node ``(splits, low, high, children)`` with a split point for each child:
    ``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to the vectors of child j."""
    rng = np.random.default_rng(seed)
    square = 2 * float((points[0] ** 2).sum()) if len(points) else 0.0

    def grow(rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        some = rng.choice(rows, min(len(rows), 3 * SPLITS), replace=False)
        splits = some[far_apart(points[some], SPLITS)]
        away = distances(points[rows], points[splits], square)
        nearest = away.argmin(axis=1)
        kinds, sizes = np.unique(nearest, return_counts=True)
        if sizes.max() == len(rows):
            return rows                                       # all alike
        own, splits, away = [nearest == j for j in kinds], splits[kinds], away[:, kinds]
        return (splits, np.column_stack([away[o].min(axis=0) for o in own]), np.column_stack([away[o].max(axis=0) for o in own]),
                [grow(rows[o]) for o in own])

    return grow(np.arange(len(points)))


@dataclass
class Search:
    """Searches for the ``k`` best vectors each, of the anchor's label or of any other one.

    ``low`` and ``high`` bound the scores that count; ``low`` rises as vectors are found."""

    anchors: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def __post_init__(self):
        self.low = self.low.copy()
        self.best = np.full((len(self.anchors), self.k), -np.inf)
        self.ids = np.full((len(self.anchors), self.k), np.iinfo(np.int64).max)
        self.squares = (self.vectors ** 2).sum(axis=1)

    def meets(self, away: np.ndarray, asked: np.ndarray, low: np.ndarray, high: np.ndarray, length: float) -> np.ndarray:
        """Which of the ``asked`` searches may find something at distances ``low`` to ``high`` from the split
        points, whose distances from their anchors are ``away``."""
        both = self.squares[asked] + length ** 2
        outer = np.sqrt(np.maximum(both - 2 * self.low[asked], 0))[:, None]
        inner = np.sqrt(np.maximum(both - 2 * self.high[asked], 0))[:, None]
        slack = SLACK * length
        return ((away + outer >= low - slack) & (np.maximum(away - outer, inner - away) <= high + slack)).all(axis=1)

    def compare(self, asked: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Keep the best of these vectors for the ``asked`` searches, ties to smaller ids."""
        scores = self.vectors[asked] @ vectors.T
        fits = (scores >= self.low[asked, None]) & (scores <= self.high[asked, None]) & (ids != self.anchors[asked, None])
        fits &= (labels == self.labels[asked, None]) == self.same_label
        some = fits.any(axis=1)
        asked = asked[some]
        scores = np.concatenate([self.best[asked], np.where(fits[some], scores[some], -np.inf)], axis=1)
        ids = np.concatenate([self.ids[asked], np.where(fits[some], ids, np.iinfo(np.int64).max)], axis=1)
        first = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.best[asked] = np.take_along_axis(scores, first, axis=1)
        self.ids[asked] = np.take_along_axis(ids, first, axis=1)
        self.low[asked] = np.maximum(self.low[asked], self.best[asked, -1])

    def visit(self, tree, asked: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, length: float) -> None:
        """Search a tree of vectors that are ``length`` long with the added coordinate."""
        if isinstance(tree, np.ndarray):
            self.compare(asked, ids[tree], labels[tree], vectors[tree])
            return
        splits, low, high, children = tree
        away = distances(self.vectors[asked], vectors[splits], self.squares[asked, None] + length ** 2)
        for j in np.argsort(away.mean(axis=0)):
            open_to = self.meets(away, asked, low[:, j], high[:, j], length)
            if open_to.any():
                self.visit(children[j], asked[open_to], ids, labels, vectors, length)


def raised(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with the coordinate that makes each ``length`` long."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0))])


@dataclass
class Root:
    """The tree's top node, for vectors of ``dim`` numbers, and a sample of them."""

    dim: int
    length: float
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    splits: np.ndarray


def matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def choose_root(rows: DataFrame, n_rows: int, length: float) -> Root:
    picked = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).collect()
    dim = Counter(r.dim for r in picked).most_common(1)[0][0]
    picked = [r for r in picked if r.dim == dim]
    vectors = np.array([r.v for r in picked], np.float64).reshape(len(picked), -1)
    splits = far_apart(raised(vectors, length), min(MOST_GROUPS, -(-n_rows // BLOCK_ROWS)))
    return Root(dim, length, np.array([r.id for r in picked]), np.array([r.label for r in picked]), vectors, splits)


def place(rows: DataFrame, root: Root) -> DataFrame:
    """``rows`` with ``grp``, the nearest split point of the root; -1 for vectors of another length."""

    @F.pandas_udf("int")
    def nearest(v: pd.Series) -> pd.Series:
        out = np.full(len(v), -1)
        own = (v.map(len) == root.dim).to_numpy()
        if own.any():
            points = raised(np.stack(v[own]).astype(np.float64), root.length)
            out[own] = distances(points, raised(root.vectors[root.splits], root.length), 2 * root.length ** 2).argmin(axis=1)
        return pd.Series(out)

    return rows.withColumn("grp", nearest("v"))


def build_blocks(placed: DataFrame, root: Root) -> DataFrame:
    """``dim, grp, part, rows, tree, low, high``: blocks of vectors with their trees, and the ranges of their
    distances from the root's split points."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                points = raised(matrix(row.column(3)[0].values.field("v")), root.length)
                low, high = [], []
                if row.column(1)[0].as_py() >= 0:
                    away = distances(points, raised(root.vectors[root.splits], root.length), 2 * root.length ** 2)
                    low, high = away.min(axis=0).tolist(), away.max(axis=0).tolist()
                yield pa.RecordBatch.from_arrays(
                    [*row.columns, pa.array([pickle.dumps(build_tree(points))]), pa.array([low], pa.list_(pa.float64())),
                     pa.array([high], pa.list_(pa.float64()))], ["dim", "grp", "part", "rows", "tree", "low", "high"])

    packed = placed.groupBy("dim", "grp", "part").agg(F.sort_array(F.collect_list(F.struct("id", "label", "v"))).alias("rows"))
    kind = packed.schema["rows"].dataType.simpleString()
    return packed.mapInArrow(build, f"dim int, grp int, part int, rows {kind}, tree binary, low array<double>, high array<double>")


def find_best(searches: DataFrame, blocks: DataFrame, root: Root, same_label: bool, k: int) -> DataFrame:
    """``anchor, positive, id, score, rank`` of the ``k`` best vectors for each of ``searches``
    (``anchor, positive, label, v, dim, low, high``)."""
    sizes = materialize(blocks.groupBy("dim", "grp").agg(F.count(F.lit(1)).cast("int").alias("parts")), "vector-groups")
    ranges = (blocks.where("grp >= 0").select("grp", F.posexplode(F.arrays_zip("low", "high")).alias("split", "range"))
              .groupBy("grp", "split").agg(F.min("range.low").alias("low"), F.max("range.high").alias("high")).collect())
    groups = sorted({r.grp for r in ranges})
    low, high = np.zeros((2, len(root.splits), len(groups)))
    for r in ranges:
        low[r.split, groups.index(r.grp)], high[r.split, groups.index(r.grp)] = r.low, r.high

    @F.pandas_udf("low double, groups array<int>")
    def route(anchor: pd.Series, label: pd.Series, v: pd.Series, least: pd.Series, most: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"low": least, "groups": [[-1]] * len(v)})
        own = np.flatnonzero(v.map(len) == root.dim)
        for at in (own[k:k + 512] for k in range(0, len(own), 512)):
            search = Search(anchor.to_numpy()[at], label.to_numpy()[at], np.stack(v.iloc[at]).astype(np.float64),
                            least.to_numpy()[at], most.to_numpy()[at], same_label, k_best)
            every = np.arange(len(at))
            search.compare(every, root.ids, root.labels, root.vectors)           # what the sample holds bounds the rest
            away = distances(search.vectors, root.vectors[root.splits], search.squares[:, None] + root.length ** 2)
            meets = np.column_stack([search.meets(away, every, low[:, j], high[:, j], root.length) for j in range(len(groups))])
            for n, bound, row in zip(at, search.low, meets):
                out.iat[n, 0], out.iat[n, 1] = bound, [g for g, m in zip(groups, row) if m]
        return out

    k_best, keys = k, ["dim", "grp", "part", "lot"]
    routed = searches.withColumn("to", route("anchor", "label", "v", "low", "high")).select(
        "anchor", "positive", "label", "v", "dim", F.col("to.low").alias("low"), "high", F.explode("to.groups").alias("grp"))
    routed = materialize(routed, "routed-searches")
    lots = materialize(routed.groupBy("dim", "grp").agg(F.ceil(F.count(F.lit(1)) / ASKED_ROWS).cast("int").alias("lots")), "search-lots")
    both = materialize(sizes.join(lots, ["dim", "grp"]), "group-sizes")
    tasks = both.agg(F.sum(F.col("parts") * F.col("lots"))).first()[0] or 1
    tasks = min(tasks, 16 * searches.sparkSession.sparkContext.defaultParallelism)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = (routed.join(both, ["dim", "grp"]).withColumn("lot", F.pmod(F.xxhash64("anchor", "positive"), F.col("lots")).cast("int"))
             .withColumn("part", each("parts")).select(*keys, "anchor", "positive", "label", "v", "low", "high"))
    held = blocks.join(both, ["dim", "grp"]).withColumn("lot", each("lots")).select(*keys, "rows", "tree")

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        column = lambda name: asked.column(name).to_numpy()
        names = ["anchor", "positive", "id", "score"]
        if not block.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, names)
        rows = block.column("rows").combine_chunks()
        rows = (rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows)[0].values
        vectors = np.concatenate([matrix(c) for c in asked.column("v").chunks])
        found = Search(column("anchor"), column("label"), vectors, column("low"), column("high"), same_label, k_best)
        found.visit(pickle.loads(block.column("tree")[0].as_py()), np.arange(len(vectors)), rows.field("id").to_numpy(),
                    rows.field("label").to_numpy(), matrix(rows.field("v")), root.length)
        n, place = np.nonzero(found.best > -np.inf)
        score = np.clip(found.best[n, place], -2.0 ** 62, 2.0 ** 62).astype(np.int64)
        return pa.table([column("anchor")[n], column("positive")[n], found.ids[n, place], score], names)

    found = (held.repartition(tasks, *keys).groupBy(*keys).cogroup(asked.repartition(tasks, *keys).groupBy(*keys))
             .applyInArrow(search, "anchor long, positive long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, all but the rank long.

    Vectors are multiplied by ``scale`` and rounded down, so that scores, their inner products,
    are whole numbers and exact below 2^53. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. For each of them follow the first ``negatives`` rows of other
    labels, highest score first, whose score is between ``window`` percent of the positive's; ties go to
    the smaller id. A positive with a negative score has no such rows.

    Rows with a null id, label or vector, or with a null or non-finite number in it, take
    no part; nor are vectors of different length compared. Rows that repeat an id count as one, the
    smallest. Ids are integers. No other column is read.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).alias("v"), is_anchor.alias("anchor"),
                           F.col(label_col).isNotNull().alias("labelled"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = named.where(F.col("id").isNotNull() & F.col("labelled") & F.col("v").isNotNull() & finite & (F.size("v") > 0))
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = F.min(F.struct(whole.alias("v"), "label", "anchor")).alias("one")
    rows = named.groupBy("id").agg(one).select("id", "one.*", F.size("one.v").alias("dim"))
    rows = materialize(rows, "labelled-vectors")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    n_rows, longest = rows.agg(F.count(F.lit(1)), F.max(square)).first()
    if not n_rows:
        return _result(rows.select(*(F.col("id").alias(c) for c in ("anchor", "positive", "rank", "id", "positive_score", "score"))))
    root = choose_root(rows, n_rows, float(np.sqrt(longest)) or 1.0)
    placed = materialize(place(rows, root), "placed-vectors")
    parts = placed.groupBy("dim", "grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"))
    placed = placed.join(parts, ["dim", "grp"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    blocks = materialize(build_blocks(placed, root), "vector-trees")

    anchors = rows.where("anchor").select(F.col("id").alias("anchor"), "label", "v", "dim")
    no_bound = [F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high")]
    near = find_best(anchors.select("*", F.lit(0).cast("long").alias("positive"), *no_bound), blocks, root, True, positives)
    near = materialize(near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    low, high = (F.col("positive_score") * percent / 100.0 for percent in window)
    asked = near.join(anchors, "anchor").withColumn("low", F.ceil(low).cast("double")).withColumn("high", F.floor(high).cast("double"))
    found = find_best(asked.where("low <= high").drop("positive_score"), blocks, root, False, negatives)
    return _result(found.join(near, ["anchor", "positive"]))


def _result(found: DataFrame) -> DataFrame:
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
