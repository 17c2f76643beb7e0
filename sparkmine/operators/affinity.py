"""Affinity propagation over a dense state of cells ``i, k, s, a, r``.

One round is a responsibility update (needs each row's best and second-best
``a + s``) followed by an availability update (needs each column's sum of
positive responsibilities and its diagonal). The single steps are given here as
operators over cells. Runs of many rounds pack the state into one table row per
matrix row (:mod:`sparkmine.operators.affinity_rows`), which is read twice a
round and never shuffled. Each round's state is written as a Parquet table in the
shared checkpoint folder, so the plan does not grow with the round count and a run
can resume after a failure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.ranking import consecutive_index
from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.operators import affinity_rows
from sparkmine.session import materialize, work_folder
from sparkmine.sources import snapshots

STATE_COLS = ["i", "k", "s", "a", "r"]


def _side(df: DataFrame, n_rows: int | None, bytes_per_row: int = 40) -> DataFrame:
    return broadcast_if_few(df, n_rows, bytes_per_row) if n_rows is not None else df


def row_top2(state: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Per row ``i``: ``max1`` = largest ``a + s``, ``argmax`` = lowest ``k`` reaching
    it, ``max2`` = largest ``a + s`` over the other cells (``max1`` again on a
    tie, 0 for a one-cell row).

    Two passes of plain ``max``/``min``/``count`` keep both aggregates
    hash-based (a struct-valued ``max`` would force a sort per round): the first
    finds ``max1``, the second, with ``max1`` broadcast back, finds the lowest
    column reaching it, how many cells do, and the best value below it.
    """
    v = F.col("a") + F.col("s")
    best = state.groupBy("i").agg(F.max(v).alias("max1"))
    second = (state.join(_side(best, n_rows, 16), "i")
              .groupBy("i").agg(
                  F.first("max1").alias("max1"),
                  F.min(F.when(v == F.col("max1"), F.col("k"))).alias("argmax"),
                  F.count_if(v == F.col("max1")).alias("_ties"),
                  F.max(F.when(v < F.col("max1"), v)).alias("_below")))
    max2 = F.when(F.col("_ties") >= 2, F.col("max1")).otherwise(F.coalesce(F.col("_below"), F.lit(0.0)))
    return second.select("i", "max1", max2.alias("max2"), "argmax")


def update_responsibility(state: DataFrame, damping: float = 0.5, n_rows: int | None = None,
                          top: DataFrame | None = None) -> DataFrame:
    """``r = l * r + (1 - l) * (s - (max2 if k = argmax else max1))``."""
    top = row_top2(state, n_rows) if top is None else top
    r_new = F.col("s") - F.when(F.col("k") == F.col("argmax"), F.col("max2")).otherwise(F.col("max1"))
    return state.join(_side(top, n_rows), "i").select(
        "i", "k", "s", "a", (F.lit(damping) * F.col("r") + F.lit(1.0 - damping) * r_new).alias("r"))


def column_evidence(state: DataFrame) -> DataFrame:
    """Per column ``k``: ``pos_sum`` = sum of ``max(0, r)`` over all rows (diagonal
    included) and ``diag`` = ``r(k, k)`` unclamped."""
    return state.groupBy("k").agg(
        F.sum(F.greatest(F.col("r"), F.lit(0.0))).alias("pos_sum"),
        F.max(F.when(F.col("i") == F.col("k"), F.col("r"))).alias("diag"),
    )


def update_availability(state: DataFrame, damping: float = 0.5, n_rows: int | None = None,
                        evidence: DataFrame | None = None) -> DataFrame:
    """Damped availability update from the current responsibilities.

    ``a' = pos_sum - max(0, r)`` on the diagonal and
    ``min(0, diag + pos_sum - max(0, r) - max(0, diag))`` elsewhere.
    """
    ev = column_evidence(state) if evidence is None else evidence
    pos_r = F.greatest(F.col("r"), F.lit(0.0))
    a_new = F.when(F.col("i") == F.col("k"), F.col("pos_sum") - pos_r).otherwise(
        F.least(F.lit(0.0), F.col("diag") + F.col("pos_sum") - pos_r - F.greatest(F.col("diag"), F.lit(0.0))))
    return state.join(_side(ev, n_rows), "k").select(
        "i", "k", "s", (F.lit(damping) * F.col("a") + F.lit(1.0 - damping) * a_new).alias("a"), "r")


def affinity_round(state: DataFrame, damping: float = 0.5, n_rows: int | None = None) -> DataFrame:
    """One round: responsibilities, then availabilities from the new responsibilities."""
    with_r = update_responsibility(state, damping, n_rows)
    return update_availability(with_r, damping, n_rows).select(*STATE_COLS)


# Target number of state cells per partition.
CELLS_PER_PARTITION = 250_000


def state_partitions(state: DataFrame, n_rows: int) -> int:
    """How many partitions the N x N cells are spread over.

    The count follows the data (one partition per ``CELLS_PER_PARTITION``
    cells) and, once there are at least 50,000 cells per core, never drops
    below the cluster's parallelism, so a matrix built from a few coalesced
    partitions still uses every core while a tiny one is not split into
    near-empty tasks.
    """
    cores = state.sparkSession.sparkContext.defaultParallelism
    cells = n_rows * n_rows
    return max(-(-cells // CELLS_PER_PARTITION), min(2 * cores, -(-cells // 50_000)), 1)


class Rounds:
    """How a run keeps its state: packed into rows while every task can hold the column sums, else as cells."""

    def __init__(self, state: DataFrame, damping: float):
        self.damping = damping
        columns = state.select("k").distinct()
        self.n_rows = columns.count()
        self.packed = self.n_rows <= affinity_rows.MOST_POINTS
        self.points = np.sort(columns.toArrow().column("k").to_numpy()) if self.packed else None

    def start(self, state: DataFrame) -> DataFrame:
        parts = state_partitions(state, self.n_rows)
        cells = state.select(*STATE_COLS)
        return affinity_rows.pack_rows(cells, parts) if self.packed else cells.repartition(parts, "i")

    def next(self, current: DataFrame) -> DataFrame:
        if self.packed:
            return affinity_rows.affinity_round(current, self.points, self.damping)
        return affinity_round(current, self.damping, self.n_rows)

    def cells(self, current: DataFrame) -> DataFrame:
        return affinity_rows.unpack_rows(current) if self.packed else current.select(*STATE_COLS)

    def exemplars(self, current: DataFrame) -> DataFrame:
        return affinity_rows.exemplars(current) if self.packed else assign_exemplars(current, self.n_rows)


def _check_inputs(state: DataFrame, damping: float, run_dir: str) -> None:
    """Keep a fingerprint of a run's inputs beside its rounds, and compare it when the run goes on."""
    spark = state.sparkSession
    path = run_dir.rstrip("/") + "/inputs"
    own = state.agg(F.count(F.lit(1)).alias("cells"), F.bit_xor(F.xxhash64(*STATE_COLS)).alias("checksum"),
                    F.lit(float(damping)).alias("damping"))
    if snapshots.path_exists(spark, path + "/_SUCCESS"):
        if tuple(spark.read.parquet(path).first()) != tuple(own.first()):
            raise ValueError(f"{run_dir} holds the rounds of a run with another state or damping")
    else:
        own.write.mode("overwrite").parquet(path)


def affinity_propagation(state: DataFrame, rounds: int = 10, damping: float = 0.5,
                         run_dir: str | None = None, keep_rounds: bool = False) -> DataFrame:
    """``rounds`` rounds with no convergence test; messages are taken as given.

    Every round's state is written as a Parquet version under ``run_dir`` (a
    new folder under the checkpoint root by default); version 0 is the
    starting state. This cuts the lineage each round and makes the run
    resumable: called again with the same ``run_dir`` it continues from the
    newest complete version, and a version cut off mid-write is ignored. A
    ``run_dir`` of a run with another state or damping is refused. Unless
    ``keep_rounds`` is set, versions this call wrote are removed once
    superseded. The input is never modified.
    """
    run, current = _run_rounds(state, rounds, damping, run_dir, keep_rounds)
    return run.cells(current)


def exemplars_after(state: DataFrame, rounds: int = 10, damping: float = 0.5) -> DataFrame:
    """``i, exemplar`` after ``rounds`` rounds: :func:`assign_exemplars` without the final state's cells."""
    run, current = _run_rounds(state, rounds, damping)
    return run.exemplars(current)


def _run_rounds(state: DataFrame, rounds: int, damping: float, run_dir: str | None = None,
                keep_rounds: bool = False) -> tuple[Rounds, DataFrame]:
    spark = state.sparkSession
    given = run_dir is not None
    run_dir = run_dir or work_folder(spark, "affinity")
    if given:
        _check_inputs(state, damping, run_dir)
    run = Rounds(state, damping)
    done = [v for v in snapshots.complete_versions(spark, run_dir) if v <= rounds]
    written: list[int] = []
    if done:
        t = done[-1]
        current = spark.read.parquet(snapshots.version_path(run_dir, t))
    else:
        t = 0
        current = snapshots.commit(run.start(state), run_dir, 0)
        written.append(0)
    while t < rounds:
        t += 1
        current = snapshots.commit(run.next(current), run_dir, t)
        if not keep_rounds:
            for v in written:
                snapshots.drop_version(spark, run_dir, v)
            written = []
        written.append(t)
    return run, current


def assign_exemplars(state: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Per row ``i``: the ``k`` with the largest ``a + r``; the lowest ``k`` wins a tie.

    Two hash aggregates: the best value per row, then the lowest column reaching it.
    """
    v = F.col("a") + F.col("r")
    best = state.groupBy("i").agg(F.max(v).alias("_best"))
    return (state.join(_side(best, n_rows, 16), "i")
            .groupBy("i").agg(F.min(F.when(v == F.col("_best"), F.col("k"))).alias("exemplar")))


def refine_exemplars(state: DataFrame, assigned: DataFrame) -> DataFrame:
    """``i, first_exemplar, exemplar``: every exemplar stands for itself, every other point goes to its most similar one.

    ``assigned`` (``i, exemplar``) is an assignment of the points of ``state``, in which an exemplar may point elsewhere. The
    final exemplars are the points that name themselves, or all that are named if none does; of equally
    similar ones the lowest counts. Refining the result again changes nothing.
    """
    assigned = materialize(assigned, "assigned-points")
    final = assigned.where("i = exemplar").select(F.col("i").alias("k"))
    n_final = final.count()
    if not n_final:
        final = assigned.select(F.col("exemplar").alias("k")).distinct()
        n_final = final.count()
    near = (state.select("i", "k", "s").join(broadcast_if_few(final, n_final, 8), "k", "left_semi")
            .groupBy("i").agg(F.max(F.struct("s", (-F.col("k")).alias("k"))).alias("_best")))
    own = final.select(F.col("k").alias("i"), F.lit(True).alias("_own"))
    return (assigned.join(near, "i", "left").join(broadcast_if_few(own, n_final, 8), "i", "left")
            .select("i", F.col("exemplar").alias("first_exemplar"), F.when(F.col("_own"), F.col("i")).otherwise(-F.col("_best.k")).alias("exemplar")))


def preference_sweep(state: DataFrame, preferences: dict[float, float], rounds: int = 50, damping: float = 0.5) -> DataFrame:
    """``factor, preference, n_clusters, n_singletons, largest`` for each ``{factor: preference}``.

    The state's similarities are propagated from zero messages with each preference
    on the diagonal. All preferences run together, as separate parts of one state.
    """
    parts = F.array(*(F.struct(F.lit(n).alias("part"), F.lit(float(f)).alias("factor"), F.lit(float(preferences[f])).alias("preference"))
                      for n, f in enumerate(sorted(preferences))))
    points = materialize(consecutive_index(state.select(F.col("i").alias("point")).distinct(), [F.col("point")], "place"), "points")
    n_points = points.count()
    row, column = (broadcast_if_few(points.select(F.col("point").alias(c), F.col("place").alias(f"_{c}")), n_points, 16) for c in "ik")
    numbered = state.select("i", "k", "s").join(row, "i").join(column, "k")
    value = F.when(F.col("i") == F.col("k"), F.col("preference")).otherwise(F.col("s"))
    copies = numbered.select("*", F.inline(parts)).select(                       # one copy for each preference
        *((F.col(f"_{c}") + F.col("part") * n_points).alias(c) for c in "ik"), value.alias("s"), F.lit(0.0).alias("a"), F.lit(0.0).alias("r"))
    named = exemplars_after(copies, rounds, damping)
    sizes = named.groupBy("exemplar").agg(F.count(F.lit(1)).alias("size"))
    part = F.get(parts, F.floor(F.col("exemplar") / max(n_points, 1)).cast("int"))
    return sizes.select("size", part.alias("_part")).select("size", "_part.*").groupBy("factor", "preference").agg(
        F.count(F.lit(1)).alias("n_clusters"), F.count_if(F.col("size") == 1).alias("n_singletons"), F.max("size").alias("largest"))


def run_until_stable(state: DataFrame, stable: int = 10, max_rounds: int = 200,
                     damping: float = 0.5) -> tuple[DataFrame, int]:
    """Run rounds until the assignment has stayed the same for ``stable`` rounds.

    Stops after the first round R whose assignment equals those of the
    ``stable`` rounds before it, or at ``max_rounds``. After each round one job
    compares the assignments of the new and the previous state (N rows each,
    joined on the row); no assignment leaves the cluster. Round states are
    Parquet versions in a new folder under the checkpoint root.
    """
    spark = state.sparkSession
    run_dir = work_folder(spark, "affinity")
    run = Rounds(state, damping)
    previous = snapshots.commit(run.start(state), run_dir, 0)
    unchanged = 0
    rounds = 0
    while rounds < max_rounds:
        current = snapshots.commit(run.next(previous), run_dir, rounds + 1)
        rounds += 1
        if rounds > 1:
            before = run.exemplars(previous).withColumnRenamed("exemplar", "_before")
            now = run.exemplars(current)
            changed = (now.join(before, "i", "full")
                       .where(~F.col("exemplar").eqNullSafe(F.col("_before"))).limit(1).count())
            unchanged = 0 if changed else unchanged + 1
        if rounds > 1:
            snapshots.drop_version(spark, run_dir, rounds - 2)
        previous = current
        if unchanged >= stable:
            break
    return run.cells(previous), rounds
