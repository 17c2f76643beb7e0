"""Price-curve similarity and clustering jobs over a folder of tables.

Tables: ``price_lines`` (``series_no, line``: 30 prices per line),
``assignment_lines`` (``line_no, line``: ``member exemplar``),
``affinity_lines`` (``line_no, line``: a saved ``i@a#s#r ...`` state) and the
shared ``events`` table for clustering users by their first values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.ranking import consecutive_index, exact_median
from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.operators import affinity as ap
from sparkmine.operators import clusters as cl
from sparkmine.operators import series as ser
from sparkmine.operators.all_pairs_clusters import cluster_all_pairs
from sparkmine.operators.sampled_clusters import cluster_by_sample
from sparkmine.sources.affinity import (read_affinity_state, read_affinity_state_files, read_assignment_files, read_assignments,
                                        state_lines, validate_affinity_state, write_affinity_state)
from sparkmine.sources.files import load_table
from sparkmine.sources.orders import read_facts, read_lookup
from sparkmine.sources.snapshots import refuse_same_path
from sparkmine.sources.series import read_series, read_series_files
from sparkmine.session import cut_lineage, materialize, work_folder

SERIES_LENGTH = 30


# ---------------------------------------------------------------- series

def valid_series(spark: SparkSession, tables_dir: str, length: int = SERIES_LENGTH):
    return read_series(load_table(spark, tables_dir, "price_lines"), length)


def read_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_series(spark, tables_dir).rows


def rebased(spark: SparkSession, tables_dir: str, length: int = SERIES_LENGTH) -> DataFrame:
    return ser.rebase_series(valid_series(spark, tables_dir, length).rows, length, validate=False)


def rebase_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebased(spark, tables_dir)


class SeriesPairs:
    """Rebased series and their pairwise DTW distances, each materialised once."""

    def __init__(self, series: DataFrame):
        self.series = materialize(series, "series")
        self.n = self.series.count()
        self.pairs = materialize(ser.dtw_pairs(self.series, n_series=self.n), "pairs")

    def preference(self, rule: str = "median") -> float:
        return ser.median_preference(self.pairs, self.n, rule)


def dtw_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = rebased(spark, tables_dir)
    return ser.dtw_pairs(r)


def median_preference_job(spark: SparkSession, tables_dir: str, rule: str = "median") -> DataFrame:
    sp = SeriesPairs(rebased(spark, tables_dir))
    pref = sp.preference(rule)
    return sp.pairs.limit(1).select(F.lit(pref).alias("preference"))


def approx_median_preference_job(spark: SparkSession, tables_dir: str, error: float = 0.001) -> DataFrame:
    return ser.approx_median_preference(ser.dtw_pairs(rebased(spark, tables_dir)), error)


def similarity_matrix_job(spark: SparkSession, tables_dir: str, preference: float | None = None) -> DataFrame:
    sp = SeriesPairs(rebased(spark, tables_dir))
    pref = sp.preference() if preference is None else preference
    return ser.similarity_matrix(sp.pairs, sp.series, pref)


def dtw_top_neighbors_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ser.top_neighbors(rebased(spark, tables_dir), k)


def nearest_exemplar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = rebased(spark, tables_dir)
    assigned = assignments(spark, tables_dir)
    ex_ids = assigned.select(F.col("exemplar_id").alias("series_id")).distinct()
    exemplars = series.join(ex_ids, "series_id", "left_semi")
    near = ser.nearest_exemplar(series, exemplars)
    own = assigned.groupBy("series_id").agg(F.max("exemplar_id").alias("assigned_id"))
    return near.join(own, "series_id", "left").select(
        "series_id", "nearest_id", "distance", "assigned_id",
        F.when(F.col("assigned_id").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("nearest_id") == F.col("assigned_id")).alias("agrees"))


# ---------------------------------------------------------------- clustering pipelines

def cluster_rebased(series: DataFrame, rounds: int = 10, damping: float = 0.5,
                    preference: float | None = None) -> DataFrame:
    """Rebased series to ``series_id, exemplar_id`` via DTW similarities and
    affinity propagation from zero messages."""
    return cluster_all_pairs(series, rounds, damping, preference)


def cluster_series_job(spark: SparkSession, tables_dir: str, rounds: int = 10, damping: float = 0.5,
                       preference: float | None = None) -> DataFrame:
    return cluster_rebased(rebased(spark, tables_dir), rounds, damping, preference)


def cluster_price_series_job(spark: SparkSession, tables_dir: str, rounds: int = 10,
                             preference: float | None = None) -> DataFrame:
    out = cluster_rebased(rebased(spark, tables_dir), rounds, 0.5, preference)
    return out.select("series_id", "exemplar_id",
                      F.concat_ws(" ", F.col("series_id").cast("string"),
                                  F.col("exemplar_id").cast("string")).alias("export_line"))


def run_cluster_price_series(spark: SparkSession, input_path: str, output: str, rounds: int = 10,
                             preference: float | None = None, length: int = SERIES_LENGTH) -> DataFrame:
    """Cluster price text files and write ``member exemplar`` lines, replacing earlier output.

    A line's position is its series id. Rejected lines go to ``<output>.rejected``.
    """
    refuse_same_path(spark, input_path, output)
    parsed = read_series_files(spark, input_path, length)
    out = cluster_rebased(ser.rebase_series(parsed.rows, length, validate=False), rounds, 0.5, preference)
    out = out.select("series_id", "exemplar_id",
                     F.concat_ws(" ", F.col("series_id").cast("string"),
                                 F.col("exemplar_id").cast("string")).alias("export_line"))
    out = cut_lineage(out)
    out.orderBy("series_id").select(F.col("export_line").alias("value")).write.mode("overwrite").text(output)
    parsed.rejected.write.mode("overwrite").parquet(output.rstrip("/") + ".rejected")
    return out


def cluster_many_series_job(spark: SparkSession, tables_dir: str, preference: float | None = None) -> DataFrame:
    """Cluster the price curves without comparing every pair."""
    return cluster_by_sample(rebased(spark, tables_dir), preference).drop("n_compared")


def run_cluster_many_series(spark: SparkSession, input_path: str, output: str, preference: float | None = None,
                            length: int = SERIES_LENGTH) -> DataFrame:
    """Cluster price text files too large to compare every pair, and write ``member exemplar`` lines,
    replacing earlier output. A line's position is its series id. Rejected lines go to ``<output>.rejected``.
    """
    refuse_same_path(spark, input_path, output)
    parsed = read_series_files(spark, input_path, length)
    found = materialize(cluster_by_sample(ser.rebase_series(parsed.rows, length, validate=False), preference), "clusters")
    line = F.concat_ws(" ", F.col("series_id").cast("string"), F.col("exemplar_id").cast("string"))
    found.orderBy("series_id").select(line.alias("value")).write.mode("overwrite").text(output)
    parsed.rejected.write.mode("overwrite").parquet(output.rstrip("/") + ".rejected")
    return found


def user_series(events: DataFrame, length: int = 8) -> DataFrame:
    """Per user, the values of the first ``length`` events by ``(ts, event_id)``, those without a time first.

    Users with fewer events, or whose values hold a null, NaN or infinite one or
    start with zero, are left out. ``row_number() <= length`` keeps only the first events
    of each user per partition before the shuffle, so a very active user costs
    no more than any other.
    """
    w = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("ts"), F.asc_nulls_first("event_id"))
    first = (events.where(F.col("user_id").isNotNull())
             .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= length))
    grouped = first.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("_n", "value"))).alias("_v"), F.count(F.lit(1)).alias("_c"))
    values = F.transform("_v", lambda x: x["value"])
    return (grouped.where(F.col("_c") == length)
            .select(F.col("user_id").alias("series_id"), values.alias("values"))
            .where(~F.exists("values", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & (F.col("values")[0] != 0)))


def cluster_user_series_job(spark: SparkSession, tables_dir: str, length: int = 8, rounds: int = 10,
                            damping: float = 0.5) -> DataFrame:
    raw = user_series(load_table(spark, tables_dir, "events"), length)
    out = cluster_rebased(ser.rebase_series(raw, length, validate=False), rounds, damping)
    return out.select(F.col("series_id").alias("user_id"), F.col("exemplar_id").alias("exemplar_user_id"))


def similarity_state(series_rows: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Valid series to the saved-state cells: ``i, k`` number the series
    0..N-1 by ascending series id; ``s`` is ``-distance`` with the true median
    on the diagonal; messages are zero."""
    sp = SeriesPairs(ser.rebase_series(series_rows, length, validate=False))
    pref = sp.preference()
    cells = ser.similarity_matrix(sp.pairs, sp.series, pref)
    index = consecutive_index(sp.series.select("series_id"), [F.col("series_id").asc()], "pos")
    index = broadcast_if_few(index, sp.n, 16)
    left = index.select(F.col("series_id").alias("i"), F.col("pos").alias("_pi"))
    right = index.select(F.col("series_id").alias("k"), F.col("pos").alias("_pk"))
    return (cells.join(left, "i").join(right, "k")
            .select(F.col("_pi").alias("i"), F.col("_pk").alias("k"),
                    F.col("i").alias("series_i"), F.col("k").alias("series_k"), "s", "a", "r"))


def build_similarity_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity_state(valid_series(spark, tables_dir).rows)


def run_build_similarity_state(spark: SparkSession, input_path: str, state_path: str,
                               length: int = SERIES_LENGTH) -> DataFrame:
    """Price text files to a saved clustering state, replacing earlier output.

    Rejected lines go to ``<state_path>.rejected``.
    """
    parsed = read_series_files(spark, input_path, length)
    cells = cut_lineage(similarity_state(parsed.rows, length))
    write_affinity_state(cells, state_path)
    parsed.rejected.write.mode("overwrite").parquet(state_path.rstrip("/") + ".rejected")
    return cells


# ---------------------------------------------------------------- saved state

def state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_affinity_state(load_table(spark, tables_dir, "affinity_lines"))


def read_affinity_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state(spark, tables_dir)


def validate_affinity_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_affinity_state(load_table(spark, tables_dir, "affinity_lines"))


def write_affinity_state_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    path = path or work_folder(spark, "state")
    write_affinity_state(state(spark, tables_dir), path)
    return state_lines(read_affinity_state_files(spark, path))


def row_top2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.row_top2(state(spark, tables_dir))


def update_responsibility_job(spark: SparkSession, tables_dir: str, damping: float = 0.5) -> DataFrame:
    return ap.update_responsibility(state(spark, tables_dir), damping).select(*ap.STATE_COLS)


def column_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.column_evidence(state(spark, tables_dir))


def update_availability_job(spark: SparkSession, tables_dir: str, damping: float = 0.5) -> DataFrame:
    return ap.update_availability(state(spark, tables_dir), damping).select(*ap.STATE_COLS)


def affinity_propagation_job(spark: SparkSession, tables_dir: str, rounds: int = 10,
                             damping: float = 0.5) -> DataFrame:
    return ap.affinity_propagation(state(spark, tables_dir), rounds, damping)


def assign_exemplars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.assign_exemplars(state(spark, tables_dir))


def affinity_until_stable_job(spark: SparkSession, tables_dir: str, stable: int = 10, max_rounds: int = 200,
                              damping: float = 0.5) -> DataFrame:
    final, rounds = ap.run_until_stable(state(spark, tables_dir), stable, max_rounds, damping)
    return ap.assign_exemplars(final).select(
        "i", "exemplar", F.lit(rounds).cast("int").alias("rounds"),
        F.lit(rounds < max_rounds).alias("converged"))


def run_rounds_resumable(start: DataFrame, run_dir: str, rounds: int, damping: float = 0.5) -> DataFrame:
    """Affinity propagation that keeps the whole state of every round under ``run_dir``.

    Round ``t`` is stored as version ``t``; only versions whose write completed
    count. A restart continues from the newest complete round, so stopping
    after any round (or during one) and rerunning gives the same final state as
    an uninterrupted run. The input is never modified.
    """
    return ap.affinity_propagation(start, rounds, damping, run_dir=run_dir, keep_rounds=True)


def resume_affinity_rounds_job(spark: SparkSession, tables_dir: str, rounds: int = 10,
                               run_dir: str | None = None) -> DataFrame:
    return run_rounds_resumable(state(spark, tables_dir), run_dir or work_folder(spark, "rounds"), rounds)


def run_affinity_rounds_job(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    final = ap.affinity_propagation(state(spark, tables_dir), rounds)
    return _assignment_lines(ap.assign_exemplars(final))


def refine_clusters_job(spark: SparkSession, tables_dir: str, rounds: int = 10, damping: float = 0.5) -> DataFrame:
    """Cluster a saved state, then let every exemplar stand for itself."""
    given = state(spark, tables_dir)
    return ap.refine_exemplars(given, ap.exemplars_after(given, rounds, damping))


def run_refine_clusters(spark: SparkSession, rounds: int, state_dir: str, result_dir: str, damping: float = 0.5) -> DataFrame:
    """Run rounds on a saved state folder, refine the clusters and write ``i exemplar`` lines to
    ``result_dir``, replacing earlier output. The state folder is only read."""
    refuse_same_path(spark, state_dir, result_dir)
    given = read_affinity_state_files(spark, state_dir)
    refined = materialize(ap.refine_exemplars(given, ap.exemplars_after(given, rounds, damping)), "refined-clusters")
    _assignment_lines(refined).orderBy("i").select(F.col("export_line").alias("value")).write.mode("overwrite").text(result_dir)
    return refined


def preference_sweep_job(spark: SparkSession, tables_dir: str, factors: tuple[float, ...] = (0.5, 1.0, 2.0, 4.0), rounds: int = 50,
                         damping: float = 0.5) -> DataFrame:
    """How many clusters a saved state's similarities give at multiples of their median as the preference."""
    given = state(spark, tables_dir)
    median = exact_median(given.where("i <> k"), "s")
    return ap.preference_sweep(given, {f: f * median for f in factors}, rounds, damping)


def _assignment_lines(assigned: DataFrame) -> DataFrame:
    return assigned.select("i", "exemplar", F.concat_ws(" ", F.col("i").cast("string"),
                                                        F.col("exemplar").cast("string")).alias("export_line"))


def run_affinity_rounds(spark: SparkSession, rounds: int, state_dir: str, result_dir: str,
                        damping: float = 0.5) -> DataFrame:
    """Run ``rounds`` rounds on a saved state folder and export the assignment.

    Writes the final state to ``<result_dir>/state`` and ``i exemplar`` lines to
    ``<result_dir>/assignments``, replacing earlier output. The input state
    folder is only read.
    """
    refuse_same_path(spark, state_dir, result_dir.rstrip("/") + "/state")
    final = ap.affinity_propagation(read_affinity_state_files(spark, state_dir), rounds, damping)
    write_affinity_state(final, result_dir.rstrip("/") + "/state")
    out = _assignment_lines(ap.assign_exemplars(final))
    out.orderBy("i").select(F.col("export_line").alias("value")).write.mode("overwrite").text(
        result_dir.rstrip("/") + "/assignments")
    return out


# ---------------------------------------------------------------- clustering reports

def assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_assignments(load_table(spark, tables_dir, "assignment_lines"))


def read_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assignments(spark, tables_dir)


def cluster_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_members(assignments(spark, tables_dir))


def cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_summary(assignments(spark, tables_dir))


def cluster_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_curves(assignments(spark, tables_dir), rebased(spark, tables_dir))


def cluster_mean_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_mean_curves(cl.cluster_curves(assignments(spark, tables_dir), rebased(spark, tables_dir)))


def stray_exemplars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.stray_exemplars(assignments(spark, tables_dir))


def cluster_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_report(assignments(spark, tables_dir), rebased(spark, tables_dir))


def cluster_sizes_and_curves(assigned: DataFrame, series: DataFrame) -> DataFrame:
    """``exemplar_id, size, members, n_curves``: per cluster its members and how many of them have a curve."""
    known = assigned.join(series.select("series_id", F.lit(1).alias("_curve")), "series_id", "left")
    return known.groupBy("exemplar_id").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list("series_id")).alias("members"), F.count("_curve").alias("n_curves"))


def report_cluster_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_sizes_and_curves(assignments(spark, tables_dir), rebased(spark, tables_dir))


def run_report_cluster_files(spark: SparkSession, prices: str, result: str, output: str, length: int = SERIES_LENGTH) -> DataFrame:
    """Report a clustering from its price file and its result file of ``member exemplar`` lines.

    Writes the tables ``clusters``, ``curves`` (each member's rebased curve by day),
    ``summary`` (numbers of clusters and of one-member clusters) and ``rejected``
    (price lines that cannot be used, with the reason) under ``output``, which must not exist.
    """
    parsed = read_series_files(spark, prices, length)
    curves = ser.rebase_series(parsed.rows, length, validate=False)
    assigned = materialize(read_assignment_files(spark, result), "assignments")
    clusters = cluster_sizes_and_curves(assigned, curves)
    for name, table in (("clusters", clusters), ("curves", cl.cluster_curves(assigned, curves)),
                        ("summary", cl.cluster_summary(assigned)), ("rejected", parsed.rejected)):
        table.write.parquet(f"{output.rstrip('/')}/{name}")
    return spark.read.parquet(f"{output.rstrip('/')}/clusters")


def cluster_stability_job(spark: SparkSession, tables_dir: str, counts: tuple[int, ...] = (10, 20, 50, 100),
                          damping: float = 0.5) -> DataFrame:
    """How many points change exemplar between each two neighbouring round counts."""
    current, done, before, rows = state(spark, tables_dir), 0, None, []
    for rounds in sorted(set(counts)):
        current = ap.affinity_propagation(current, rounds - done, damping)
        now = materialize(ap.assign_exemplars(current), "exemplars")
        if before is not None:
            both = now.join(before.withColumnRenamed("exemplar", "before"), "i")
            rows.append(both.agg(F.lit(done).alias("rounds_from"), F.lit(rounds).alias("rounds_to"), F.count(F.lit(1)).alias("n_points"),
                                 F.count_if(F.col("exemplar") != F.col("before")).alias("n_changed")))
        done, before = rounds, now
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- quarantine

def rejected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line the fact, lookup and price readers reject, with source and reason."""
    facts = read_facts(load_table(spark, tables_dir, "order_lines")).rejected.select(
        F.lit("order_lines").alias("source"), F.col("line_id").alias("line_no"), "reason", "line")
    lookup = read_lookup(load_table(spark, tables_dir, "product_lines")).rejected.select(
        F.lit("product_lines").alias("source"), F.col("ordinal").alias("line_no"), "reason", "line")
    prices = valid_series(spark, tables_dir).rejected.select(
        F.lit("price_lines").alias("source"), F.col("series_id").alias("line_no"), "reason", "line")
    return facts.unionByName(lookup).unionByName(prices)


# ---------------------------------------------------------------- SQL statements of the same results

_SERIES_SQL = r"""
pc AS (SELECT series_no, line,
              regexp_replace(regexp_replace(line, '\r$', ''), '^ +| +$', '', 'g') AS t FROM price_lines),
pf AS (SELECT *, CASE WHEN t = '' OR t IS NULL THEN []::VARCHAR[] ELSE regexp_split_to_array(t, ' +') END AS f
       FROM pc),
pv AS (SELECT *, list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS v FROM pf),
pr AS (SELECT *, CASE
          WHEN line IS NULL OR len(f) = 0 THEN 'blank'
          WHEN len(list_filter(f, lambda x: NOT regexp_full_match(x,
                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0
               OR len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'not_number'
          WHEN len(f) <> 30 THEN 'length'
          WHEN v[1] = 0 THEN 'zero_base' END AS reason FROM pv),
series AS (SELECT series_no AS series_id, v AS values FROM pr WHERE reason IS NULL),
rebased AS (SELECT series_id, list_transform(values, lambda x: (x - values[1]) / values[1]) AS values FROM series),
al AS (SELECT line_no, regexp_replace(line, '\r$', '') AS t FROM assignment_lines),
assignments AS (SELECT split_part(t, ' ', 1)::BIGINT AS series_id, split_part(t, ' ', 2)::BIGINT AS exemplar_id
                FROM al)"""

READ_SERIES_SQL = f"WITH {_SERIES_SQL} SELECT * FROM series"
REBASE_SERIES_SQL = f"WITH {_SERIES_SQL} SELECT * FROM rebased"
READ_ASSIGNMENTS_SQL = f"WITH {_SERIES_SQL} SELECT * FROM assignments"
CLUSTER_MEMBERS_SQL = f"""WITH {_SERIES_SQL}
SELECT exemplar_id, list(series_id ORDER BY series_id) AS members, count(*)::BIGINT AS size
FROM assignments GROUP BY exemplar_id"""
CLUSTER_SUMMARY_SQL = f"""WITH {_SERIES_SQL},
sizes AS (SELECT exemplar_id, count(*) AS size FROM assignments GROUP BY exemplar_id)
SELECT count(*)::BIGINT AS n_clusters, count(*) FILTER (WHERE size = 1)::BIGINT AS n_singletons,
       coalesce(sum(size), 0)::BIGINT AS n_members, coalesce(max(size), 0)::BIGINT AS largest FROM sizes"""
CLUSTER_CURVES_SQL = f"""WITH {_SERIES_SQL},
j AS (SELECT a.exemplar_id, a.series_id, r.values FROM assignments a JOIN rebased r USING (series_id))
SELECT exemplar_id, series_id, (unnest(range(len(values))))::INTEGER AS t, unnest(values) AS pct_change FROM j"""
CLUSTER_MEAN_CURVES_SQL = f"""WITH {_SERIES_SQL},
j AS (SELECT a.exemplar_id, a.series_id, r.values FROM assignments a JOIN rebased r USING (series_id)),
c AS (SELECT exemplar_id, series_id, (unnest(range(len(values))))::INTEGER AS t, unnest(values) AS p FROM j)
SELECT exemplar_id, t, count(*)::BIGINT AS n_members, avg(p) AS mean_pct, min(p) AS min_pct, max(p) AS max_pct
FROM c GROUP BY exemplar_id, t"""
CLUSTER_REPORT_SQL = f"""WITH {_SERIES_SQL},
sizes AS (SELECT exemplar_id, count(*)::BIGINT AS cluster_size FROM assignments GROUP BY exemplar_id),
j AS (SELECT a.exemplar_id, a.series_id, r.values FROM assignments a JOIN rebased r USING (series_id)),
c AS (SELECT exemplar_id, series_id, (unnest(range(len(values))))::INTEGER AS t, unnest(values) AS p FROM j)
SELECT c.series_id, c.t, c.exemplar_id, c.p AS pct_change, s.cluster_size, c.series_id = c.exemplar_id AS is_exemplar
FROM c JOIN sizes s USING (exemplar_id)"""
STRAY_EXEMPLARS_SQL = f"""WITH {_SERIES_SQL},
counts AS (SELECT exemplar_id, count(*)::BIGINT AS n_members FROM assignments GROUP BY exemplar_id),
own AS (SELECT series_id, max(exemplar_id) AS own_exemplar,
               count(*) FILTER (WHERE exemplar_id = series_id) AS self_lines FROM assignments GROUP BY series_id)
SELECT c.exemplar_id, o.own_exemplar, c.n_members FROM counts c LEFT JOIN own o ON o.series_id = c.exemplar_id
WHERE o.series_id IS NULL OR o.self_lines = 0"""

_STATE_SQL = r"""
sl AS (SELECT line_no, regexp_replace(line, '\r$', '') AS t FROM affinity_lines),
sc AS (SELECT split_part(t, '@', 1)::BIGINT AS i, string_split(split_part(t, '@', 2), ' ') AS cells FROM sl),
su AS (SELECT i, unnest(range(len(cells)))::BIGINT AS k, unnest(cells) AS cell FROM sc),
st AS (SELECT i, k, split_part(cell, '#', 1)::DOUBLE AS a, split_part(cell, '#', 2)::DOUBLE AS s,
              split_part(cell, '#', 3)::DOUBLE AS r FROM su),
t1 AS (SELECT i, max(a + s) AS max1 FROM st GROUP BY i),
am AS (SELECT st.i, min(k) AS argmax FROM st JOIN t1 USING (i) WHERE a + s = max1 GROUP BY st.i),
m2 AS (SELECT st.i, max(a + s) AS max2 FROM st JOIN am USING (i) WHERE k <> argmax GROUP BY st.i),
top2 AS (SELECT t1.i, max1, coalesce(max2, 0) AS max2, argmax FROM t1 JOIN am USING (i) LEFT JOIN m2 USING (i)),
ev AS (SELECT k, sum(greatest(r, 0)) AS pos_sum, max(CASE WHEN i = k THEN r END) AS diag FROM st GROUP BY k)"""

READ_AFFINITY_STATE_SQL = f"WITH {_STATE_SQL} SELECT i, k, a, s, r FROM st"
ROW_TOP2_SQL = f"WITH {_STATE_SQL} SELECT * FROM top2"
COLUMN_EVIDENCE_SQL = f"WITH {_STATE_SQL} SELECT * FROM ev"
UPDATE_RESPONSIBILITY_SQL = f"""WITH {_STATE_SQL}
SELECT st.i, st.k, s, a, 0.5 * r + 0.5 * (s - CASE WHEN k = argmax THEN max2 ELSE max1 END) AS r
FROM st JOIN top2 USING (i)"""
UPDATE_AVAILABILITY_SQL = f"""WITH {_STATE_SQL}
SELECT st.i, st.k, s,
       0.5 * a + 0.5 * CASE WHEN st.i = st.k THEN pos_sum - greatest(r, 0)
                            ELSE least(0, diag + pos_sum - greatest(r, 0) - greatest(diag, 0)) END AS a, r
FROM st JOIN ev USING (k)"""
ASSIGN_EXEMPLARS_SQL = f"""WITH {_STATE_SQL}
SELECT i, k AS exemplar FROM st QUALIFY row_number() OVER (PARTITION BY i ORDER BY a + r DESC, k) = 1"""

REJECTED_LINES_SQL = rf"""WITH {_SERIES_SQL},
fl AS (SELECT DISTINCT line_id, line FROM order_lines),
fr AS (SELECT 'order_lines' AS source, line_id AS line_no,
              CASE WHEN line IS NULL THEN 'null' ELSE 'short' END AS reason, line FROM fl
       WHERE line IS NULL OR len(string_split(rtrim(regexp_replace(line, '\r$', ''), ' '), ' ')) < 4),
lr AS (SELECT 'product_lines' AS source, ordinal AS line_no, 'no_payload' AS reason, line FROM product_lines
       WHERE strpos(regexp_replace(line, '\r$', ''), ' ') = 0)
SELECT * FROM fr UNION ALL SELECT * FROM lr
UNION ALL SELECT 'price_lines', series_no, reason, line FROM pr WHERE reason IS NOT NULL"""
