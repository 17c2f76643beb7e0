"""Reports over a clustering (``series_id, exemplar_id``) and the price curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_members(assignments: DataFrame) -> DataFrame:
    """``exemplar_id, members, size``: member ids sorted as numbers, repeats kept."""
    return assignments.groupBy("exemplar_id").agg(
        F.array_sort(F.collect_list("series_id")).alias("members"),
        F.count(F.lit(1)).alias("size"))


def cluster_summary(assignments: DataFrame) -> DataFrame:
    """One row: clusters, one-member clusters, assignment lines, largest cluster."""
    sizes = assignments.groupBy("exemplar_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.count_if(F.col("size") == 1).alias("n_singletons"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest"))


def cluster_curves(assignments: DataFrame, rebased: DataFrame) -> DataFrame:
    """Each member's rebased curve by day: ``exemplar_id, series_id, t, pct_change``.

    Members without a valid series are left out (inner join on ``series_id``).
    """
    return (assignments.join(rebased, "series_id")
            .select("exemplar_id", "series_id", F.posexplode("values").alias("t", "pct_change"))
            .select("exemplar_id", "series_id", F.col("t").cast("int").alias("t"), "pct_change"))


def cluster_mean_curves(curves: DataFrame) -> DataFrame:
    """Per cluster and day: members with a curve, mean, min and max change."""
    return curves.groupBy("exemplar_id", "t").agg(
        F.count(F.lit(1)).alias("n_members"), F.avg("pct_change").alias("mean_pct"),
        F.min("pct_change").alias("min_pct"), F.max("pct_change").alias("max_pct"))


def stray_exemplars(assignments: DataFrame) -> DataFrame:
    """Exemplars whose own line names another exemplar, or that have no line of their own."""
    counts = assignments.groupBy("exemplar_id").agg(F.count(F.lit(1)).alias("n_members"))
    own = assignments.groupBy("series_id").agg(F.max("exemplar_id").alias("own_exemplar"),
                                               F.count_if(F.col("exemplar_id") != F.col("series_id")).alias("_away"),
                                               F.count_if(F.col("exemplar_id") == F.col("series_id")).alias("_self"))
    joined = counts.join(own, counts["exemplar_id"] == own["series_id"], "left")
    return (joined.where(F.col("series_id").isNull() | (F.col("_self") == 0))
            .select("exemplar_id", "own_exemplar", "n_members"))


def cluster_report(assignments: DataFrame, rebased: DataFrame) -> DataFrame:
    """Member curves with cluster size (all assignment lines) and an exemplar flag."""
    sizes = assignments.groupBy("exemplar_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (cluster_curves(assignments, rebased).join(sizes, "exemplar_id")
            .select("series_id", "t", "exemplar_id", "pct_change", "cluster_size",
                    (F.col("series_id") == F.col("exemplar_id")).alias("is_exemplar")))
