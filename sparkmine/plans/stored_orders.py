"""Enriched orders kept as a stored table, to which new product lines are passed on.

The table holds every valid order line, with the payload of its product or null,
partitioned by the hash of the product id. A delivery of product lines changes
only the lines of the products it names, so only their partitions are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.sizing import broadcast_if_small
from sparkmine.operators import joins
from sparkmine.session import materialize
from sparkmine.sources.partitions import bucket_of, newest_partitions, next_version, read_partitions, touched, write_partitions

BUCKETS = 64


def store_orders(store: str, facts: DataFrame, lookup: DataFrame, buckets: int = BUCKETS) -> None:
    """Write parsed facts with the current payload of their product; unmatched ones wait with a null payload."""
    current = joins.current_payloads(lookup).withColumnRenamed("ordinal", "payload_ordinal")
    side = broadcast_if_small(current, ["product_id", "payload"])
    rows = facts.select("line_id", "f0", "f1", "product_id", "f3").join(side, "product_id", "left")
    write_partitions(rows.withColumn("bucket", bucket_of("product_id", buckets)), store, next_version(facts.sparkSession, store))


def refresh_orders(store: str, delivery: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Apply parsed product lines to the stored orders and report every enriched line.

    Returns ``line_id, product_id, payload, old_payload, change``: 'new' for lines that match
    only now, 'changed' where the payload differs, else 'same'. A line of the delivery counts only if its ordinal
    is larger than that of the line in use, so deliveries may be repeated or come late.
    """
    spark = delivery.sparkSession
    new = joins.current_payloads(delivery).select("product_id", F.col("payload").alias("_payload"), F.col("ordinal").alias("_ordinal"))
    new = materialize(new.withColumn("bucket", bucket_of("product_id", buckets)), "delivered-products")
    version, named = next_version(spark, store), touched(new)
    others = [b for b in newest_partitions(spark, store) if b not in named]
    stored = read_partitions(spark, store, named)
    reports = []
    if stored is not None:
        side = broadcast_if_small(new.drop("bucket"), ["product_id", "_payload"])
        newer = F.col("_ordinal") > F.coalesce("payload_ordinal", F.lit(-1 << 63))
        joined = stored.join(side, "product_id", "left").withColumn("_newer", F.coalesce(newer, F.lit(False)))
        change = (F.when(F.col("payload_ordinal").isNull(), "new").when(F.col("payload").eqNullSafe(F.col("_payload")), "same")
                  .otherwise("changed"))
        refreshed = materialize(joined.select(
            "line_id", "f0", "f1", "product_id", "f3", "bucket", F.col("payload").alias("old_payload"), "_newer",
            F.when(F.col("_newer"), F.col("_payload")).otherwise(F.col("payload")).alias("payload"),
            F.when(F.col("_newer"), F.col("_ordinal")).otherwise(F.col("payload_ordinal")).alias("payload_ordinal"),
            F.when(F.col("_newer"), change).otherwise("same").alias("change")), "refreshed-orders")
        moved = refreshed.where("_newer").select("bucket").distinct()
        if not moved.isEmpty():
            rewritten = refreshed.join(F.broadcast(moved), "bucket", "left_semi")       # at most one row a partition
            write_partitions(rewritten.select("line_id", "f0", "f1", "product_id", "f3", "payload", "payload_ordinal", "bucket"), store, version)
        reports.append(refreshed.where(F.col("payload_ordinal").isNotNull()).select("line_id", "product_id", "payload", "old_payload", "change"))
    untouched = read_partitions(spark, store, others)
    if untouched is not None:
        reports.append(untouched.where(F.col("payload_ordinal").isNotNull()).select(
            "line_id", "product_id", "payload", F.col("payload").alias("old_payload"), F.lit("same").alias("change")))
    if not reports:
        return spark.createDataFrame([], "line_id long, product_id string, payload string, old_payload string, change string")
    return reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])


def stored_orders(spark: SparkSession, store: str) -> DataFrame | None:
    """``line_id, f0, f1, product_id, payload, f3`` of every stored order line whose product is known."""
    rows = read_partitions(spark, store)
    return None if rows is None else rows.where(F.col("payload_ordinal").isNotNull()).select(
        "line_id", "f0", "f1", "product_id", "payload", "f3")
