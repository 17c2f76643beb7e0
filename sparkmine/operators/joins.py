"""Lookup joins: latest row per key, many-to-one enrichment and its reports.

The lookup side is reduced to one row per key before the join, so a repeated
key never multiplies facts. It is broadcast only after a measured size check;
a large lookup stays a shuffle join, where adaptive execution splits the
partitions of hot fact keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.sizing import broadcast_if_small
from sparkmine.functions.text import is_integer_text


def last_per_key(df: DataFrame, key: str, order: str, value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` (the last in file order).

    A single grouped ``max`` over a struct led by ``order`` picks the winner,
    so the aggregate combines map-side and a hot key costs one row per task.
    """
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in value_cols])).alias("_best")
    return df.groupBy(key).agg(best).select(
        key, F.col("_best._o").alias(order), *[F.col(f"_best.{c}").alias(c) for c in value_cols]
    )


def current_payloads(lookup: DataFrame) -> DataFrame:
    """``product_id, ordinal, payload``: each key's highest-ordinal lookup line."""
    return last_per_key(lookup, "product_id", "ordinal", ["payload"])


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str = "product_id",
                lookup_cols: list[str] | None = None,
                variable_cols: list[str] | None = None) -> DataFrame:
    """Inner many-to-one join of ``facts`` to a lookup that is unique on ``on``.

    Keys compare exactly. Unmatched facts are dropped; repeated facts all stay.
    """
    cols = lookup_cols or [c for c in lookup.columns if c != on]
    side = lookup.select(on, *cols)
    side = broadcast_if_small(side, variable_cols if variable_cols is not None else [on] + cols)
    return facts.join(side, on, "inner")


def unmatched_facts(facts: DataFrame, keys: DataFrame, on: str = "product_id") -> DataFrame:
    """Facts whose key equals no lookup key (the rows an inner lookup join drops)."""
    side = broadcast_if_small(keys.select(on).distinct(), [on])
    return facts.join(side, on, "left_anti")


def key_conflicts(lookup: DataFrame) -> DataFrame:
    """Keys on two or more lookup lines, with line and payload counts and the winner."""
    return (
        lookup.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("payload").alias("n_payloads"),
            F.max(F.struct("ordinal", "payload")).alias("_w"),
        )
        .where(F.col("n_lines") >= 2)
        .select("product_id", "n_lines", "n_payloads",
                F.col("_w.ordinal").alias("winning_ordinal"), F.col("_w.payload").alias("winning_payload"))
    )


def enriched_line(f0: Column, f1: Column, product_id: Column, payload: Column, f3: Column) -> Column:
    """``f0 f1 product_id payload f3``: the payload sits before the last fact field."""
    return F.concat_ws(" ", f0, f1, product_id, payload, f3)


def daily_quantities(joined: DataFrame) -> DataFrame:
    """Per product and order date: joined lines, summed integer quantities, bad quantities.

    Only quantities written as an optional '-' and digits that fit 64 bits add to
    the total; all others count as bad, so that none is lost unseen. A total that
    does not fit 64 bits itself is null.
    """
    quantity = F.when(is_integer_text(F.col("f3")), F.col("f3").try_cast("bigint"))
    return joined.groupBy("product_id", F.col("f1").alias("order_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(quantity.cast("decimal(19,0)")), F.lit(0)).try_cast("bigint").alias("total_qty"),
        F.count_if(quantity.isNull()).alias("n_bad_qty"),
    )
