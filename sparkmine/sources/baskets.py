"""Basket lines: one shopping basket per line, items separated by single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import strip_final_cr


def basket_items(line) -> "F.Column":
    """Distinct non-empty items of a line, sorted in binary string order.

    Only the space separates items: a tab belongs to the item, and empty
    strings from doubled, leading or trailing spaces are dropped.
    """
    return F.array_sort(F.array_distinct(F.array_remove(F.split(strip_final_cr(line), " ", -1), "")))


def read_baskets(basket_lines: DataFrame, id_col: str = "basket_no", line_col: str = "line") -> DataFrame:
    """``basket_id, items`` for every line; blank lines give an empty basket that still counts."""
    return basket_lines.select(
        F.col(id_col).alias("basket_id"),
        F.coalesce(basket_items(F.col(line_col)), F.array().cast("array<string>")).alias("items"),
    )


def read_basket_files(spark: SparkSession, path: str) -> DataFrame:
    """Basket text files: every line is a basket, its position the basket id."""
    from sparkmine.sources.files import read_text_lines
    return read_baskets(read_text_lines(spark, path).select(F.col("ordinal").alias("basket_no"), "line"))
