"""Price curve lines: one series of prices per line, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import DECIMAL_PATTERN, strip_final_cr
from sparkmine.sources.orders import Parsed

_NUMBER = f"^{DECIMAL_PATTERN}$"


def read_series(price_lines: DataFrame, length: int = 30, id_col: str = "series_no",
                line_col: str = "line") -> Parsed:
    """Parse and validate price lines into ``series_id, values``.

    One final CR and the spaces at both ends are removed and the line is split
    on runs of spaces. The first failing rule gives the rejection reason:
    'blank' (no field), 'not_number' (a field that is not a finite decimal),
    'length' (other than ``length`` fields), 'zero_base' (first price 0).
    Exact copies of another line stay separate series.
    """
    clean = F.regexp_replace(strip_final_cr(F.col(line_col)), r"^ +| +\z", "")
    fields = F.split(clean, " +", -1)
    src = price_lines.select(F.col(id_col).alias("series_id"), F.col(line_col).alias("line"),
                             F.when(clean == "", F.array().cast("array<string>"))
                             .otherwise(fields).alias("_f"))
    numbers = F.transform("_f", lambda f: f.try_cast("double"))
    src = src.withColumn("_v", numbers)
    bad_number = F.exists("_f", lambda f: ~f.rlike(_NUMBER)) | F.exists(
        "_v", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    reason = (F.when(F.col("line").isNull() | (F.size("_f") == 0), F.lit("blank"))
              .when(bad_number, F.lit("not_number"))
              .when(F.size("_f") != length, F.lit("length"))
              .when(F.get("_v", 0) == 0, F.lit("zero_base")))
    parsed = src.withColumn("reason", reason)
    rows = parsed.where(F.col("reason").isNull()).select("series_id", F.col("_v").alias("values"))
    rejected = parsed.where(F.col("reason").isNotNull()).select("series_id", "reason", "line")
    return Parsed(rows, rejected)


def read_series_files(spark: SparkSession, path: str, length: int = 30) -> Parsed:
    """Price text files: a line's position over all files is its series id."""
    from sparkmine.sources.files import read_text_lines
    lines = read_text_lines(spark, path).select(F.col("ordinal").alias("series_no"), "line")
    return read_series(lines, length)
