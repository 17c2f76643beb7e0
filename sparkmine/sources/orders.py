"""Order fact lines and product lookup lines.

Fact lines are ``f0 f1 product_id f3 [more]`` with single-space separators; a
doubled space makes an empty field and shifts the rest. Lookup lines are
``product_id payload`` where the key is the text before the first space and
the payload the rest, verbatim. Readers return the accepted rows and a
quarantine of rejected lines with a reason; nothing is dropped silently.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import strip_final_cr, trailing_fields_dropped


class Parsed(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def read_facts(order_lines: DataFrame, id_col: str = "line_id", line_col: str = "line",
               keep: tuple[str, ...] = ("source_file", "received_at"),
               dedupe: bool = True) -> Parsed:
    """Parse fact lines into ``line_id, f0, f1, product_id, f3`` plus ``keep`` columns.

    Rows repeating a line id are copies of one line and count once. Reasons:
    'null' for an unreadable (null) line, 'short' for fewer than four fields
    once trailing empty fields are dropped.
    """
    src = order_lines.select(F.col(id_col).alias("line_id"), F.col(line_col).alias("line"),
                             *[F.col(c) for c in keep])
    if dedupe:
        # copies of a line are equal in every column, so a distinct over the
        # selected columns drops them with a hash aggregate (no sort needed)
        src = src.distinct()
    fields = trailing_fields_dropped(strip_final_cr(F.col("line")))
    parsed = src.withColumn("_f", fields).withColumn(
        "reason",
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(F.size("_f") < 4, F.lit("short")),
    )
    rows = parsed.where(F.col("reason").isNull()).select(
        "line_id",
        F.get("_f", 0).alias("f0"), F.get("_f", 1).alias("f1"),
        F.get("_f", 2).alias("product_id"), F.get("_f", 3).alias("f3"),
        *[F.col(c) for c in keep],
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "reason", "line")
    return Parsed(rows, rejected)


def read_lookup(product_lines: DataFrame, ordinal_col: str = "ordinal", line_col: str = "line") -> Parsed:
    """Parse lookup lines into ``ordinal, product_id, payload``.

    One final CR is removed; a line without a space has no payload and is
    rejected with reason 'no_payload'. The key may be empty; repeated keys all
    stay (see :func:`sparkmine.operators.joins.last_per_key`).
    """
    src = product_lines.select(F.col(ordinal_col).alias("ordinal"),
                               F.col(line_col).alias("line"))
    clean = strip_final_cr(F.col("line"))
    at = F.instr(clean, " ")
    parsed = src.withColumn("_at", at).withColumn(
        "reason",
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(F.col("_at") == 0, F.lit("no_payload")),
    )
    rows = parsed.where(F.col("reason").isNull()).select(
        "ordinal",
        clean.substr(F.lit(1), F.col("_at") - 1).alias("product_id"),
        clean.substr(F.col("_at") + 1, F.length(clean) - F.col("_at")).alias("payload"),
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("ordinal", "reason", "line")
    return Parsed(rows, rejected)


def read_fact_files(spark: SparkSession, path: str) -> Parsed:
    """Fact text files: a line's position over all files (in path order) is its line id."""
    from sparkmine.sources.files import read_text_lines
    lines = read_text_lines(spark, path).select(F.col("ordinal").alias("line_id"), "line",
                                                F.col("file_path").alias("source_file"))
    return read_facts(lines, keep=("source_file",), dedupe=False)


def read_lookup_files(spark: SparkSession, path: str) -> Parsed:
    """Lookup text files: a line's position over all files is its ordinal."""
    from sparkmine.sources.files import read_text_lines
    return read_lookup(read_text_lines(spark, path).select("ordinal", "line"))
