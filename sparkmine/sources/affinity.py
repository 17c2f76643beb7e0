"""Saved clustering state and clustering result lines.

State layout: one line per matrix row, ``i@a#s#r a#s#r ...``, where the cell
at 0-based position ``k`` holds availability, similarity and responsibility.
Assignment layout: ``member exemplar``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.text import DECIMAL_PATTERN, double_text, strip_final_cr

# A number as the state files may hold it: a decimal, or in any letter case NaN or a signed infinity.
_ANY_NUMBER = rf"({DECIMAL_PATTERN}|(?i:nan|[+-]?inf(inity)?))"
_CELL = rf"^{_ANY_NUMBER}#{_ANY_NUMBER}#{_ANY_NUMBER}$"
_HEAD = r"^-?[0-9]+@"


def _split_lines(lines: DataFrame, line_no_col: str, line_col: str) -> DataFrame:
    clean = strip_final_cr(F.col(line_col))
    return lines.select(
        F.col(line_no_col).alias("line_no"), clean.alias("_line"),
        F.regexp_extract(clean, r"^([^@]*)@", 1).alias("_head"),
        F.split(F.regexp_replace(clean, r"^[^@]*@", ""), " ", -1).alias("_cells"),
        clean.rlike(_HEAD).alias("_head_ok"),
    )


def read_affinity_state(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """One row per cell: ``i, k, a, s, r`` (a bare '0' is 0).

    A malformed line fails the job with a message naming its line number.
    """
    parts = _split_lines(lines, line_no_col, line_col)
    cells = parts.select("line_no", "_head", "_head_ok", F.posexplode("_cells").alias("k", "_cell"))
    ok = F.col("_head_ok") & F.col("_cell").rlike(_CELL)
    fields = F.split("_cell", "#", -1)
    checked = F.when(ok, fields).otherwise(
        F.raise_error(F.concat(F.lit("malformed state line "), F.col("line_no").cast("string"))))
    return cells.select(
        F.col("_head").cast("bigint").alias("i"), F.col("k").cast("bigint").alias("k"),
        checked.alias("_v"),
    ).select("i", "k", *[F.col("_v")[j].cast("double").alias(c) for j, c in enumerate(["a", "s", "r"])])


def state_lines(state: DataFrame) -> DataFrame:
    """``i, state_line``: each matrix row in the saved layout, cells in ascending ``k``."""
    cell = F.concat_ws("#", double_text(F.col("a")), double_text(F.col("s")), double_text(F.col("r")))
    rows = state.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("k", cell.alias("c")))).alias("_cells"))
    return rows.select("i", F.concat(F.col("i").cast("string"), F.lit("@"),
                                     F.array_join(F.transform("_cells", lambda x: x["c"]), " ")).alias("state_line"))


def write_affinity_state(state: DataFrame, path: str) -> DataFrame:
    """Write the state as text lines ordered by ``i``, replacing earlier output at ``path``."""
    out = state_lines(state)
    out.orderBy("i").select(F.col("state_line").alias("value")).write.mode("overwrite").text(path)
    return out


def validate_affinity_state(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Every defect of a saved state: ``line_no, problem``.

    Problems: 'bad_line' (not ``i@`` plus cells of three numbers), 'bad_index'
    (``i`` outside 0..N-1 or repeated), 'width' (not N cells), 'not_finite'
    (NaN or infinite value), 'asymmetric' (``s(i,k) != s(k,i)``, reported once
    on line ``i`` for ``i < k``). A clean state gives no rows.
    """
    n_lines = lines.count()
    parts = _split_lines(lines, line_no_col, line_col)
    good_cells = F.forall("_cells", lambda c: c.rlike(_CELL))
    parts = parts.withColumn("_ok", F.col("_head_ok") & good_cells)
    bad_line = parts.where(~F.col("_ok")).select("line_no", F.lit("bad_line").alias("problem"))
    good = parts.where(F.col("_ok")).withColumn("i", F.expr("try_cast(_head AS bigint)"))
    dup = Window.partitionBy("i")
    bad_index = (good.withColumn("_n", F.count(F.lit(1)).over(dup))
                 .where(F.col("i").isNull() | (F.col("i") < 0) | (F.col("i") >= n_lines) | (F.col("_n") > 1))
                 .select("line_no", F.lit("bad_index").alias("problem")))
    width = good.where(F.size("_cells") != n_lines).select("line_no", F.lit("width").alias("problem"))
    values = F.flatten(F.transform("_cells", lambda c: F.split(c, "#", -1)))
    not_finite = (good.where(F.exists(values, lambda v: F.isnan(v.cast("double"))
                                      | (F.abs(v.cast("double")) == float("inf"))))
                  .select("line_no", F.lit("not_finite").alias("problem")))
    cells = good.select("line_no", "i", F.posexplode("_cells").alias("k", "_c")).select(
        "line_no", "i", "k", F.split("_c", "#", -1)[1].cast("double").alias("s"))
    upper = cells.where(F.col("i") < F.col("k")).alias("u")
    lower = cells.select(F.col("i").alias("li"), F.col("k").alias("lk"), F.col("s").alias("ls"))
    asym = (upper.join(lower, (F.col("u.i") == F.col("lk")) & (F.col("u.k") == F.col("li")))
            .where(~F.col("u.s").eqNullSafe(F.col("ls")))
            .select("u.line_no").distinct()
            .select("line_no", F.lit("asymmetric").alias("problem")))
    return bad_line.unionByName(bad_index).unionByName(width).unionByName(not_finite).unionByName(asym)


def read_assignments(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """``series_id, exemplar_id`` from ``member exemplar`` lines.

    A line that is not two integers separated by one space fails the job with
    a message naming it.
    """
    clean = strip_final_cr(F.col(line_col))
    ok = clean.rlike(r"^-?[0-9]+ -?[0-9]+$")
    parts = F.when(ok, F.split(clean, " ", -1)).otherwise(
        F.raise_error(F.concat(F.lit("malformed assignment line "), F.col(line_no_col).cast("string"))))
    return lines.select(parts.alias("_p")).select(
        F.col("_p")[0].cast("bigint").alias("series_id"), F.col("_p")[1].cast("bigint").alias("exemplar_id"))


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    from sparkmine.sources.files import read_text_lines
    return read_text_lines(spark, path).select(F.col("ordinal").alias("line_no"), "line")


def read_affinity_state_files(spark: SparkSession, path: str) -> DataFrame:
    """A saved state folder as cells ``i, k, a, s, r``."""
    return read_affinity_state(_numbered_lines(spark, path))


def read_assignment_files(spark: SparkSession, path: str) -> DataFrame:
    """``member exemplar`` text files as ``series_id, exemplar_id``."""
    return read_assignments(_numbered_lines(spark, path))
