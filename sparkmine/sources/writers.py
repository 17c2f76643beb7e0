"""Text exports of result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def export_text(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists",
                sort_by: list[Column | str] | None = None, single_file: bool = False) -> None:
    """Write one text line per row of ``df`` to the folder ``path``.

    ``mode`` follows Spark: 'errorifexists' fails when the folder exists,
    'overwrite' replaces earlier output. ``sort_by`` gives a global order
    (range-partitioned, so files follow each other in order);
    ``single_file`` writes one part file, for small results such as itemsets.
    """
    out = df.select((F.col(line) if isinstance(line, str) else line).alias("value"), *(sort_by or []))
    if single_file:
        out = out.repartition(1)      # keeps the stage before it parallel
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    out.select("value").write.mode(mode).text(path)
