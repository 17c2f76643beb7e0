import os
import re

import pytest
from oracle import assert_same_rows, sql_rows


def test_line_numbers_survive_many_splits(spark, scratch):
    from sparkmine.sources.files import read_text_lines
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    n = 40_000
    with open(os.path.join(folder, "one.txt"), "wb") as f:
        f.write(b"".join(f"line {i} {'x' * (i % 37)}\r\n".encode() for i in range(n)))
    with open(os.path.join(folder, "two.txt"), "wb") as f:
        f.write(b"a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024))
    try:
        lines = read_text_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 4
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line_no"], r["ordinal"], r["line"]) for r in rows if r["file_path"].endswith("one.txt"))
    assert [(no, line) for no, _, line in big] == [(i, f"line {i} {'x' * (i % 37)}") for i in range(n)]
    assert [o for _, o, _ in big] == list(range(n))
    small = sorted((r["line_no"], r["ordinal"], r["line"]) for r in rows if r["file_path"].endswith("two.txt"))
    assert small == [(0, n, "a"), (1, n + 1, "b")]
