from pyspark.sql import functions as F

from sparkmine.functions.ranking import values_at_ranks
from sparkmine.sources import files


def test_text_is_scanned_once_to_count_and_once_to_read(spark, scratch, monkeypatch):
    for name, text in (("a.txt", "x\ny\n"), ("b.txt", "z\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    counted, keep = [], files.materialize
    monkeypatch.setattr(files, "materialize", lambda df, purpose: counted.append(plan(df)) or keep(df, purpose))
    lines = files.read_text_lines(spark, scratch)
    assert [p.count("FileScan text") for p in counted] == [1]
    assert plan(lines).count("FileScan text") == 1
    assert sorted((r.ordinal, r.line) for r in lines.collect()) == [(0, "x"), (1, "y"), (2, "z")]


def test_ranks_among_values_repeated_too_often_to_gather(spark):
    values = [1.0] * 700 + [2.0] * 900 + [5.0] * 800 + [-3.0] * 600
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(6)
    ranks = [0, 599, 600, 1299, 1300, 2199, 2200, 2999]
    got = [values_at_ranks(df, "v", [r, 2999 - r], gather_limit=100)[0] for r in ranks]
    assert got == [sorted(values)[r] for r in ranks]


def test_keyed_scans_are_dealt_out_to_tasks_of_bounded_size(spark, scratch):
    spark.range(40_000).select((F.col("id") % 500).alias("k"), "id").write.parquet(f"{scratch}/t.parquet")
    cores = spark.sparkContext.defaultParallelism
    dealt = files.spread_scan(spark.read.parquet(f"{scratch}/t.parquet"), min_bytes=1, together=[F.col("k")], task_bytes=4_000)
    assert dealt.rdd.getNumPartitions() > 2 * cores
    assert dealt.count() == 40_000
    assert dealt.select("k", F.spark_partition_id()).distinct().count() == 500
