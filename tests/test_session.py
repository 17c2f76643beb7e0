import os

from pyspark.sql import functions as F

from sparkmine.session import FREE_SHUFFLES, discard, materialize


def test_only_own_tables_are_discarded(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/given")
    given = spark.read.parquet(f"{scratch}/given")
    own = materialize(given.groupBy(F.col("id") % 3).count(), "test")
    folder = os.path.dirname(own.inputFiles()[0]).removeprefix("file://")
    assert own.count() == 3 and os.path.isdir(folder)
    discard(given, own)
    assert not os.path.exists(folder) and given.count() == 10


def test_shuffles_are_freed_only_for_the_write(spark):
    before = spark.conf.get(FREE_SHUFFLES, None)
    grouped = spark.range(100).groupBy(F.col("id") % 7).count()
    assert grouped.count() == 7 and materialize(grouped, "test").count() == 7 and len(grouped.collect()) == 7
    assert spark.conf.get(FREE_SHUFFLES, None) == before
