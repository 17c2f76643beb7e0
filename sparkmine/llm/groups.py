"""Work on groups of rows that may be far too large for one task.

``deal_groups`` cuts large groups into blocks and brings every two blocks of a
group together, so that each task sees a bounded number of rows and still every
two rows of a group meet. ``read_groups`` hands the groups of a task one by one
to numpy code. ``connected_components`` labels what such tasks have linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.session import materialize


def deal_groups(rows: DataFrame, limit: int, weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """``rows`` (``grp`` long, ``id`` and more) dealt to tasks and sorted by a new ``grp``.

    A group whose rows weigh more than ``limit`` in all is cut into blocks of about
    that weight, and each pair of blocks becomes a group. Groups of one row are dropped.
    """
    load = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("_rows"), F.ceil(load / limit).cast("int").alias("_blocks"))
    large = materialize(sizes.where((F.col("_rows") > 1) & (F.col("_blocks") > 1)).drop("_rows"), "large-groups")
    cut = rows.join(broadcast_if_few(large, large.count(), 16), "grp", "left")
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    other = F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pair = F.when(F.col("_blocks").isNull(), F.col("grp")).otherwise(
        F.xxhash64("grp", F.least("_own", "_other"), F.greatest("_own", "_other")))
    dealt = (cut.withColumn("_own", own).withColumn("_other", other).withColumn("grp", pair)
             .drop("_blocks", "_own", "_other"))
    parts = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "grp").sortWithinPartitions("grp")


def read_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole groups with the row numbers where each group begins, and the end.
    The batches are sorted by their first column, the group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        if held and keys[0] == keys[-1] == held[-1].column(0)[-1].as_py():
            held.append(batch)
            continue
        last = int(np.searchsorted(keys, keys[-1]))              # the last group may go on in the next batch
        table = pa.Table.from_batches([*held, batch.slice(0, last)], batch.schema)
        held = [batch.slice(last)]
        if table.num_rows:
            yield table, _starts(table)
    if held:
        table = pa.Table.from_batches(held)
        yield table, _starts(table)


def _starts(table: pa.Table) -> list[int]:
    keys = table.column(0).to_numpy()
    return [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects: ``near(u, rest)`` tells which of ``rest`` are near ``u``.
    Each row is linked once, when first reached, so n rows give fewer than n links."""
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            u = reached.pop()
            hit = near(u, rest)
            new = rest[hit].tolist()
            links += [(u, v) for v in new]
            reached += new
            rest = rest[~hit]
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``edges`` (``a, b``, both long): the smallest id it is connected to.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest; paths shrink to stars in a few rounds. Each round is written to the
    shared folder, so a lost executor costs no earlier round.
    """

    def tie(pairs: DataFrame, count: int) -> DataFrame:
        """Each ``v`` of the pairs ``u, v`` to the smallest node around ``u``."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(broadcast_if_few(least, count, 16), "u")

    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct(), "edges")
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "m"))).first())
    before = state(stars)
    while before[0]:
        both = stars.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(stars.select(F.col("m").alias("u"), "v"))
        larger = tie(both, before[0] * 2).where("v > u").select("v", "m").distinct()
        down = larger.select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = tie(down, before[0] * 2)
        smaller = tied.select("v", "m").unionByName(tied.select(F.col("u").alias("v"), "m")).where("v <> m").distinct()
        stars = materialize(smaller, "edges")
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("v").alias("id"), F.col("m").alias("component_id")).unionByName(
        stars.select(F.col("m").alias("id"), F.col("m").alias("component_id")).distinct())
