import os
import zlib

import numpy as np
import pytest

from sparkmine.llm import hilbert_shards


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.array(np.meshgrid(*[range(2**bits)] * dims)).reshape(dims, -1).T
    index = hilbert_shards.curve_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def check_rows(out, texts, shards):
    by_shard = {}
    for r in out:
        by_shard.setdefault(r.shard, []).append(r.slot)
    counts = [len(by_shard.get(s, [])) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(texts)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_fills_shards_evenly(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = hilbert_shards.shard_documents_job(spark, folder).collect()
    check_rows(out, texts, 40)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in out)


def test_filters_on_any_dimension_open_fewer_shards(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    placed = hilbert_shards.assign_shards(docs, ["source", "lang", "n_chars"], 40).select("doc_id", "shard").join(docs, "doc_id")
    for rows in (placed.where("lang = 'es'"), placed.where("source = 'src7'"), placed.where("n_chars > 9000")):
        assert rows.select("shard").distinct().count() < 24


def test_small_odd_inputs(spark):
    schema = "doc_id long, text string, lang string, shard int"
    df = spark.createDataFrame([(None, None, None, 1), (3, "é", "x", 1), (3, "é", "x", 1)], schema)
    out = hilbert_shards.assign_shards(df, ["lang", "shard"], 2).collect()
    check_rows(out, [1] * 3, 2)
    assert sorted(r.size for r in out) == [16, 18, 18]
    assert hilbert_shards.assign_shards(df.limit(0), ["lang"], 2).collect() == []


def test_written_shards_keep_the_slot_order(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assigned = hilbert_shards.assign_shards(docs, ["source", "n_chars"], 4).cache()
    hilbert_shards.write_shards(docs, assigned, f"{scratch}/out")
    for s in range(4):
        got = [r.doc_id for r in spark.read.parquet(f"{scratch}/out/shard={s}").collect()]
        assert got == [r.doc_id for r in assigned.where(f"shard = {s}").orderBy("slot").collect()]
