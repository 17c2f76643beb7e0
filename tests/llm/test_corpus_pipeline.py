import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf01).cache()
        assert kept.columns == docs.columns and kept.count() <= before.count()
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    copies = docs.count() - docs.select("text").distinct().count()
    clean = [i for i, toxic in labels.items() if toxic == 0]
    assert sum(i in ids for i in clean) > 0.85 * len(clean)
    assert kept.select("text").distinct().count() == kept.count() and copies > 0
    packed = corpus_pipeline.run(spark, sf01)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_odd_rows_pass_every_stage(spark, data_root):
    folder = os.path.join(data_root, "odd")
    extra = "doc_id long, text string, lang string, row int, predicted int, `a b` string"
    rows = [(1, "one two", "en", 1, 1, "x"), (1, "one two", "en", 1, 1, "x"), (2, None, None, None, None, None), (3, "", "en", 1, 1, "x"),
            (None, "three four", "en", 1, 1, "x"), (4, "ONE two", None, 1, 1, "x")]
    for docs in (spark.createDataFrame(rows, extra), spark.createDataFrame([], extra)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "row", "predicted", "a b"]
        left = sorted((r.doc_id or 0) for r in docs.collect())
        assert left in ([], [0, 1])
        corpus_pipeline.pack_sequences(spark, docs, folder).count()


def test_different_texts_under_one_id_stay(spark, sf01):
    long_text = " ".join(f"word{k}" for k in range(5_000))
    rows = [(7, "one two three"), (7, "four five six"), (8, "four five six"), (7, long_text), (9, long_text + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf01).collect()]
    assert sorted(t[:13] for t in kept) == ["four five six", "one two three", long_text[:13]]
