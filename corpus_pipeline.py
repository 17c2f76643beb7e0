"""From raw documents to training sequences, in stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, and applies one operator of ``sparkmine.llm`` to all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.sizing import broadcast_if_few
from sparkmine.llm import language_id, near_duplicates, packing, toxicity
from sparkmine.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic by a model of the labelled ones."""
    model = toxicity.learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score_toxicity(rows, model, id_col="row").where("predicted = 0").select("row.*")


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language, with ``lang`` set to the one found. A text that is null or has
    no letters is in none; where no row has a language to learn from, all documents stay as they are."""
    references = language_id.sample_references(docs)
    if not references:
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.identify_languages(rows, references, id_col="row").where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(*[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Rows are told apart by a key of their own, so
    different texts that share an id all stay."""
    keyed = materialize(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    copies = near_duplicates.near_duplicates(keyed.select("key", "row.text"), id_col="key").where("NOT kept").select("key")
    dropped = materialize(copies, "dropped-documents")
    return keyed.join(broadcast_if_few(dropped, dropped.count(), 16), "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
