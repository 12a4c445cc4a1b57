"""Prepare a corpus for training: raw documents in, token ids out.

Toxic documents go, then near duplicates of others, then those that hold test
items. What is left gets surrogates for personal data and is encoded. Each
stage's result is written to the shared folder and read again by the next, so
a stage that fails is all that has to run again.

Tables may have null, empty and repeated rows and more columns than needed;
they pass through as the operators of ``riskwatch.llm`` define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.llm.piece_encoding import encode_pieces
from riskwatch.llm.queries import surrogate_key, tokenizer_file
from riskwatch.llm.simhash import drop_near_duplicates
from riskwatch.llm.surrogates import replace_personal_data
from riskwatch.llm.tiling import drop_leaking
from riskwatch.llm.toxicity import drop_toxic, train_toxicity
from riskwatch.session import read_back, run_dir, table_path


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not toxic, by a model of the labelled ones among them."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id."""
    return drop_near_duplicates(docs)


def untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    return drop_leaking(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with surrogates for personal data, and ``n_chars`` of the new text."""
    replaced = replace_personal_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (doc_id, n_tokens, ids)."""
    ids = docs.select("doc_id", encode_pieces("text", tokenizer_file("piece_bpe_32k.model")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", harmless),
    ("near duplicates", distinct),
    ("benchmark decontamination", untested),
    ("personal data", private),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder of Parquet tables."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = read_back(spark, f"{folder}/{number}", result)
    return docs
