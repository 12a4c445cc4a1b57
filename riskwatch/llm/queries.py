"""Jobs over a folder of Parquet tables, each a thin use of one text operator."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.llm.class_model import class_model_scores
from riskwatch.llm.labelled import held_out
from riskwatch.llm.piece_encoding import round_trip
from riskwatch.llm.quality import quality, train_quality
from riskwatch.llm.simhash import near_duplicate_groups
from riskwatch.llm.spans import drop_repeated_spans
from riskwatch.llm.surrogates import replace_personal_data
from riskwatch.llm.tiling import leaks
from riskwatch.llm.token_archive import read_archive, train_dictionary, write_archive
from riskwatch.llm.toxicity import THRESHOLD, toxicity, train_toxicity
from riskwatch.session import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str) -> bytes:
    """A file of the tokenizer folder, which the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def surrogate_key() -> str:
    """The secret that surrogates are drawn from: SURROGATE_KEY, or a new one for each run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the text they decode to, as digests."""
    found = _documents(spark, tables_dir).select("doc_id", round_trip("text", tokenizer_file("piece_bpe_32k.model")).alias("found"))
    return found.select("doc_id", "found.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_archive(spark: SparkSession, tables_dir: str, end: int = 2) -> DataFrame:
    """Each document's place, length and checksum in a token archive, as read back from its files."""
    documents = _documents(spark, tables_dir)
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    dictionary = train_dictionary(documents, tokenizer, end)
    files = write_archive(documents, tokenizer, end, dictionary)
    return read_archive(files, dictionary).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and the first document of its group."""
    return near_duplicate_groups(_documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's word counts and the digest of what is left without repeated spans."""
    return drop_repeated_spans(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with the share of their words that was found."""
    return leaks(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def _scored(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels outside the fold kept back."""
    documents = _documents(spark, tables_dir)
    model = train_quality(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return _scored(documents, quality("text", model), 0.5)


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels outside the fold kept back."""
    documents = _documents(spark, tables_dir)
    model = train_toxicity(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return _scored(documents, toxicity("text", model), THRESHOLD)


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with surrogates for personal data."""
    return replace_personal_data(_documents(spark, tables_dir).select("doc_id", "text"), surrogate_key())


def class_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 chance under a class-based bigram model of six sevenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = class_model_scores(_documents(spark, tables_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
