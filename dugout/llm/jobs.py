"""Runnable jobs over a folder of ``<table>.parquet`` files; each returns digests of what its operator produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import credentials, decontamination, language, near_duplicates, outliers, packing, repeats, token_files, tokens, toxicity
from dugout.llm.tables import Scratch
from dugout.sources.tables import read_table


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, each text closed by id 0, and read them back as counts and checksums."""
    path = Scratch(spark).path("token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokens.tokenizer_file(), end_id=0)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network that never saw a quarter of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-equal sets of four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents the 13-word passages that earlier documents have; digests of what is left."""
    cleaned = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, each text closed by id 2."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokens.tokenizer_file(), 1024, end_id=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by fixed limits and by their distance from others of the same language and source."""
    return outliers.quality(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all documents that contain items of the benchmark."""
    return decontamination.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of all documents: how many fixed patterns find, and digests of where all of them stand."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
