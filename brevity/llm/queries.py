"""Corpus reports: one function of (spark, folder) each, over the Parquet tables of ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brevity.llm import bpe, byte_bpe, exact_dedup, language, mixing, near_dedup, neighbours, secrets, sharding, surrogates, toxicity, whitening

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per known format, a digest of those spans, and all spans."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    counts = [F.size(f.kind).cast("long").alias(f"n_{f.kind}") for f in secrets.FORMATS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The environment variable SURROGATE_KEY holds their key. Without it each run draws a key of its
    own, so nobody can compute the surrogates again, and two runs give different ones.
    """
    key = os.environ.get("SURROGATE_KEY") or os.urandom(32).hex()
    return surrogates.replace_personal_data(read(spark, folder, "documents"), key)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a mix of all sources by weight takes."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    copies = exact_dedup.find_copies(read(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes, alike in language and length."""
    placed = sharding.shard_documents(read(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    return bpe.encode_documents(read(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.find_near_copies(read(spark, folder, "documents"), words=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages = language.learn_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return language.identify(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def toxicity_chain(labels: DataFrame, docs: DataFrame) -> toxicity.Chain:
    """A chain for junk and toxic documents, in this order, from the labelled documents."""
    known = labels.select(F.col("doc_id").alias("labelled"), (1 - F.col("quality")).alias("junk"), "toxic").join(
        docs.select("doc_id", "text"), F.col("doc_id") == F.col("labelled")
    )
    return toxicity.fit_chain(known, ["junk", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being junk and toxic, and whether it is rejected as toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_chain(read(spark, folder, "labels"), docs).score(docs)
    return scored.select(
        "document.doc_id", (F.col("toxic") >= toxicity.REJECTED).alias("toxic"), F.col("toxic").alias("p_toxic"), F.col("junk").alias("p_junk")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened coordinates of every vector."""
    return whitening.whiten(read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token counts of every document, with digests of its ids and of the decoded bytes."""
    return byte_bpe.encode_documents(read(spark, folder, "documents"), tokenizer_path(BYTE_RANKS), with_ids=False)
