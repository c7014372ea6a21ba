"""The training corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All but the last keep the columns of
``documents``.

Rows without an id cannot be told apart by it: the duplicate stages keep them all, and the
mix takes them once. Of rows repeated in full the exact stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brevity.llm import bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from brevity.session import stage

#: Id tables up to this many rows are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents with a table that has one row per id."""
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", how)


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose id has a row that is kept; of rows that repeat id and text, one."""
    per_id = stage(
        verdicts.groupBy("doc_id").agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows")), "verdicts"
    )
    left = _by_id(docs, per_id.where("not stays").select("doc_id"), "left_anti")
    repeated = per_id.where("stays and rows > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return left
    once = _by_id(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _by_id(left, repeated, "left_anti").unionByName(once)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic."""
    chain = queries.toxicity_chain(queries.read(spark, folder, "labels"), docs)
    return chain.score(docs).where(F.col("toxic") < toxicity.REJECTED).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _keep(docs, exact_dedup.find_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return _keep(docs, near_dedup.find_near_copies(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources follow their weights."""
    taken = mixing.mix_sources(docs).where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = F.coalesce("_copies", F.lit(1))
    return (
        _by_id(docs, stage(taken.where("_copies != 1"), "mix-copies"), "left")
        .where(times > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
        .select(*docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix as token ids."""
    return bpe.encode_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), f"pipeline-{name}")
    return docs
