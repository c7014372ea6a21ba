"""Exact deduplication with a keyed streaming state.

A stream of (digest, document id, locator) records updates a state keyed by
digest that never expires and lives on disk (RocksDB, snapshots in the shared
checkpoint folder). For each digest it retains the largest id, where that
document lies, and the number of documents seen. Digests seen more than once are
hits: the full texts of their documents are then compared byte by byte, and where
different texts share a digest each text forms a group of its own.

Texts are equal when they are identical after lower-casing A-Z. The stream carries
no text, and all aggregation is partial before it shuffles, so a text that a third
of all documents repeat costs one row per task.

Odd input: a null text counts as empty; null ids are ordinary ids, below all
others; of rows repeated in full one is kept; an empty table gives an empty
result. Columns other than the id and the text are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brevity.llm.text import ascii_lower
from brevity.session import scratch_dir, stage

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(body: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(body, 256)


def update_state(landing: DataFrame, landing_path: str, files_per_batch: int) -> DataFrame:
    """Stream the records of a landing folder through the keyed state; one row per digest.

    Every micro-batch writes the digests it changed to a folder of its own, which a
    replay after a failure overwrites. Counts and ids only grow, so the largest of
    a digest's rows is its last state.
    """
    spark = landing.sparkSession
    root = scratch_dir(spark, "dedup-state")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Reserving space for logs takes megabytes per partition, however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # Otherwise an executor keeps the state of every partition it has had in memory, also after the stream has ended.
    session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    changes = (
        session.readStream.schema(landing.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "row", "file")).alias("keep"), F.count(F.lit(1)).alias("seen"))
    )
    query = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{root}/changes/batch={n}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    changed = spark.read.schema(changes.schema).parquet(f"{root}/changes")
    return changed.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("seen").alias("seen"))


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int = 1000,
) -> DataFrame:
    """The group of equal texts each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (of the document
    that stays), ``group_size``, ``kept``, ``digest`` and ``keep_file`` (the file that
    holds the kept document, empty if it came from no file).
    """
    spark = docs.sparkSession
    body = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn("digest", digest(F.col("body")))
    path = scratch_dir(spark, "dedup-landing")
    texts.select(
        "digest", "id", F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("file")
    ).write.parquet(path)
    record = "digest string, id long, row long, file string"
    records = spark.read.schema(record).parquet(path)
    groups = stage(update_state(records, path, files_per_batch), "dedup-groups")

    hits = texts.join(groups.where("seen > 1").select("digest"), "digest", "left_semi")
    bodies = stage(
        hits.hint("rebalance").groupBy("digest", "body").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n")),
        "dedup-bodies",
    )
    clashes = bodies.groupBy("digest").agg(F.count(F.lit(1)).alias("bodies")).where("bodies > 1").select("digest")
    grouped = records.join(groups, "digest").select(
        F.col("id").alias("doc_id"),
        F.col("keep.id").alias("keep_id"),
        F.col("seen").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "digest",
        F.col("keep.file").alias("keep_file"),
    )
    if clashes.isEmpty():
        return grouped
    return grouped.join(clashes, "digest", "left_anti").select(grouped.columns).unionByName(_by_body(hits, clashes))


def _by_body(hits: DataFrame, clashes: DataFrame) -> DataFrame:
    """Groups of the documents whose digest belongs to several texts, by the texts themselves."""
    rows = stage(
        hits.join(clashes, "digest", "left_semi").select(
            "id", "digest", "body", F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("file")
        ),
        "dedup-clashes",
    )
    keepers = rows.groupBy("digest", "body").agg(
        F.max(F.struct("id", "row", "file")).alias("keep"), F.count(F.lit(1)).alias("seen")
    )
    return rows.join(keepers, ["digest", "body"]).select(
        F.col("id").alias("doc_id"),
        F.col("keep.id").alias("keep_id"),
        F.col("seen").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "digest",
        F.col("keep.file").alias("keep_file"),
    )
