"""Ingest the post feed into a table partitioned by arrival date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brevity.streaming.feed import claim_output, run_to_end


def arrival_date(ts: str = "received_at") -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts))
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def ingest_posts(spark: SparkSession, stream: DataFrame, root: str, trigger: dict | None = None):
    """Append every delivered row, unchanged, plus ``arrival_date``, to a Parquet table under ``root/table``.

    No row is dropped or deduplicated: redelivered copies stay and late rows go
    to the date they arrived. The file sink with a checkpoint commits each
    micro-batch exactly once, so a restart neither loses nor repeats rows.
    """
    claim_output(spark, root, "ingest")
    query = (
        stream.withColumn("arrival_date", arrival_date())
        .writeStream.format("parquet")
        .partitionBy("arrival_date")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .option("path", f"{root}/table")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if not trigger:
        run_to_end(query)
    return query


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """The ingested table as committed by the file sink."""
    return spark.read.parquet(f"{root}/table")


# Reference SQL (DuckDB) for the ingested table, over a view ``posts``.
POST_STREAM_INGEST_SQL = """
SELECT post_id, user_id, created_at, received_at, lang, text,
       DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS arrival_date
FROM posts
"""
