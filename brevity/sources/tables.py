"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the post feed. Streams must not infer it.
POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` by name (``posts``, ``topic_lines``, ...)."""
    return spark.read.parquet(table_path(folder, name))


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def topic_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_lines")


def snippet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snippet_lines")


def feature_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_points")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def slang_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "slang_terms")


def stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_terms")


def track_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_phrases")
