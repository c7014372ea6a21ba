"""Session helpers: a tuned builder for local runs and shared scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "brevity", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE coalesces small shuffles and splits skewed join partitions at run
    time; the session time zone is pinned to UTC so that calendar dates are
    stable. ``checkpoint_dir`` is the shared folder for streaming state and
    intermediate tables. On a cluster pass the master from spark-submit instead.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: start the session with it naming a folder that the driver and all "
            "executors share (build_session(checkpoint_dir=...) in a local run)"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/brevity/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names (local, HDFS, object store)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder, or [] when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table of several files, rather than one file."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any data; writing an empty table leaves only marker files."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The whole content of one small control file (a marker or manifest), or None."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write one small control file, replacing it if present."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder under the checkpoint root and read it back.

    The result has no lineage to recompute when executors are lost, and its
    size is known to the planner.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
