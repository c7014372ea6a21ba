"""The labelled snippet corpus: relabelling, parsing, quarantine and the train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Topic names and their numeric labels, in label order 1..8.
TOPICS = [
    "business",
    "computers",
    "culture-arts-entertainment",
    "education-science",
    "engineering",
    "health",
    "politics-society",
    "sports",
]

# A line is in the training part when the first four hex digits of the MD5 of
# its key sort before this value: 0xb333 / 0x10000 is just over 70 %.
TRAIN_CUTOFF = "b333"


def topic_label_map() -> Column:
    """Literal map from lower-case topic name to label 1.0 .. 8.0."""
    pairs = []
    for i, name in enumerate(TOPICS, start=1):
        pairs += [F.lit(name), F.lit(float(i))]
    return F.create_map(*pairs)


def topic_name_map() -> Column:
    """Literal map from label 1.0 .. 8.0 back to the lower-case topic name."""
    pairs = []
    for i, name in enumerate(TOPICS, start=1):
        pairs += [F.lit(float(i)), F.lit(name)]
    return F.create_map(*pairs)


def relabel(lines: DataFrame) -> DataFrame:
    """Rewrite ``words label`` as ``label:words `` (the space before the label stays).

    The label is what follows the last space (the whole value if there is
    none); nothing is trimmed, so a trailing ``\\r`` stays in the label and a
    trailing space gives an empty label.
    """
    v = F.col("value")
    label = F.substring_index(v, " ", -1)
    words = F.left(v, F.length(v) - F.length(label))
    return lines.withColumn("value", F.concat(label, F.lit(":"), words))


def _fields(lines: DataFrame) -> DataFrame:
    v = F.col("value")
    colon = F.instr(v, ":")
    rest = F.when(colon > 0, F.substring(v, colon + 1, 1 << 30))
    return lines.select(
        "*",
        F.substring_index(v, ":", 1).alias("_label_field"),
        rest.alias("_rest"),
    )


def _label_of(field: Column) -> Column:
    return F.try_element_at(topic_label_map(), F.lower(field))


def parse_labeled(lines: DataFrame, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Valid ``label:text`` lines as ``(line_no, label, text)``, or with other columns to ``keep``.

    The label field is the text before the first colon, lower-cased but not
    trimmed; the text runs from the first colon to the next one (so a URL is
    cut at its scheme). A line is valid when its label is a known topic and
    some character other than ':' follows the first colon.
    """
    f = _fields(lines)
    label = _label_of(F.col("_label_field"))
    valid = label.isNotNull() & F.col("_rest").rlike("[^:]")
    return f.where(valid).select(
        *keep,
        label.alias("label"),
        F.substring_index(F.col("_rest"), ":", 1).alias("text"),
    )


def reject_labeled(lines: DataFrame) -> DataFrame:
    """The lines ``parse_labeled`` leaves out, ``(line_no, value, reason)``.

    ``unknown_topic`` when the label field is not a topic, otherwise ``no_text``.
    """
    f = _fields(lines)
    label = _label_of(F.col("_label_field"))
    reason = F.when(label.isNull(), F.lit("unknown_topic")).when(
        F.col("_rest").isNull() | ~F.col("_rest").rlike("[^:]"), F.lit("no_text")
    )
    return f.select("line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def split_of(key: Column | str) -> Column:
    """'train' or 'test' from the MD5 of the key's decimal text; independent of partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.substring(F.md5(k.cast("string")), 1, 4) < F.lit(TRAIN_CUTOFF), F.lit("train")).otherwise(
        F.lit("test")
    )


def assign_split(parsed: DataFrame, key: str = "line_no") -> DataFrame:
    return parsed.withColumn("split", split_of(key))


def split_row_counts(parsed: DataFrame) -> DataFrame:
    """Lines per split and label, ``(split, label, n)``."""
    return assign_split(parsed).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))


def write_lines(df: DataFrame, path: str, partition_by: str | None = None, num_files: int | None = None) -> None:
    """Write the ``value`` column as text, optionally one folder per ``partition_by`` value."""
    cols = ["value"] + ([partition_by] if partition_by else [])
    out = df.select(*cols)
    if num_files:
        out = out.repartition(num_files)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as lines ``(value, ...)`` with the columns that the folder names hold.

    Only line feeds end a line, so a carriage return before one stays part of it, as when the lines were written.
    """
    return spark.read.option("lineSep", "\n").text(path)


# Reference SQL (DuckDB) for the corpus queries, over views ``snippet_lines`` and ``topic_lines``.
RELABEL_CORPUS_SQL = """
SELECT line_no, source_file,
       string_split(value, ' ')[-1] || ':' || left(value, length(value) - length(string_split(value, ' ')[-1])) AS value
FROM snippet_lines
"""

_FIELDS_SQL = """
WITH f AS (
  SELECT line_no, value, split_part(value, ':', 1) AS label_field,
         CASE WHEN strpos(value, ':') > 0 THEN substr(value, strpos(value, ':') + 1) END AS rest
  FROM topic_lines
),
g AS (
  SELECT *, CAST(list_position(['business', 'computers', 'culture-arts-entertainment', 'education-science',
                                'engineering', 'health', 'politics-society', 'sports'], lower(label_field)) AS DOUBLE) AS label
  FROM f
)"""

PARSE_LABELED_LINES_SQL = _FIELDS_SQL + """
SELECT line_no, label, split_part(rest, ':', 1) AS text FROM g
WHERE label IS NOT NULL AND regexp_matches(rest, '[^:]')
"""

REJECTED_LABELED_LINES_SQL = _FIELDS_SQL + """
SELECT line_no, value, CASE WHEN label IS NULL THEN 'unknown_topic' ELSE 'no_text' END AS reason FROM g
WHERE label IS NULL OR rest IS NULL OR NOT regexp_matches(rest, '[^:]')
"""

TRAIN_TEST_SPLIT_SQL = PARSE_LABELED_LINES_SQL.replace(
    "SELECT line_no, label, split_part(rest, ':', 1) AS text FROM g",
    "SELECT line_no, CASE WHEN substr(md5(CAST(line_no AS VARCHAR)), 1, 4) < 'b333' THEN 'train' ELSE 'test' END AS split FROM g",
)

SPLIT_ROW_COUNTS_SQL = (
    "SELECT split, label, count(*) AS n FROM ("
    + PARSE_LABELED_LINES_SQL.replace(
        "SELECT line_no, label, split_part(rest, ':', 1) AS text FROM g",
        "SELECT label, CASE WHEN substr(md5(CAST(line_no AS VARCHAR)), 1, 4) < 'b333' THEN 'train' ELSE 'test' END AS split FROM g",
    )
    + ") GROUP BY split, label"
)
