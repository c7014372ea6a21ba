"""Log-line statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def substring_line_counts(lines: DataFrame, substrings: list[str] = ("a", "b")) -> DataFrame:
    """Lines containing each substring, case-sensitively: ``(substring, n_lines)``.

    One scan and one global aggregate with a conditional count per
    substring, so the cost does not grow with the number of substrings beyond
    the comparisons themselves.
    """
    subs = list(dict.fromkeys(substrings))
    if not subs:
        return lines.sparkSession.createDataFrame([], "substring string, n_lines bigint")
    counts = lines.agg(*[F.count_if(F.col("value").contains(F.lit(s))).alias(f"c{i}") for i, s in enumerate(subs)])
    pairs = F.array(*[F.struct(F.lit(s).alias("substring"), F.col(f"c{i}").alias("n_lines")) for i, s in enumerate(subs)])
    return counts.select(F.inline(pairs))


# Reference SQL (DuckDB) for the default substrings, over a view ``log_lines``.
SUBSTRING_LINE_COUNTS_SQL = """
SELECT 'a' AS substring, count(*) FILTER (WHERE contains(value, 'a')) AS n_lines FROM log_lines
UNION ALL
SELECT 'b' AS substring, count(*) FILTER (WHERE contains(value, 'b')) AS n_lines FROM log_lines
"""
