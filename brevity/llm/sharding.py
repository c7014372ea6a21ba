"""Sharding by a k-d tree over document metadata.

Every document is a point: its language and the logarithm of its size. Starting
from the whole corpus, a node is split at the weighted median (by bytes) of its
widest dimension until each leaf holds one shard's bytes; a node for an odd number
of shards is split in proportion. Shards then hold documents alike in language and
length, with near-equal bytes.

Medians are found without sorting: bytes are summed by (node, 16-bit digit), the
digit with the median is kept and refined by the next one. The digits are the
coordinate, a checksum of the text, and a hash of the id. Equal texts therefore
stay together, unless a group of copies is large enough to unbalance a shard, in
which case it is divided. The driver sees one row per node, at most as many as
there are shards.

Odd input: a null text has no bytes and weighs only the fixed cost of a row; a null
language is a value of its own; null ids are placed like others; repeated rows are
separate documents; an empty table gives an empty result. Columns other than the
three named ones are not read, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from brevity.session import stage

ROW_BYTES = 16
DIGIT = 1 << 16
SLOT_GROUPS = 64


@dataclass(frozen=True)
class Node:
    """A part of the corpus that fills ``shards`` shards, the first of them numbered ``first``."""

    first: int
    shards: int


def _points(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    checksum = F.crc32(text)
    language = F.pmod(F.xxhash64(F.coalesce(F.col(lang_col).cast("string"), F.lit(""))), F.lit(DIGIT))
    length = F.floor(F.log2(size) * (DIGIT / 64))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        size.alias("size"),
        checksum.alias("text_crc32"),
        F.array(language.cast("int"), length.cast("int")).alias("point"),
        F.pmod(checksum, F.lit(DIGIT)).cast("int").alias("text_digit"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(DIGIT)).cast("int").alias("id_digit"),
    )


def _small(frame: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """A broadcast table with one row per node."""
    return F.broadcast(frame.sparkSession.createDataFrame(rows, schema))


def _cut(frame: DataFrame, digit: Column, wanted: dict[int, float]) -> dict[int, Row]:
    """For each node, the digit within which its wanted bytes are reached, and the bytes before and in it."""
    run = Window.partitionBy("node").orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = frame.groupBy("node", digit.alias("digit")).agg(F.sum("size").alias("bytes"))
    found = (
        sums.withColumn("upto", F.sum("bytes").over(run))
        .join(_small(frame, list(wanted.items()), "node int, want double"), "node")
        .where((F.col("upto") >= F.col("want")) & (F.col("upto") - F.col("bytes") < F.col("want")))
    )
    return {r["node"]: r for r in found.collect()}


def _split(frame: DataFrame, nodes: list[Node], slack: float) -> list[tuple]:
    """The cut of every node: (node, dimension, coordinate, text digit, id digit, first shard on the right)."""
    dims = frame.groupBy("node").agg(
        F.sum("size").alias("bytes"),
        *[(F.max(F.col("point")[d]) - F.min(F.col("point")[d])).alias(f"w{d}") for d in range(2)],
    )
    stats = {r["node"]: r for r in dims.collect()}
    nodes = [n for n in nodes if n.first in stats]
    widest = {n.first: max(range(2), key=lambda d: stats[n.first][f"w{d}"]) for n in nodes}
    wanted = {n.first: stats[n.first]["bytes"] * (n.shards // 2) / n.shards for n in nodes}
    along = frame.join(_small(frame, list(widest.items()), "node int, dim int"), "node").withColumn(
        "coordinate", F.get("point", F.col("dim"))
    )
    by_point = _cut(along, F.col("coordinate"), wanted)
    left = {k: wanted[k] - (r["upto"] - r["bytes"]) for k, r in by_point.items()}
    inside = along.join(
        _small(frame, [(k, r["digit"]) for k, r in by_point.items()], "node int, coordinate int"), ["node", "coordinate"]
    )
    by_text = _cut(inside, F.col("text_digit"), left)
    rest = {k: left[k] - (r["upto"] - r["bytes"]) for k, r in by_text.items()}
    copies = inside.join(
        _small(frame, [(k, r["digit"]) for k, r in by_text.items()], "node int, text_digit int"), ["node", "text_digit"]
    )
    by_id = _cut(copies, F.col("id_digit"), rest)
    cuts = []
    for n in nodes:
        k = n.first
        if by_text[k]["bytes"] <= slack:
            last = DIGIT if rest[k] * 2 > by_text[k]["bytes"] else -1
        else:
            last = by_id[k]["digit"]
        cuts.append((k, widest[k], by_point[k]["digit"], by_text[k]["digit"], last, n.first + n.shards // 2))
    return cuts


def shard_documents(
    docs: DataFrame,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    slack: float = 1 / 256,
) -> DataFrame:
    """Assign every document to a shard and a place in it.

    A group of equal texts is divided only if it is larger than ``slack`` times a
    shard. Returns ``doc_id``, ``size`` (bytes plus a fixed cost per row),
    ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard.
    """
    points = stage(_points(docs, id_col, text_col, lang_col), "shard-points")
    total = points.agg(F.sum("size")).first()[0] or 0
    nodes = [Node(0, shards)]
    placed = points.withColumn("node", F.lit(0))
    while any(n.shards > 1 for n in nodes):
        open_nodes = [n for n in nodes if n.shards > 1]
        held = placed.join(_small(placed, [(n.first,) for n in open_nodes], "node int"), "node", "left_semi")
        cuts = _split(held, open_nodes, slack * total / shards)
        if not cuts:
            break
        table = _small(placed, cuts, "node int, dim int, c int, t int, i int, right int")
        here = F.struct(F.get("point", F.col("dim")).alias("c"), F.col("text_digit").alias("t"), F.col("id_digit").alias("i"))
        moves = F.col("right").isNotNull() & (here > F.struct("c", "t", "i"))
        placed = placed.join(table, "node", "left").withColumn(
            "node", F.when(moves, F.col("right")).otherwise(F.col("node"))
        ).select(*points.columns, "node")
        nodes = [n for n in nodes if n.shards == 1] + [
            half
            for n in open_nodes
            for half in (Node(n.first, n.shards // 2), Node(n.first + n.shards // 2, n.shards - n.shards // 2))
        ]
    return _with_slots(placed.withColumnRenamed("node", "shard"))


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, group by group, so that no task orders a whole shard."""
    grouped = placed.withColumn("part", F.pmod(F.col("id_digit"), F.lit(SLOT_GROUPS)))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        grouped.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n")
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (
        grouped.withColumn("place", place)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"))
    )
