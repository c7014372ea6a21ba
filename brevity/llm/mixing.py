"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus and is handed out in blocks of equal token
counts. Each source's share follows its weight, up to ``max_repeats`` times its
own size; what it cannot take goes to the others. Blocks go to the sources with
the highest quotients ``votes / (2k + 1)``, and each source's blocks go to its
shards the same way. Within a shard, whose documents stand in a seeded order,
whole passes come first and one run of blocks from a seeded start covers the rest.

Only sums per source and per (source, shard) are ranked; documents are ordered
within one shard of one source, so a source that holds a third of all rows is
spread over ``shards`` tasks.

Odd input: a null text has size 0 and is never taken; a null source is a source
of its own, the last in order; repeated rows count as separate documents; an
empty table gives an empty result. Columns other than the three named ones are
not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brevity.llm.text import word_count
from brevity.session import stage


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``quota``: the seats each party wins by highest quotients within its group.

    ``seats`` is constant within a group. The common divisor of the method bounds
    each party's seats from both sides, so only about two quotients a party are
    ranked, however many seats there are. Ties go to the party first in ``order``.
    """
    whole = Window.partitionBy(*group)
    share = F.col(votes) / F.sum(votes).over(whole)
    spread = F.count(F.lit(1)).over(whole) / 2
    low = F.greatest(F.floor(share * (F.col(seats) - spread) - 0.5), F.lit(0))
    high = F.ceil(share * (F.col(seats) + spread) + 0.5)
    has_votes = F.coalesce((F.col(votes) > 0) & (F.col(seats) > 0), F.lit(False))
    bounded = parties.withColumn("_low", F.when(has_votes, low).otherwise(0).cast("long")).withColumn(
        "_high", F.when(has_votes, high).otherwise(0).cast("long")
    )
    ranked = (
        bounded.withColumn("_open", F.col(seats) - F.sum("_low").over(whole))
        .withColumn(
            "_seat", F.explode_outer(F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low") + 1, F.col("_high"))))
        )
        .withColumn(
            "_rank",
            F.row_number().over(
                whole.orderBy(F.desc_nulls_last(F.col(votes) / (2 * F.col("_seat") - 1)), *[F.asc_nulls_last(c) for c in order])
            ),
        )
    )
    won = F.when(F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_open")), 1).otherwise(0)
    return ranked.groupBy(*parties.columns).agg((F.first("_low") + F.sum(won)).alias("quota"))


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order take the weights in turn. ``level`` is the words
    per unit of weight once the sources that reach their limit are taken out; it is
    the highest of the levels that follow from taking out the first sources by
    limit per weight.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    before = Window.orderBy("_fill", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    limits = (
        sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_limit", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("_fill", F.col("_limit") / F.col("_weight"))
    )
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    return (
        limits.withColumn("_level", level)
        .withColumn("target", F.least(F.col("_limit"), F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_size", "target", F.sum("source_size").over(everything).alias("total"))
    )


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.least(end, high) - F.greatest(start, low), F.lit(0))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    blocks: int = 1_000_000,
    shards: int = 256,
    seed: int = 17,
) -> DataFrame:
    """How much of every document the mix takes.

    ``blocks`` is the size of the mix in blocks, so a block is one millionth of the
    corpus (one word at least). Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of the source), ``taken`` (words, repeats counted)
    and ``copies``, the number of whole copies to emit when documents stay whole.
    """
    sizes = stage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).cast("int")),
        "mix-sizes",
    )
    pieces = sizes.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = source_targets(pieces.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, max_repeats)
    block = F.greatest(F.floor(F.col("total") / blocks), F.lit(1)).cast("long")
    quotas = apportion(
        sources.withColumn("block", block).withColumn("seats", F.round(F.col("total") / F.col("block")).cast("long")),
        [], "target", "seats", ["source"],
    ).select(F.col("source").alias("_source"), "source_size", "target", "block", F.col("quota").alias("source_quota"))
    shares = stage(
        apportion(
            pieces.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
            ["source"], "shard_size", "source_quota", ["shard"],
        ),
        "mix-quotas",
    ).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "source_size", "target", "block",
        F.least(F.col("quota") * F.col("block"), F.col("shard_size") * max_repeats).alias("take"),
    )
    placed = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(placed.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lined = (
        sizes.join(shares, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("size"))
    )
    span = F.greatest(F.col("shard_size"), F.lit(1))
    passes = F.floor(F.col("take") / span)
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.ceil(span / F.col("block"))) * F.col("block")
    run = lined.withColumn("passes", passes).withColumn("first", first).withColumn(
        "last", F.col("first") + F.col("take") - F.col("passes") * F.col("shard_size")
    )
    extra = _overlap(F.col("start"), F.col("end"), F.col("first"), F.least("last", "shard_size")) + _overlap(
        F.col("start"), F.col("end"), F.lit(0), F.col("last") - F.col("shard_size")
    )
    starts_in_run = F.col("start").between(F.col("first"), F.col("last") - 1) | (
        F.col("start") < F.col("last") - F.col("shard_size")
    )
    return run.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + extra).cast("long").alias("taken"),
        F.when(F.col("size") > 0, F.col("passes") + starts_in_run.cast("int")).otherwise(0).cast("int").alias("copies"),
    )
