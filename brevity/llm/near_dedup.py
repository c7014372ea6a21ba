"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document's set holds its distinct word shingles. Two permutations give its whole
signature: the first spreads the shingles over a circle of slots, the second ranks
the slots, and coordinate ``k`` is the least rank after a shift by ``k``. A shingle thus
reads one short stretch of a table. Documents whose signatures agree in a band are
candidates.

Small buckets are compared within a task, larger ones are divided. Take the shingles that more than half of its
members have, the consensus C, and let a member have q fewer and a more than C. Two members
that deviate from C in different shingles are similar, at threshold t, just if their sums of
q + t * a are together at most (1 - t) * |C|. All such pairs are thus connected through the
member with the least sum. Any other similar pair shares a shingle in which both deviate, so
members that do form a smaller bucket. At most half of the members deviate in any shingle, so
buckets halve at each step, and copies with edits of their own leave them at once.

Shingles are compared by 64-bit hashes.

Odd input: a text that is null, empty or blank has an empty set and is linked with
nothing; with fewer words than a shingle the whole sequence is its only shingle; a
document with a null id belongs to no group and is kept; rows repeated in full share
their component; an empty table gives an empty result. Columns other than the id and
the text are not read, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brevity.llm.components import connected_components
from brevity.session import stage

ROWS = 4
MISSED = 1e-6
SLOTS = 1 << 20
SEED = 20
#: Bytes of text whose words are hashed at once. A worker's tables and temporary arrays take many times as much.
PIECE = 1 << 18
BROADCAST_IDS = 2_000_000
#: Buckets with up to so many members, and so many shingles in all, are compared within one task; others are divided.
OUTRIGHT = 256
HELD = 1 << 21
COLUMNS = 1 << 13

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def band_count(similarity: float) -> int:
    """Bands with which a pair of just this similarity is missed once in a million times."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**ROWS))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    steps = np.full((2, length), _BASE, dtype=np.uint64)
    steps[1] = pow(_BASE, -1, 1 << 64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word. ``breaks`` are positions at which a word ends in any case."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    cut = breaks[(breaks > 0) & (breaks < len(data))]
    cut = np.unique(cut[(inside[cut] == 1) & (inside[cut + 1] == 1)])
    if len(cut):
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    up, down = _powers(1 << max(PIECE.bit_length(), len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return starts, _mix((sums[ends] - sums[starts]) * down[starts])


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of successive texts, as (first text, hashes, index of the text of each), a piece at a time."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + PIECE, side="right")) - 1)
        part, breaks = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        if len(part) <= 2 * PIECE:
            starts, hashes = _word_hashes(part, breaks)
            yield low, hashes, np.searchsorted(breaks, starts, side="right") - 1
        else:
            hashes = np.concatenate([_word_hashes(p, breaks[:0])[1] for p in _cut_long(part)])
            yield low, hashes, np.zeros(len(hashes), dtype=np.int64)
        low = high


def _cut_long(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut one very long text at white space."""
    spaces, low = np.flatnonzero(_SPACE[data]), 0
    while len(data) - low > PIECE:
        at = np.searchsorted(spaces, low + PIECE)
        high = int(spaces[at]) if at < len(spaces) else len(data)
        yield data[low:high]
        low = high
    yield data[low:]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Index of each text that has words, and its distinct shingles as sorted 64-bit hashes."""
    weights = _mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for first, hashes, owner in _pieces(texts):
        if not len(hashes):
            continue
        grams = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            grams += hashes[k : k + len(grams)] * weights[k]
        grams = _mix(grams)
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        for begin, end in zip(begins, np.append(begins[1:], len(owner))):
            if end - begin >= words:
                found = np.unique(grams[begin : end - words + 1])
            else:
                short = (hashes[begin:end] * weights[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
                found = _mix(np.array([short], dtype=np.uint64))
            yield first + int(owner[begin]), found


@lru_cache(maxsize=2)
def _ranks(coordinates: int) -> np.ndarray:
    """The second permutation, as all stretches of ``coordinates`` successive slots of the circle."""
    order = np.random.default_rng(SEED).permutation(SLOTS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[:coordinates]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signature of a set of shingle hashes."""
    table = _ranks(coordinates)
    slots = (shingles & np.uint64(SLOTS - 1)).astype(np.int64)
    least = table[slots[:4096]].min(axis=0)
    for low in range(4096, len(slots), 4096):
        np.minimum(least, table[slots[low : low + 4096]].min(axis=0), out=least)
    return least


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of it."""
    rows = signature(shingles, bands * ROWS).astype(np.uint64).reshape(bands, ROWS)
    mixed = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(ROWS):
        mixed = _mix(mixed * np.uint64(_BASE) + rows[:, k])
    return mixed.view(np.int64)


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return batch.column("text").cast(pa.large_string()).fill_null("")


def _sketches(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Per row: ``doc_id``, the set's size, its fingerprint of 128 bits and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, one, two = (np.zeros(n, dtype=np.int64) for _ in range(3))
            keys: list[np.ndarray | None] = [None] * n
            for i, found in shingle_sets(_texts(batch), words):
                size[i] = len(found)
                one[i] = found.sum(dtype=np.uint64).astype(np.int64)
                two[i] = _mix(found + np.uint64(_BASE)).sum(dtype=np.uint64).astype(np.int64)
                keys[i] = band_keys(found, bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (size, one, two)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "one", "two", "keys"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, one long, two long, keys array<long>")


def _sent(few: DataFrame) -> DataFrame:
    """Send a table of ids to the rows it is joined with, unless it is long, so that those need no shuffle."""
    return F.broadcast(few) if few.count() <= BROADCAST_IDS else few


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full sets of the documents in ``ids``: ``id``, ``shingles``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                found = dict(shingle_sets(_texts(part), words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(list(found), pa.int64())),
                     pa.array([s.view(np.int64) for s in found.values()], pa.list_(pa.int64()))],
                    ["id", "shingles"],
                )

    wanted = docs.join(_sent(ids), "doc_id", "left_semi")
    sets = stage(wanted.mapInArrow(full, "id long, shingles array<long>"), "near-sets")
    # Sets are large, so they are shuffled only where ids do repeat.
    return sets if sets.count() == ids.count() else stage(sets.dropDuplicates(["id"]), "near-sets")


def _hubs(sketches: DataFrame) -> DataFrame:
    """Documents that share a band with others, as ``bucket``, ``id``, ``size`` and ``degree``.

    ``degree`` says how much a document shares. Buckets of several bands are one if the same member, their
    hub, shares most; it gives the bucket its name.
    """
    entries = sketches.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("keys").alias("band"))
    in_band, of_id = Window.partitionBy("band"), Window.partitionBy("id")
    banded = entries.withColumn("members", F.count(F.lit(1)).over(in_band)).where("members > 1")
    known = banded.withColumn("degree", F.sum("members").over(of_id))
    hub = F.min(F.struct((-F.col("degree")).alias("degree"), "id")).over(in_band)["id"]
    return known.select(hub.alias("bucket"), "id", "size", "degree").repartition("bucket").dropDuplicates(["bucket", "id"])


def _crowds(buckets: DataFrame) -> DataFrame:
    """Adds to each member its bucket's ``hub``, who shares most, and whether the bucket is small (``outright``)."""
    bucket = Window.partitionBy("bucket")
    hub = F.min(F.struct((-F.col("degree")).alias("degree"), "id")).over(bucket)["id"]
    small = (F.count(F.lit(1)).over(bucket) <= OUTRIGHT) & (F.sum("size").over(bucket) <= HELD)
    return buckets.select("bucket", "id", "size", "degree", hub.alias("hub"), small.alias("outright"))


def link_members(ids: np.ndarray, sets: pa.ListArray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the similar among a bucket's members: each one, and the least id it reaches."""
    order = np.argsort(ids)
    ids, sets = ids[order], sets.take(pa.array(order))
    n, sizes = len(ids), pc.list_value_length(sets).to_numpy(zero_copy_only=False)
    _, column, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = np.cumsum(holders > 1) - 1
    both = holders[column] > 1
    owner, column = np.repeat(np.arange(n), sizes)[both], shared[column[both]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((n, n))
    for low in range(0, int((holders > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        has = np.zeros((n, COLUMNS), dtype=np.float32)
        has[owner[part], column[part] - low] = 1
        common += has @ has.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    least = np.arange(n)
    while True:
        nearer = np.where(similar, least, n).min(axis=1)
        if (nearer == least).all():
            break
        least = nearer
    moved = least < np.arange(n)
    return ids[moved], ids[least[moved]]


def _compare_outright(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the similar members of small buckets, on full sets."""

    def compare(table: pa.Table) -> pa.Table:
        nodes, least = link_members(table["id"].to_numpy(), table["shingles"].combine_chunks(), percent)
        return pa.table({"a": nodes, "b": least})

    return sets.join(_sent(members), "id").groupBy("bucket").applyInArrow(compare, "a long, b long")


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare members with their hubs on full sets: are they similar, and in which shingles do they differ."""
    hubs = pairs.select(F.col("hub").alias("id")).distinct()
    hub = sets.join(_sent(hubs), "id", "left_semi").select(F.col("id").alias("hub"), F.col("shingles").alias("theirs"))
    more, less = F.array_except("shingles", "theirs"), F.array_except("theirs", "shingles")
    both = sets.join(_sent(pairs), "id").join(hub, "hub").select(
        "hub", "id", F.size("shingles").alias("size"), F.size("theirs").alias("hub_size"), more.alias("more"), less.alias("less")
    )
    common, union = F.col("size") - F.size("more"), F.col("hub_size") + F.size("more")
    return both.withColumn("similar", common * 100 >= union * percent)


def _divide(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links through the member nearest to each bucket's consensus, and the smaller buckets that are left.

    ``members`` has each bucket's members but for the hub, compared with it. The consensus is
    described by the shingles in which it differs from the hub (``turned``).
    """
    crowd = members.groupBy("bucket").agg((F.count(F.lit(1)) + 1).alias("n"), F.min("similar").alias("done"))
    left = members.join(crowd.where("n > 2 and not done").drop("done"), "bucket")

    def signed(column: str, added: bool) -> Column:
        return F.transform(column, lambda x: F.struct(x.alias("shingle"), F.lit(added).alias("added")))

    deviating = left.select("bucket", "id", "n", F.explode(F.concat(signed("more", True), signed("less", False))).alias("d"))
    deviating = stage(deviating.select("bucket", "id", "n", "d.*"), "near-deviating")
    turned = stage(
        deviating.groupBy("bucket", "shingle", "added").agg(F.count(F.lit(1)).alias("k"), F.first("n").alias("n"))
        .where("2 * k > n").select("bucket", "shingle", "added"),
        "near-turned",
    )
    marked = deviating.join(turned.select("bucket", "shingle", F.lit(True).alias("turned")), ["bucket", "shingle"], "left")
    marked = stage(marked.select("bucket", "id", "shingle", "added", F.coalesce("turned", F.lit(False)).alias("turned")), "near-marked")

    def total(condition: str) -> Column:
        return F.coalesce(F.count_if(F.expr(condition)), F.lit(0))

    everyone = left.select("bucket", "id", "size", "hub_size").unionByName(
        left.select("bucket", F.col("hub").alias("id"), F.col("hub_size").alias("size"), "hub_size").distinct()
    )
    own = marked.groupBy("bucket", "id").agg(
        total("added and not turned").alias("more"), total("not added and not turned").alias("less"),
        total("added and turned").alias("more_turned"), total("not added and turned").alias("less_turned"),
    )
    shift = turned.groupBy("bucket").agg(total("added").alias("gained"), total("not added").alias("lost"))
    known = everyone.join(own, ["bucket", "id"], "left").join(shift, "bucket", "left").na.fill(0)
    weighed = known.select(
        "bucket", "id", "size",
        (100 * (F.col("less") + F.col("gained") - F.col("more_turned"))
         + percent * (F.col("more") + F.col("lost") - F.col("less_turned"))).alias("weight"),
        ((100 - percent) * (F.col("hub_size") + F.col("gained") - F.col("lost"))).alias("limit"),
    )
    nearest = F.min(F.struct("weight", "id")).over(Window.partitionBy("bucket"))
    central = stage(
        weighed.withColumn("centre", nearest).select(
            "bucket", "id", "size", F.col("centre.id").alias("centre"),
            ((F.col("id") == F.col("centre.id")) | (F.col("weight") + F.col("centre.weight") <= F.col("limit"))).alias("near"),
        ),
        "near-central",
    )
    links = central.where("near and id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))

    # Members that lack a turned shingle agree with the hub and so deviate from the consensus.
    lacking = central.select("bucket", "id").join(turned.select("bucket", "shingle"), "bucket").join(
        marked.where("turned"), ["bucket", "id", "shingle"], "left_anti"
    )
    deviations = marked.where("not turned").select("bucket", "id", "shingle").unionByName(lacking.select("bucket", "id", "shingle"))
    # Similar sets differ in few shingles, so two that share a deviation share one of their first few in any
    # order. The rarest come first: what sets a member apart is then held by hardly any other.
    few = F.floor(F.col("size") * (100 - percent) / percent)
    holders = Window.partitionBy("bucket", "shingle")
    rarest = Window.partitionBy("bucket", "id").orderBy("holders", "shingle")
    first = (
        deviations.withColumn("holders", F.count(F.lit(1)).over(holders))
        .join(central, ["bucket", "id"])
        .withColumn("place", F.row_number().over(rarest))
        .where((F.col("place") <= few + 1) & (F.col("holders") > 1))
    )
    # Shingles with the same holders make one bucket.
    n = F.count(F.lit(1)).over(holders)
    part = F.xxhash64(
        n, F.bit_xor(F.xxhash64("id")).over(holders), F.bit_xor(F.xxhash64("id", F.lit(SEED))).over(holders)
    )
    shared = first.select("id", n.alias("n"), F.min("near").over(holders).alias("done"), part.alias("bucket"))
    return links, shared.where("n > 1 and not done").select("bucket", "id").repartition("bucket").distinct()


def similar_groups(docs: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups (``node``, ``component``) of similar documents among those in ``sketches``, one per distinct set."""
    members = stage(_crowds(_hubs(sketches)), "near-members")
    degrees = stage(members.groupBy("id").agg(F.max("size").alias("size"), F.max("degree").alias("degree")), "near-degrees")
    sets = _sets(docs, degrees.select(F.col("id").alias("doc_id")), words)
    links = degrees.select(F.col("id").alias("a"), F.col("id").alias("b"))
    while True:
        small = members.where("outright").select("bucket", "id")
        links = links.unionByName(stage(_compare_outright(small, sets, percent), "near-found"))
        pairs = members.where("not outright and id != hub").select("bucket", "hub", "id")
        if pairs.isEmpty():
            return connected_components(links)
        compared = stage(_compare(pairs.select("hub", "id").distinct(), sets, percent), "near-pairs")
        through, parts = _divide(pairs.join(compared, ["hub", "id"]), percent)
        links = links.unionByName(compared.where("similar").select(F.col("hub").alias("a"), F.col("id").alias("b"))).unionByName(through)
        members = stage(_crowds(parts.join(degrees, "id")), "near-members")
        if members.where("not outright").isEmpty():
            continue
        # A bucket within one group has nothing left to connect and need not be divided again.
        groups = connected_components(links)
        placed = members.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
        split = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        members = stage(members.join(split.select("bucket"), "bucket", "left_semi"), "near-members")
        links = groups.toDF("a", "b")


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    least id that links lead to, its own included) and ``kept``, true for that document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stage(_sketches(texts, words, band_count(percent / 100)), "near-sketches")
    own_set = ["n_shingles", "one", "two"]
    distinct = stage(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*own_set)
        .agg(F.min(F.struct("doc_id", "keys")).alias("least"))
        .select(*own_set, "least.*"),
        "near-distinct",
    )
    groups = similar_groups(texts, distinct, words, percent)
    labels = stage(
        distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            *own_set, F.coalesce("component", "doc_id").alias("component")
        ),
        "near-labels",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.drop("keys")
        .join(labels, own_set, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
