"""Approximate nearest neighbours by NN-descent and greedy graph search.

The vectors are dealt into blocks at random. The index of a block is a graph with an edge
from every vector to its nearest known neighbours there. It starts from neighbours within
small random cells. Each round then joins the graph with itself: vectors that have a
neighbour in common meet at that neighbour, where their distances are taken, and every
vector keeps the nearest it has met, until hardly any edge changes. A query walks the graph
of every block: it follows the edges of the best vectors it knows (its beam) until they lead
to no better ones. The best of all blocks are its neighbours.

A block has a fixed size, so building the index takes time in proportion to the vectors, and a
walk never leaves its task. How wide the beam must be depends on the spread of the vectors. So
the true neighbours of a sample of the queries are found by comparing them with every vector,
and the beam is doubled until the sample finds enough of its true neighbours.

Equal vectors are one node, whose smallest ids are put back in at the end, so that many
copies cannot fill up all edges.

Odd input: vectors that are null, empty or zero, or that hold a null or a value that is not
finite, take no part, nor do those of another length than most; ties go to the smaller
id; repeated rows count once; an empty table gives an empty result. Columns other than the
id and the vector are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brevity.session import stage

EDGES = 24
CELLS = 6
CELL = 128
MEETINGS = 6
BEAM = 48
#: Vectors of a block, and queries that walk its graph in one task. Places in a block fit into 16 bits.
BLOCK = 16_384
#: The graph is finished when a round changes no more than this share of its edges.
SETTLED = 0.05
#: The share of the true neighbours that the sampled queries must have found, and their number.
RECALL = 0.95
SAMPLE = 200
ENTRIES = 512
#: Vectors that a query follows in one step, and queries that walk side by side.
STEP = 4
ABREAST = 256
SEED = 8

_FOUND = "query long, near long, distance double"


def matrix(vectors: pd.Series | pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if isinstance(vectors, pa.Array):
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        flat = np.concatenate(list(vectors)) if len(vectors) else np.zeros(0)
    return flat.astype(np.float64).reshape(len(vectors), -1 if len(vectors) else 0)


def _nearest(frame: DataFrame, key: str, count: int) -> DataFrame:
    """For each key the nearest partners; those repeated with the same distance count once."""
    order = Window.partitionBy(key).orderBy("distance", "near")
    return frame.withColumn("_place", F.dense_rank().over(order)).where(F.col("_place") <= count).drop("_place").distinct()


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The vectors that take part, as ``id`` and ``vector``."""
    v = F.col("vector")

    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    good = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0)
    )
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (lengths["n"] if lengths else 0))


def _pack(who: np.ndarray, near: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Edges as numbers that sort by node, then distance, then neighbour."""
    length = np.clip(squares, 0, 3e38).astype(np.float32).view(np.uint32).astype(np.uint64)
    return who.astype(np.uint64) << 48 | length << 16 | near.astype(np.uint64)


def _unpack(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, neighbour and the edge's place among those of its node, for sorted edges."""
    who = (edges >> 48).astype(np.int64)
    begins = np.flatnonzero(np.diff(who, prepend=-1))
    place = np.arange(len(who)) - np.repeat(begins, np.diff(begins, append=len(who)))
    return who, (edges & 0xFFFF).astype(np.int64), place


def _distinct(edges: np.ndarray) -> np.ndarray:
    """Sorted edges, each once."""
    edges = np.sort(edges)
    return edges[np.append(True, edges[1:] != edges[:-1])[: len(edges)]]


def _shortest(edges: np.ndarray) -> np.ndarray:
    """The ``EDGES`` shortest edges of each node."""
    edges = _distinct(edges)
    return edges[_unpack(edges)[2] < EDGES]


def _links(edges: np.ndarray, nodes: int) -> np.ndarray:
    """Neighbours of each node along edges of both directions, filled up with the node itself."""
    back = (edges & 0xFFFF) << 48 | edges & 0xFFFFFFFF0000 | edges >> 48
    who, near, place = _unpack(_distinct(np.append(edges, _shortest(back))))
    links = np.repeat(np.arange(nodes)[:, None], 2 * EDGES, axis=1)
    links[who, place] = near
    return links


def _meet(points: np.ndarray, tables: np.ndarray, count: int) -> np.ndarray:
    """Edges from each guest of a table to the nearest others there."""
    found, seats = [np.zeros(0, np.uint64)], tables.shape[1]
    count, step = min(count, seats), max(1, (1 << 21) // seats**2)
    for low in range(0, len(tables), step):
        at = tables[low : low + step]
        guests = points[at]
        squares = (guests**2).sum(axis=2)
        apart = squares[:, :, None] + squares[:, None, :] - 2 * guests @ guests.transpose(0, 2, 1)
        apart[at[:, :, None] == at[:, None, :]] = np.inf
        best = np.argpartition(apart, count - 1, axis=2)[:, :, :count]
        apart = np.take_along_axis(apart, best, axis=2)
        near = np.take_along_axis(np.broadcast_to(at[:, None, :], (len(at), seats, seats)), best, axis=2)
        real = np.isfinite(apart)
        found.append(_pack(np.broadcast_to(at[:, :, None], near.shape)[real], near[real], apart[real]))
    return np.concatenate(found)


def descend(points: np.ndarray) -> np.ndarray:
    """NN-descent within a block: the neighbours of each of its vectors, as places in the block."""
    nodes, width = len(points), min(CELL, len(points))
    bits = max(0, int(np.log2(nodes / width)))
    seats = np.minimum(np.arange(0, nodes, width), nodes - width)[:, None] + np.arange(width)
    rng = np.random.default_rng(SEED)
    edges = np.zeros(0, np.uint64)
    for _ in range(CELLS):
        sides = (points @ rng.standard_normal((points.shape[1], bits)) > 0) @ (1 << np.arange(bits))
        cells = np.argsort(sides, kind="stable")[seats]
        edges = _shortest(np.append(edges, _meet(points, cells, EDGES)))
    while True:
        joined = _shortest(np.append(edges, _meet(points, _links(edges, nodes), MEETINGS)))
        changed = len(np.setdiff1d(joined, edges, assume_unique=True))
        edges = joined
        if changed <= SETTLED * len(edges):
            return _links(edges, nodes)


def build_graph(nodes: DataFrame) -> DataFrame:
    """The neighbour graphs of ``nodes`` (``id``, ``vector``): these, their ``block`` and ``links``.

    Links are places in the block, whose vectors are in order of their ids.
    """
    blocks = max(1, -(-nodes.count() // (BLOCK * 3 // 4)))

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        links = descend(matrix(block["vector"])).astype(np.int32)
        return block.append_column("links", pa.array(list(links), pa.list_(pa.int32())))

    dealt = nodes.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    schema = T.StructType([*dealt.schema, T.StructField("links", T.ArrayType(T.IntegerType()))])
    return stage(dealt.groupBy("block").applyInArrow(build, schema), "graph")


def _walk(points: np.ndarray, links: np.ndarray, asked: np.ndarray, beam: int) -> np.ndarray:
    """The places of the ``beam`` best vectors that each query finds in a block; -1 where there are fewer."""
    squares, rows = (points**2).sum(axis=1), np.arange(len(asked))[:, None]
    doors = np.unique(np.linspace(0, len(points) - 1, ENTRIES).astype(np.int64))
    known = np.zeros((len(asked), len(points)), dtype=bool)
    known[:, doors] = True
    # The square of the query itself is the same for all, so it is left out.
    apart = squares[doors] - 2 * asked @ points[doors].T
    best, ahead = np.broadcast_to(doors, apart.shape), np.ones(apart.shape, dtype=bool)
    while True:
        if best.shape[1] > beam:
            kept = np.argpartition(apart, beam - 1, axis=1)[:, :beam]
            best, apart, ahead = (np.take_along_axis(x, kept, axis=1) for x in (best, apart, ahead))
        ahead &= np.isfinite(apart)
        going = np.flatnonzero(ahead.any(axis=1))
        if not len(going):
            return np.where(np.isfinite(apart), best, -1)
        step = min(STEP, best.shape[1])
        next_ones = np.argpartition(np.where(ahead, apart, np.inf)[going], step - 1, axis=1)[:, :step]
        real = ahead[going[:, None], next_ones]
        ahead[going[:, None], next_ones] = False
        reached = np.where(real[:, :, None], links[best[going[:, None], next_ones]], doors[0]).reshape(len(going), -1)
        reached.sort(axis=1)
        new = ~known[going[:, None], reached]
        new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
        query, seat = np.nonzero(new)
        near, query = reached[query, seat], going[query]
        known[query, near] = True
        place = np.arange(len(query)) - np.searchsorted(query, query)
        width = int(place.max(initial=-1)) + 1
        found, far = np.zeros((len(asked), width), np.int64), np.full((len(asked), width), np.inf)
        found[query, place] = near
        far[query, place] = squares[near] - 2 * np.einsum("ij,ij->i", asked[query], points[near])
        best, apart = np.append(best, found, axis=1), np.append(apart, far, axis=1)
        ahead = np.append(ahead, np.ones((len(rows), width), dtype=bool), axis=1)


def _walk_blocks(graph: DataFrame, queries: DataFrame, beam: int, k: int) -> DataFrame:
    """The ``k`` nearest nodes that each query finds in all blocks: ``query``, ``near``, ``distance``."""

    def walk(block: pa.Table, guests: pa.Table) -> pa.Table:
        found = [pa.table({"query": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})]
        if block.num_rows and guests.num_rows:
            block = block.sort_by("id")
            ids, points = block["id"].to_numpy(), matrix(block["vector"])
            links = matrix(block["links"]).astype(np.int64)
            names, asked = guests["query"].to_numpy(), matrix(guests["vector"])
            for low in range(0, len(names), ABREAST):
                best = np.sort(_walk(points, links, asked[low : low + ABREAST], beam), axis=1)
                query, seat = np.nonzero(best >= 0)
                near, query = best[query, seat], query + low
                apart = np.sqrt(((points[near] - asked[query]) ** 2).sum(axis=1))
                order = np.lexsort((near, apart, query))
                order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
                found.append(pa.table({"query": names[query[order]], "near": ids[near[order]], "distance": apart[order]}))
        return pa.concat_tables(found)

    # Many queries come to a block in several parties.
    parties = max(1, -(-queries.count() // BLOCK))
    spark = graph.sparkSession
    hosts = graph.join(F.broadcast(spark.range(parties).toDF("party")))
    blocks = F.broadcast(graph.select(F.col("block").alias("host")).distinct())
    guests = queries.select("query", "vector", F.pmod(F.xxhash64("query"), F.lit(parties)).alias("party")).join(blocks)
    met = hosts.groupBy("block", "party").cogroup(guests.groupBy("host", "party")).applyInArrow(walk, _FOUND)
    return _nearest(met, "query", k)


def _true_neighbours(nodes: DataFrame, sample: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other nodes of a few queries, from all distances: ``query``, ``near``."""
    few = sample.toPandas()
    names, wanted = few["query"].to_numpy(dtype=np.int64), matrix(few["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch.column("id").to_numpy(), matrix(batch.column("vector"))
            for query, point in zip(names, wanted):
                apart = np.sqrt(((points - point) ** 2).sum(axis=1))
                apart[apart == 0] = np.inf
                best = np.argsort(apart, kind="stable")[:k]
                best = best[np.isfinite(apart[best])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), query)), pa.array(ids[best]), pa.array(apart[best])], ["query", "near", "distance"]
                )

    near = nodes.mapInArrow(compare, _FOUND)
    return stage(_nearest(near, "query", k).select("query", "near"), "true-neighbours")


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = BEAM, k: int = 10) -> DataFrame:
    """Walk the graphs from each query (``query``, ``vector``): the best nodes found, as ``query``, ``near``, ``distance``.

    There are ``k`` of them and one more, as a query may be a node itself. The beam is doubled
    until the sampled queries find ``RECALL`` of their ``k`` nearest nodes, or until it holds a block.
    """
    sample = stage(queries.orderBy(F.xxhash64("query")).limit(SAMPLE), "sampled-queries")
    truth = _true_neighbours(nodes, sample, k)
    wanted, beam = truth.count(), max(beam, k + 1)
    while beam < BLOCK:
        found = truth.join(_walk_blocks(graph, sample, beam, k + 1), ["query", "near"], "left_semi").count()
        if found >= RECALL * wanted:
            break
        beam *= 2
    return _walk_blocks(graph, queries, beam, k + 1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` selects (a condition on ``id``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.
    """
    rows = stage(usable(vectors, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    same = Window.partitionBy("vector").orderBy("id")
    copies = stage(
        rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1), "vector-copies"
    )
    nodes = stage(copies.where("place = 1").select("id", "vector"), "vector-nodes")
    queries = rows.where(is_query).select(F.col("id").alias("query"), "vector")
    found = search(build_graph(nodes), nodes, queries, k=k)
    # Copies of a node are those with its vector; the node is the first of them.
    members = copies.join(nodes.select(F.col("id").alias("near"), "vector"), "vector").select("near", "id")
    ranked = found.join(members, "near").where("id != query")
    order = Window.partitionBy("query").orderBy("distance", "id")
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
    )
