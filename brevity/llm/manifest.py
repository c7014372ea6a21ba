"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each.

Each source has a tree over its documents, and a tree over the sources' roots gives the
digest of the whole set. A node is the SHA-256 of its children's digests, three at most.

The trees are written as a log in postorder, that is, in the order in which nodes become
complete. Builders work on aligned blocks: a block is a run of neighbouring nodes, and
its task closes all nodes above them without knowing anything of other blocks. The blocks'
roots are the leaves of the next band, until one node is left, so no task sees more than one
block however large a source is. A complete subtree over a given number of leaves has a known
size, so the place of every node in the log follows from its level and index alone. That is
how the siblings of a proof are found.

Odd input: null values count as ``-``, an id of null comes first, and rows that repeat an id
are ordered by their digest; a null source is a source of its own; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brevity.llm.rows import numbered
from brevity.session import stage

#: Children of a node, and levels that one builder closes: 2,187 leaves to a block.
WIDTH = 3
LEVELS = 7
#: Tables of sources up to this many rows are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 100_000

RUNS = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes, so that no two rows read the same."""
    values = [c.cast("string") for c in columns]
    shown = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*shown), 256)


def node_digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while WIDTH**levels < leaves:
        levels += 1
    return levels


def write_block(leaves: list[str], levels: int) -> list[str]:
    """All nodes over the leaves in the order in which they become complete; the last one is the root."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for at, node in enumerate(leaves, start=1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < WIDTH and at < len(leaves):
                break
            node = node_digest(waiting[level])
            log.append(node)
            waiting[level] = []
            waiting[level + 1].append(node)
    return log


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log of a block holds node ``index`` of a level.

    Before it come all nodes that were complete when its first leaf was written, and its own subtree.
    """
    first = index * WIDTH**level
    below = min(WIDTH**level, leaves - first)
    complete = sum(first // WIDTH**j for j in range(levels + 1))
    subtree = sum(-(-below // WIDTH**j) for j in range(level + 1))
    return complete + subtree - 1


def sibling_runs(log: list[str], leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For every level and node, the digests of its siblings to the left and to the right, joined."""
    runs = []
    for level in range(levels):
        count = -(-leaves // WIDTH**level)
        nodes = [log[log_position(level, index, leaves, levels)] for index in range(count)]
        starts = [index - index % WIDTH for index in range(count)]
        runs.append([("".join(nodes[s:i]), "".join(nodes[i + 1 : s + WIDTH])) for i, s in enumerate(starts)])
    return runs


def _write_band(nodes: DataFrame, levels: int, name: str) -> DataFrame:
    """The log of one band: a row per block, from nodes ``(tree, at, total, digest)``."""

    def write(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        total = group["total"][0].as_py()
        log = write_block(group["digest"].to_pylist(), min(levels, height(total)))
        columns = {
            "tree": group["tree"][:1],
            "block": group["block"][:1],
            "total": group["total"][:1],
            "leaves": pa.array([group.num_rows], pa.int32()),
            "log": pa.array([log], pa.list_(pa.string())),
        }
        return pa.table(columns)

    placed = nodes.select("tree", F.floor(F.col("at") / WIDTH**levels).alias("block"), "at", "total", "digest")
    schema = "tree long, block long, total long, leaves int, log array<string>"
    return stage(placed.groupBy("tree", "block").applyInArrow(write, schema), name)


def write_log(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The log of all trees, band by band from the leaves up; ``leaves`` has ``(tree, at, total, digest)``."""
    block = WIDTH**levels
    bands = []
    most = leaves.agg(F.max("total")).first()[0] or 0
    nodes = leaves
    while most > 0:
        bands.append(_write_band(nodes, levels, f"manifest-band-{len(bands)}"))
        if most <= block:
            break
        most = -(-most // block)
        roots = bands[-1].where(F.col("total") > block)
        nodes = roots.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("total") / block).alias("total"), F.element_at("log", -1).alias("digest")
        )
    return bands


def tree_roots(bands: list[DataFrame], levels: int) -> DataFrame:
    """``(tree, digest)``: the root of every tree, from whichever band closed it."""
    closed = [band.where(F.col("total") <= WIDTH**levels).select("tree", F.element_at("log", -1).alias("digest")) for band in bands]
    roots = closed[0]
    for more in closed[1:]:
        roots = roots.unionByName(more)
    return roots


def _add_paths(leaves: DataFrame, band: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Add ``path`` to leaves ``(tree, at, ...)``: siblings within their block, then those ``above`` the block."""
    kept = [c for c in leaves.columns if c not in ("tree", "at")]

    def add(members: pa.Table, blocks: pa.Table) -> pa.Table:
        count, total = blocks["leaves"][0].as_py(), blocks["total"][0].as_py()
        runs = sibling_runs(blocks["log"][0].as_py(), count, min(levels, height(total)))
        upper = [(r["left"], r["right"]) for r in blocks["above"][0].as_py() or []]
        paths = []
        for at in members["at"].to_pylist():
            index = at % WIDTH**levels
            path = []
            for level in runs:
                path.append(level[index])
                index //= WIDTH
            paths.append([{"left": left, "right": right} for left, right in path + upper])
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return members.drop_columns(["block"]).append_column("path", pa.array(paths, kind))

    placed = leaves.select("tree", F.floor(F.col("at") / WIDTH**levels).alias("block"), "at", *kept)
    types = {f.name: f.dataType.simpleString() for f in leaves.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in ("tree", "at", *kept)) + f", path {RUNS}"
    blocks = band.join(above, ["tree", "block"], "left").select("tree", "block", "total", "leaves", "log", "above")
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(add, schema)


def add_paths(leaves: DataFrame, bands: list[DataFrame], levels: int, above: DataFrame | None = None) -> DataFrame:
    """Add to leaves ``(tree, at, ...)`` their ``path``: the siblings of every level up to the root.

    ``above`` has ``(tree, above)``, the siblings that follow beyond each tree's own root.
    """
    spark = leaves.sparkSession
    if above is None:
        above = spark.createDataFrame([], f"tree long, above {RUNS}")
    # A closed band is a single block, whose path goes on beyond the tree.
    over = None
    for level in range(len(bands) - 1, -1, -1):
        band = bands[level]
        start = band.where(F.col("total") <= WIDTH**levels).select("tree", "block").join(above, "tree")
        over = start if over is None else over.unionByName(start)
        if level:
            nodes = bands[level - 1].where(F.col("total") > WIDTH**levels).select("tree", F.col("block").alias("at"))
            paths = _add_paths(nodes, band, over, levels)
            over = paths.select("tree", F.col("at").alias("block"), F.col("path").alias("above"))
    return _add_paths(leaves, bands[0], over, levels)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path, joined from the leaf up."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


def build_manifest(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf", levels: int = LEVELS
) -> DataFrame:
    """The manifest with a proof for every row of a table of digests.

    Returns the table's columns and ``subroot`` (of the row's source), ``root`` (of the whole
    set) and ``path`` (the siblings from the row to the root). A task takes ``3 ** levels`` leaves.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    document = F.col("document")
    keys = [document[source_col], document[id_col], document[leaf_col]]
    # Digests are taken once, before the rows are ranged.
    ordered = numbered(stage(rows, "manifest-leaves"), "manifest-order", *keys)
    # In this order a source is one stretch of rows, named by its first.
    sources = stage(
        ordered.groupBy(document[source_col].alias("source")).agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("total")),
        "manifest-sources",
    )
    if sources.isEmpty():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
        return spark.createDataFrame([], f"{columns}, subroot string, root string, path {RUNS}")
    few = sources.count() <= BROADCAST_SOURCES
    leaves = ordered.join(F.broadcast(sources) if few else sources, document[source_col].eqNullSafe(F.col("source"))).select(
        "tree", (F.col("row") - F.col("tree")).alias("at"), "total", document[leaf_col].alias("digest"), "document"
    )
    bands = write_log(leaves.drop("document"), levels)

    subroots = numbered(tree_roots(bands, levels), "manifest-subroots", "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("row").alias("at"), F.lit(sources.count()).cast("long").alias("total"), "digest",
        F.col("tree").alias("source_tree"),
    )
    top = write_log(subroots.drop("source_tree"), levels)
    root = tree_roots(top, levels).first()["digest"]
    above = stage(
        add_paths(subroots.select("tree", "at", "source_tree", "digest"), top, levels).select(
            F.col("source_tree").alias("tree"), F.col("path").alias("above"), F.col("digest").alias("subroot")
        ),
        "manifest-above",
    )
    proved = add_paths(leaves.select("tree", "at", "document"), bands, levels, above.drop("subroot"))
    roots = above.drop("above")
    return proved.join(F.broadcast(roots) if few else roots, "tree").select(
        "document.*", "subroot", F.lit(root).alias("root"), "path"
    )


def check_documents(manifest: DataFrame, presented_col: str, id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """Check digests of documents as they are presented against the proofs of a manifest.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings on the
    path), ``folded_root`` (the root that follows from the presented digest) and ``verified``.
    """
    root = folded(F.col(presented_col), F.col("path"))
    return manifest.select(
        id_col,
        F.col(leaf_col).alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        root.alias("folded_root"),
        (root == F.col("root")).alias("verified"),
    )
