"""Byte-level encoding against the tiktoken library, the manifest and whitening against plain versions."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from brevity.llm import byte_bpe, manifest, whitening
from brevity.llm.queries import BYTE_RANKS, tokenizer_path
from brevity.llm.rows import numbered


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_path(BYTE_RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


# Made-up texts: white space of all kinds, letters of recent Unicode versions, emoji, very long words.
TEXTS = [
    None, "", " ", "a", "The cat's  hat\n\n sat.\t\t", "x" * 30_000, "ab" * 20_000 + " end", "naïve café 東京 ٣٤", "a\x1cb\x85c　 d",
    "՘₏\U00016ea7 1\U00011de0", "👩‍👩‍👧 'll 'LL", "same words here", "same words here", "\r\n" * 50, "9" * 5_000,
]


def test_documents_encode_as_the_library_does(spark, library):
    # Repeated and null ids, and a column that is named like one of the result.
    rows = [(None if i == 3 else i % 9, text, "other") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = byte_bpe.encode_documents(docs, tokenizer_path(BYTE_RANKS)).collect()
    wanted = []
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        wanted.append((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode_bytes(ids)), ids))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_no_documents_give_no_encodings(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(docs, tokenizer_path(BYTE_RANKS)).count() == 0


def test_rows_are_numbered_in_order_without_gaps(spark):
    frame = spark.range(1000).select((F.col("id") * 7919 % 1009).alias("key")).repartition(7)
    rows = sorted((r["row"], r["key"]) for r in numbered(frame, "numbered", "key").collect())
    assert [row for row, _ in rows] == list(range(1000))
    assert [key for _, key in rows] == sorted(key for _, key in rows)


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree built level by level, and the siblings of each leaf."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    paths = []
    for leaf in range(len(nodes)):
        path, i = [], leaf
        for level in levels[:-1]:
            run = i - i % 3
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 3])))
            i //= 3
        paths.append(path)
    return levels[-1][0], paths


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27, 28, 80])
def test_log_positions_address_every_node(leaves):
    nodes = [sha(str(i)) for i in range(leaves)]
    levels = manifest.height(leaves)
    log = manifest.write_block(nodes, levels)
    root, paths = plain_tree(nodes)
    assert log[-1] == root
    runs = manifest.sibling_runs(log, leaves, levels)
    assert [[runs[j][i // 3**j] for j in range(levels)] for i in range(leaves)] == paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_trees_built_level_by_level(spark, levels):
    # One source holds most rows; one is null, one has a single row; ids repeat and one is null.
    rows = [(i, None if i % 11 == 0 else "big" if i % 5 else "é", sha(str(i)), "x") for i in range(100)]
    rows += [(7, "big", sha("again"), "y"), (None, "big", sha("none"), "z"), (5, "alone", sha("one"), "w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, leaf string, tree string").repartition(5)
    found = manifest.build_manifest(docs, levels=levels).collect()

    sources: dict = {}
    for i, source, leaf, _ in rows:
        sources.setdefault(source, []).append((i is not None, i or 0, leaf))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(sources[s])]) for s in ordered]
    root, upper = plain_tree([t[0] for t in trees])
    wanted = {}
    for source, (subroot, paths), above in zip(ordered, trees, upper):
        for (*_, leaf), path in zip(sorted(sources[source]), paths):
            wanted[source, leaf] = (subroot, root, path + above)
    assert len(found) == len(rows)
    for r in found:
        path = [(run["left"], run["right"]) for run in r["path"]]
        assert (r["subroot"], r["root"], path) == wanted[r["source"], r["leaf"]]


def test_an_altered_document_is_found_out(spark):
    docs = spark.createDataFrame([(i, "a", sha(str(i)), sha(str(i if i != 3 else 33))) for i in range(5)], "doc_id int, source string, leaf string, now string")
    checked = manifest.check_documents(manifest.build_manifest(docs), "now").collect()
    assert {r["doc_id"] for r in checked if not r["verified"]} == {3}


def test_an_empty_set_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.build_manifest(docs).columns == ["doc_id", "source", "leaf", "subroot", "root", "path"]
    assert manifest.build_manifest(docs).count() == 0


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    points[100:250] = points[0]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (903, [float("nan")] * 6, 1), (904, [float("inf")] * 6, 1), (905, [1.0], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(4)
    found = whitening.whiten(vectors, count=4).toPandas()

    x = np.floor(64 * points).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert set(found["n"]) == {n} and len(found) == 400 * 4
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    for component, part in found.groupby("component"):
        part = part.sort_values("id")
        wanted = (x - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        sign = np.sign(part["whitened"].iloc[0] * wanted[0])
        assert np.abs(part["whitened"] - sign * wanted).max() < 1e-8
        assert np.allclose(part["explained"], values[-component] / values.sum())
        assert (part["deviation"].to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_vectors_without_variance_have_no_components(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(vectors).count() == 0
