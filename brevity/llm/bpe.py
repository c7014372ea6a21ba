"""Byte-pair encoding and decoding with a segment tree over pair ranks.

The vocabulary file is a tokenizer in JSON with word ends (``</w>``), lower-casing
and a split into words, as multimodal text encoders use it. A word starts as its
bytes. A segment tree over the ranks of adjacent pairs has the leftmost pair of the
lowest rank at its root; merging it changes three leaves, each in logarithmic time,
until no pair can merge. A word of a million letters is thus no problem.

Documents are encoded where they lie: tasks read Arrow batches and keep the ids of
recent words in a bounded table, since most words of a text have been seen before.

Odd input: a null or empty text has no tokens and decodes to an empty text; null or
repeated ids are passed on; an empty table gives an empty result; columns other than
the id and the text are not read, whatever their names.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_RANK = 1 << 20
NONE = 1 << 62
CACHED_CHUNKS = 500_000
CACHED_LENGTH = 64

#: Words are cut by this pattern; what it does not match is white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SPACES = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PairTree:
    """A segment tree whose root is the least of its leaves, the leftmost among equals.

    A leaf holds ``rank * size + position``, so that one comparison orders both.
    """

    def __init__(self, ranks: list[int]) -> None:
        size = self.size = 1 << (len(ranks) - 1).bit_length()
        leaves = [rank * size + i for i, rank in enumerate(ranks)]
        keys = self.keys = [NONE] * size + leaves + [NONE] * (size - len(ranks))
        for i in range(size - 1, 0, -1):
            left, right = keys[2 * i], keys[2 * i + 1]
            keys[i] = left if left < right else right

    def update(self, position: int, rank: int) -> None:
        keys = self.keys
        at = self.size + position
        best = keys[at] = rank * self.size + position
        while at > 1:
            other = keys[at ^ 1]
            at >>= 1
            if other < best:
                best = other
            if keys[at] == best:
                return
            keys[at] = best


class Encoder:
    """Encodes and decodes words of one vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        ids = self.ids = spec["model"]["vocab"]
        self.end: str = spec["model"]["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.last = [ids[s + self.end] for s in symbols]
        self.marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.seen: dict[str, tuple[int, str, str]] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Merge adjacent pairs, lowest rank first, until none is in the merge table."""
        n = len(ids)
        if n == 1:
            return ids
        rank_of = self.ranks.get
        tree = PairTree([rank_of(a << 32 | b, NO_RANK) for a, b in zip(ids, ids[1:])])
        following = list(range(1, n + 1))
        previous = list(range(-1, n - 1))
        keys, size = tree.keys, tree.size
        while (rank := keys[1] // size) < NO_RANK:
            i = keys[1] % size
            gone = following[i]
            after = following[i] = following[gone]
            ids[i] = merged = self.merged[rank]
            ids[gone] = -1
            if gone < n - 1:
                tree.update(gone, NO_RANK)
            if after < n:
                previous[after] = i
                tree.update(i, rank_of(merged << 32 | ids[after], NO_RANK))
            else:
                tree.update(i, NO_RANK)
            before = previous[i]
            if before >= 0:
                tree.update(before, rank_of(ids[before] << 32 | merged, NO_RANK))
        return [x for x in ids if x >= 0]

    def encode_word(self, word: str) -> list[int]:
        raw = word.encode("utf-8")
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        return self.merge(ids)

    def chunks(self, text: str) -> list[str]:
        """Normalise a text without special tokens and cut it at white space."""
        if not text.isascii():
            # Lower-casing is by character: a capital sigma has one lower form, wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        text = text.lower()
        # The four separators are white space to str.split, but not to the vocabulary's pattern.
        return SPACES.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def chunk(self, chunk: str) -> tuple[int, str, str]:
        """Number of ids of a text without white space, the ids and the tokens, each joined by spaces."""
        known = self.seen.get(chunk)
        if known is None:
            ids = [i for word in WORDS.findall(chunk) for i in self.encode_word(word)]
            known = len(ids), " ".join(map(str, ids)), self.decode(ids)
            if len(chunk) <= CACHED_LENGTH:
                if len(self.seen) >= CACHED_CHUNKS:
                    self.seen.clear()
                self.seen[chunk] = known
        return known

    def parts(self, text: str) -> list[tuple[int, str, str]]:
        """What ``chunk`` gives for each chunk and special token of a text."""
        found: list[tuple[int, str, str]] = []
        at = 0
        for mark in self.marks.finditer(text) if self.marks else ():
            found += map(self.chunk, self.chunks(text[at : mark.start()]))
            found.append((1, str(self.special[mark[0]]), mark[0]))
            at = mark.end()
        found += map(self.chunk, self.chunks(text[at:]))
        return [part for part in found if part[0]]

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces; the vocabulary has no decoder that would glue them."""
        return " ".join([self.tokens[i] for i in ids])

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of ids of a text, the ids and the decoded text."""
        parts = self.parts(text)
        return sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks find the table of chunks filled."""
    return Encoder(tokenizer_json)


def read_tokenizer(docs: DataFrame, path: str) -> str:
    """The vocabulary file as text, read through Spark so that any file system will do."""
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True, with_text: bool = False
) -> DataFrame:
    """Encode every document with the vocabulary file ``tokenizer`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, the SHA-256 of the ids in decimal joined by spaces
    (``ids_sha256``) and of the decoded text (``decoded_sha256``); on request also the ids
    (``ids``) and the decoded text (``decoded``).
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(docs, tokenizer))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids array<int>"
    if with_text:
        schema += ", decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                results = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                columns = [
                    part.column(0),
                    pa.array([n for n, _, _ in results], pa.int64()),
                    pa.array([hashlib.sha256(ids.encode()).hexdigest() for _, ids, _ in results], pa.string()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for _, _, text in results], pa.string()),
                ]
                if with_ids:
                    columns.append(pa.array([list(map(int, ids.split())) for _, ids, _ in results], pa.list_(pa.int32())))
                if with_text:
                    columns.append(pa.array([text for _, _, text in results], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in schema.split(", ")])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, schema)
