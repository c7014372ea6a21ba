"""Byte-level byte-pair encoding of a corpus, each distinct word encoded once.

Texts are cut into words, and all occurrences of a word get the same ids, however often it
occurs. So the words are taken out with their places, encoded once each, joined back and put
in order again:

1. Tasks cut the texts of a block of documents and list the block's distinct words. The
   documents become a sequence of places in that list, so that a word travels once per
   block and not once per occurrence. The list is dealt into rows by a hash of the word.
2. A shuffle brings the rows of equal hashes of all blocks together, where each distinct
   word is encoded once. Rows pass one after the other, so that a word of every block
   fills no memory.
3. A second shuffle joins the ids back to the blocks, which put their documents together
   again and join the ids with the table of token bytes to decode them.

Places, words and ids are compressed row by row, since a corpus may have about as many
distinct words as it has kilobytes.

The vocabulary is a rank file: a token's bytes in Base64, a space and its rank, which is
also its id. A word starts as its bytes; of all adjacent pairs that form a token, the one
with the lowest rank is merged first, the leftmost among equals.

Odd input: a null or empty text has no tokens and decodes to an empty one; null or repeated
ids are passed on; an empty table gives an empty result; columns other than the id and the
text are not read, whatever their names. A word may be as long as a text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brevity.session import stage

#: What a text is cut into.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a block, rows into which its words are dealt, and encoded words that a task remembers.
BLOCK_CHARACTERS = 16_000_000
WORD_ROWS = 64
REMEMBERED = 1_000_000


class Cutter:
    """Cuts texts into words as the tiktoken library does.

    Both pattern engines know the letters and numbers of their own Unicode version. Those that
    only this one knows are found once; texts that hold any are cut with a pattern that takes
    them for other characters.
    """

    def __init__(self) -> None:
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        single = {bytes([i]): i for i in range(256)}
        newer = []
        for kind in (r"\p{L}", r"\p{N}"):
            # With single bytes as tokens, encoding gives back just what the pattern matches.
            theirs = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single, special_tokens={})
            known = set(bytes(theirs.encode_ordinary(every)).decode())
            newer.append("".join(c for c in regex.findall(kind, every) if c not in known))
        letters, numbers = (f"[{regex.escape(n)}]" if n else "[^\\s\\S]" for n in newer)
        self.newer = frozenset("".join(newer))
        self.usual = regex.compile(PATTERN)
        other = rf"(?:[^\s\p{{L}}\p{{N}}]|{letters}|{numbers})"
        exact = PATTERN.replace(r"[^\s\p{L}\p{N}]", other).replace(r" ?\p{L}+", rf" ?(?:(?!{letters})\p{{L}})+")
        self.exact = regex.compile(exact.replace(r" ?\p{N}+", rf" ?(?:(?!{numbers})\p{{N}})+"))

    def words(self, text: str) -> list[str]:
        plain = text.isascii() or self.newer.isdisjoint(text)
        return (self.usual if plain else self.exact).findall(text)


@lru_cache(maxsize=1)
def worker_cutter() -> Cutter:
    """One cutter for all tasks of a Python worker."""
    return Cutter()


def read_ranks(docs: DataFrame, path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids, read through Spark so that any file system will do."""
    lines = docs.sparkSession.read.text(path, wholetext=True).first()[0].splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word."""
    if word in ranks:
        return [ranks[word]]
    end = len(word)
    # A part starts at i and ends where the next one starts.
    following = [*range(1, end + 1), end]
    previous = [*range(-1, end - 1)]
    alive = [True] * end

    def pair(i: int) -> bytes:
        return word[i : following[following[i]]]

    waiting = [(ranks[word[i : i + 2]], i, i + 2) for i in range(end - 1) if word[i : i + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, i, until = heappop(waiting)
        # Pairs that an earlier merge has changed are no longer there.
        if not alive[i] or following[i] >= end or following[following[i]] != until:
            continue
        gone = following[i]
        alive[gone] = False
        following[i] = until
        if until < end:
            previous[until] = i
        for start in (i, previous[i]):
            if start >= 0 and following[start] < end:
                rank = ranks.get(pair(start))
                if rank is not None:
                    heappush(waiting, (rank, start, following[following[start]]))
    return [ranks[word[i : following[i]]] for i in range(end) if alive[i]]


def pack(value: object) -> bytes:
    """A value as compressed bytes. Of the usual methods this one leaves the least of word sequences."""
    return bz2.compress(pickle.dumps(value))


def unpack(packed: bytes) -> object:
    return pickle.loads(bz2.decompress(packed))


def mark_new(places: np.ndarray) -> np.ndarray:
    """0 where a word occurs for the first time and its place + 1 elsewhere; words are listed as they occur."""
    highest = np.maximum.accumulate(places)
    return np.where(np.diff(highest, prepend=-1) > 0, 0, places + 1)


def unmark_new(marked: np.ndarray) -> np.ndarray:
    new = marked == 0
    return np.where(new, np.cumsum(new), marked) - 1


def _cut(docs: DataFrame) -> DataFrame:
    """``(block, part, ids, packed)``: a row for the documents of each block, without a part, and rows for its words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(block: int, ids: pa.Array, places: list[np.ndarray], words: list[str]) -> pa.RecordBatch:
        parts = np.fromiter((zlib.crc32(word.encode()) % WORD_ROWS for word in words), np.uint8, len(words))
        order = np.argsort(parts, kind="stable")
        present, starts = np.unique(parts[order], return_index=True)
        documents = ([len(p) for p in places], mark_new(np.concatenate(places)).astype(">u4"), parts)
        packed = [pack(documents)] + [pack([words[i] for i in part]) for part in np.split(order, starts[1:]) if len(part)]
        columns = [
            pa.array([block] * len(packed), pa.int64()),
            pa.array([None, *present.tolist()], pa.int32()),
            pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(packed), pa.int32()), ids),
            pa.array(packed, pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "part", "ids", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        cutter = worker_cutter()
        for batch in batches:
            texts = batch.column("text")
            start = 0
            while start < batch.num_rows:
                known: defaultdict[str, int] = defaultdict()
                known.default_factory = known.__len__
                places, characters, at = [], 0, start
                while at < batch.num_rows and characters < BLOCK_CHARACTERS:
                    text = texts[at].as_py() or ""
                    places.append(np.fromiter(map(known.__getitem__, cutter.words(text)), np.int64))
                    characters += len(text)
                    at += 1
                ids = pa.concat_arrays([batch.column("doc_id").slice(start, at - start)])
                yield rows(block, ids, places, list(known))
                block += 1
                start = at

    return docs.mapInArrow(cut, f"block long, part int, ids array<{id_type}>, packed binary")


def encode_words(words: DataFrame, ranks: Broadcast) -> DataFrame:
    """``(home, part, encoded)``: for each row of words how many ids each has, and all ids one after the other."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            encoded = []
            for packed in batch.column("packed"):
                if len(known) > REMEMBERED:
                    known.clear()
                words = unpack(packed.as_py())
                for word in words:
                    if word not in known:
                        known[word] = encode_word(word.encode(), ranks.value)
                found = [known[word] for word in words]
                encoded.append(pack((np.array([len(f) for f in found], np.uint32), np.array([i for f in found for i in f], np.uint32))))
            columns = [batch.column("block"), batch.column("part"), pa.array(encoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["home", "part", "encoded"])

    # Rows with the same words follow one another, so what a task has forgotten is rarely needed again.
    together = words.select("block", "part", "packed").repartition("part").sortWithinPartitions("part")
    return together.mapInArrow(encode, "home long, part int, encoded binary")


def encode_documents(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encode every document with the vocabulary of a rank file and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, the SHA-256 of the ids in decimal joined by commas
    (``ids_sha256``) and of the decoded bytes (``decoded_sha256``), and on request ``ids``.
    """
    # The vocabulary has a fixed size, so every worker can hold it.
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs, rank_file))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    cut = stage(_cut(texts), "encoding-places")
    encoded = encode_words(cut.where("part is not null"), ranks)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")

    def assemble(documents: pa.Table, rows: pa.Table) -> pa.Table:
        tokens = {i: token for token, i in ranks.value.items()}
        lengths, marked, parts = unpack(documents["packed"][0].as_py())
        # Rows list their words in the order of the block, so the n-th word of a part is the n-th in its row.
        words: list[list[int]] = [[]] * len(parts)
        places = iter(np.argsort(parts, kind="stable").tolist())
        for row in rows.sort_by("part")["encoded"]:
            counts, ids = unpack(row.as_py())
            ends = np.cumsum(counts).tolist()
            ids = ids.tolist()
            for low, high in zip([0, *ends], ends):
                words[next(places)] = ids[low:high]
        shown = [",".join(map(str, word)) for word in words]
        decoded = [b"".join([tokens[i] for i in word]) for word in words]
        n_ids = np.array([len(word) for word in words], np.int64)
        results: list[list] = [[], [], [], []]
        for order in np.split(unmark_new(marked.astype(np.int64)), np.cumsum(lengths)[:-1]):
            at = order.tolist()
            results[0].append(int(n_ids[order].sum()))
            results[1].append(hashlib.sha256(",".join([shown[i] for i in at]).encode()).hexdigest())
            results[2].append(hashlib.sha256(b"".join([decoded[i] for i in at])).hexdigest())
            if with_ids:
                results[3].append([token for i in at for token in words[i]])
        columns = {
            "doc_id": documents["ids"].combine_chunks().flatten(),
            "n_tokens": pa.array(results[0], pa.int64()),
            "ids_sha256": pa.array(results[1], pa.string()),
            "decoded_sha256": pa.array(results[2], pa.string()),
        }
        if with_ids:
            columns["ids"] = pa.array(results[3], pa.list_(pa.int32()))
        return pa.table(columns)

    documents = cut.where("part is null").select("block", "ids", "packed")
    return documents.groupBy("block").cogroup(encoded.groupBy("home")).applyInArrow(assemble, schema)
