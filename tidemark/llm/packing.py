"""Packing tokenized documents into fixed-length sequences with little padding.

A document is cut into full sequences and a tail.  Tails are balanced over
windows by Karmarkar-Karp differencing: the two partial partitions with the
largest imbalance are merged, the fullest windows of one with the emptiest of
the other, until one partition is left.  Windows come out nearly equal; if the
fullest exceeds the capacity, the balancing starts again with one more.

Documents are dealt by the hash of their id into groups of bounded expected
size, and each group is balanced by itself.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.vocabulary import byte_letters, tokenizer_file

SEQUENCE_TOKENS = 1024
TAIL_TOKENS = 256
GROUP_DOCS = 512
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class Encoder:
    """Token ids of a byte-level BPE file, special strings in a text included."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {b"".join(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._content = content
        self._fast = tiktoken.Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return np.array(self._fast.encode(text, allowed_special="all"), np.uint32)
        except ValueError:  # the split pattern gives up on very long runs of white space
            slow = Tokenizer.from_str(self._content.decode())
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def _encoder(content: bytes) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(content)


def balanced(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` in nearly equal windows, none over ``capacity`` (which no single size exceeds)."""
    count = max(1, -(-sum(sizes) // capacity))
    while sizes:
        windows = _difference(sizes, count)
        if max(total for total, _ in windows) <= capacity:
            return [members for _, members in windows if members]
        count += 1
    return []


def _difference(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """One partition of ``sizes`` into at most ``count`` windows, fullest first; empty windows are left out."""
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a), (_, tie, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = a[: count - len(b)] + b[: count - len(a)]
        for x, y in zip(a[count - len(b) :], reversed(b[count - len(a) :]), strict=True):
            merged.append((x[0] + y[0], x[1] + y[1]))
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == count else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    return heap[0][2]


def _cut(content, keep_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's pieces: full sequences, then its tail in parts of ``TAIL_TOKENS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, kept = [], []
                for doc, text in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns), strict=True):
                    ids = np.append(encoder.ids(text or ""), np.uint32(END_ID))
                    full = len(ids) - len(ids) % SEQUENCE_TOKENS
                    cuts = [*range(0, full, SEQUENCE_TOKENS), *range(full, len(ids), TAIL_TOKENS), len(ids)]
                    for a, b in zip(cuts, cuts[1:]):
                        part = ids[a:b]
                        rows.append((doc, a, b - a, zlib.crc32(part.astype("<u4").tobytes()), len(ids)))
                        kept.append(part.astype(np.int32))
                arrays = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if keep_ids:
                    bounds = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(kept))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def _place(table: pa.Table) -> pa.Table:
    """A group's pieces with their sequence and place in it."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    length = table["length"].to_numpy()
    full = np.flatnonzero(length == SEQUENCE_TOKENS)
    rest = np.flatnonzero(length < SEQUENCE_TOKENS)
    sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    sequence[full] = np.arange(len(full))
    for i, members in enumerate(balanced(length[rest].tolist(), SEQUENCE_TOKENS)):
        own = rest[sorted(members)]
        sequence[own] = len(full) + i
        offset[own] = np.cumsum(length[own]) - length[own]
    sequence += table["pack_group"].to_numpy() << 32
    return table.drop_columns("pack_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def packed(docs: DataFrame, tokenizer: bytes, keep_ids: bool = False) -> DataFrame:
    """Pieces of ``docs`` with their sequence; every token id lies in exactly one piece.

    Reads ``doc_id`` (integer, unique) and ``text``; other columns are
    ignored.  Each document ends with id 0, so a null or empty text is one
    token.  Returns ``doc_id``, ``start`` and ``length`` in the document's ids,
    ``ids_crc32``, ``doc_tokens``, with ``keep_ids`` the ``ids`` themselves, then
    ``sequence_id`` and ``offset``.  Sequences hold at most 1,024 tokens without
    gaps.  An empty table gives an empty result.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    columns = _PIECES + (", ids array<int>" if keep_ids else "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(_cut(content, keep_ids), columns)
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups).cast("long"))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(
        _place, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the ``documents`` table and its place in the packed sequences."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(TOKENIZER))
