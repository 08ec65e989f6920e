"""Alignment of two tokenizers over the same texts, by sparse incidence matrices.

Each tokenizer's tokens are rows of a matrix whose columns are the bytes of
the text.  The product of one such matrix with the other's transpose, row by
row, holds how many bytes two tokens share: its non-zeros are the links.
Bytes where tokens of both sides end cut the texts into groups; the group
incidence matrices, multiplied alike, link all tokens of one group.  Both
kinds of matrix are kept as plain offset and column arrays.

How often a pair of ids is linked in the whole corpus comes from a second
pass.  Frequent pairs are few and go to every task as sorted arrays of bounded
size; the occurrences of the others are joined with their counts, which is
free of hot keys, as a pair with many occurrences is never among them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.vocabulary import byte_letters, tokenizer_file
from tidemark.session import checkpointed, written

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BATCH_BYTES = 1 << 20
ID_BITS = 20
HELD_PAIRS = 1 << 20

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Matrix:
    """A 0-1 matrix by rows: row ``i`` has ones in ``column[start[i]:start[i + 1]]``."""

    start: np.ndarray
    column: np.ndarray

    @classmethod
    def of_runs(cls, ends: np.ndarray) -> Matrix:
        """Rows that cover consecutive runs of columns, given where each run ends."""
        start = np.concatenate([[0], ends]).astype(np.int64)
        return cls(start, np.arange(start[-1]))

    def transposed(self, columns: int) -> Matrix:
        row = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        order = np.argsort(self.column, kind="stable")
        return Matrix(np.searchsorted(self.column[order], np.arange(columns + 1)), row[order])


def product_sizes(a: Matrix, b: Matrix) -> np.ndarray:
    """For each row of ``a`` how many ones of ``b`` its product row adds up."""
    each = np.concatenate([[0], np.cumsum(np.diff(b.start)[a.column])])
    return np.diff(each[a.start])


def product(a: Matrix, b: Matrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every non-zero of ``a`` times ``b``, in row order.

    A product row is the sum of the rows of ``b`` that the row of ``a`` names.
    """
    size = np.diff(b.start)[a.column]
    row = np.repeat(np.repeat(np.arange(len(a.start) - 1), np.diff(a.start)), size)
    skipped = np.cumsum(size) - size
    column = b.column[np.arange(len(row)) + np.repeat(b.start[a.column] - skipped, size)]
    width = int(b.column.max()) + 1 if len(b.column) else 1
    key, value = np.unique(row * width + column, return_counts=True)
    return key // width, key % width, value


class ByteTokenizer:
    """Ids of a byte-level BPE file and each id's bytes; special strings are plain text."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {b"".join(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._content = content
        self._fast = tiktoken.Encoding("alignment", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [self._one(" " + t) for t in texts]

    def _one(self, text: str) -> list[int]:
        try:
            return self._fast.encode_ordinary(text)
        except ValueError:  # the split pattern gives up on very long runs of white space
            slow = Tokenizer.from_str(self._content.decode())
            slow.encode_special_tokens = True
            return slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """Ids of a sentencepiece model, which puts a space before the text, and each id's bytes."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@dataclass
class Side:
    """One tokenizer's tokens over consecutive texts: ids, ends in bytes, and tokens before each text."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: list[list[int]], size: np.ndarray) -> Side:
        flat = np.fromiter((i for one in ids for i in one), np.int64, sum(map(len, ids)))
        return cls(flat, np.cumsum(size[flat]), np.concatenate([[0], np.cumsum([len(one) for one in ids])]).astype(np.int64))


@dataclass
class Aligned:
    """Links and groups of two sides over consecutive texts."""

    a: Side
    b: Side
    links: tuple[np.ndarray, np.ndarray, np.ndarray]
    a_groups: Matrix
    b_groups: Matrix
    group_first: np.ndarray

    def group_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of tokens of one group."""
        return product(self.a_groups.transposed(len(self.a.ids)), self.b_groups)


def align(a: Side, b: Side) -> Aligned:
    size = int(a.ends[-1]) if len(a.ends) else 0
    links = product(Matrix.of_runs(a.ends), Matrix.of_runs(b.ends).transposed(size))
    both = np.intersect1d(a.ends, b.ends, assume_unique=True)
    # A group's tokens follow each other, so its row is a run of tokens.
    rows = [Matrix.of_runs(np.searchsorted(side.ends, both, "right")) for side in (a, b)]
    text_ends = np.concatenate([[0], a.ends])[a.first]
    return Aligned(a, b, links, *rows, np.searchsorted(both, text_ends, "right"))


class _Written:
    """Ids as text, with what follows them inside a group, at its middle and at its end."""

    def __init__(self, a: int, b: int):
        text = lambda n, mark: np.array([f"{i}{mark}" for i in range(n)], object)
        self.a, self.a_last, self.b, self.b_last = text(a, ","), text(a, "|"), text(b, ","), text(b, ";")

    def groups(self, x: Aligned) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(x.a.ids) + len(x.b.ids), object)
        a_start, b_start = x.a_groups.start, x.b_groups.start
        a_at = np.arange(len(x.a.ids)) + np.repeat(b_start[:-1], np.diff(a_start))
        b_at = np.arange(len(x.b.ids)) + np.repeat(a_start[1:], np.diff(b_start))
        out[a_at], out[b_at] = self.a[x.a.ids], self.b[x.b.ids]
        out[a_at[a_start[1:] - 1]] = self.a_last[x.a.ids[a_start[1:] - 1]]
        out[b_at[b_start[1:] - 1]] = self.b_last[x.b.ids[b_start[1:] - 1]]
        first = x.a.first + x.b.first
        return ["".join(out[i:j])[:-1] for i, j in zip(first, first[1:])]


@cache
def _tools(byte_content: bytes, piece_content: bytes) -> tuple[ByteTokenizer, PieceTokenizer, list[np.ndarray], _Written]:
    """Both tokenizers, the byte lengths of their ids and the ids as text, once per worker."""
    a, b = ByteTokenizer(byte_content), PieceTokenizer(piece_content)
    sizes = [np.array([len(t) for t in side.bytes], np.int64) for side in (a, b)]
    return a, b, sizes, _Written(len(a.bytes), len(b.bytes))


_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, pairs array<long>, times array<int>"


def _aligned_batch(docs: list, texts: list[str], tools: tuple) -> pa.RecordBatch:
    a, b, sizes, text_of = tools
    a_ids, b_ids = a.ids(texts), b.ids(texts)
    for i, text in enumerate(texts):
        given = (" " + text).encode()
        if not text or any(b"".join(map(side.bytes.__getitem__, ids[i])) != given for side, ids in ((a, a_ids), (b, b_ids))):
            a_ids[i], b_ids[i] = [], []
    x = align(Side.of(a_ids, sizes[0]), Side.of(b_ids, sizes[1]))
    row, column, _ = x.links
    doc = np.searchsorted(x.a.first, row, "right") - 1
    key, times = np.unique((doc << 2 * ID_BITS) + (x.a.ids[row] << ID_BITS) + x.b.ids[column], return_counts=True)
    bounds = np.searchsorted(key, np.arange(len(texts) + 1) << 2 * ID_BITS)
    listed = lambda values, kind: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
    in_group = np.concatenate([[0], np.cumsum(np.diff(x.a_groups.start) * np.diff(x.b_groups.start))])
    return pa.RecordBatch.from_arrays([
        pa.array(docs, pa.int64()), pa.array(np.diff(x.a.first)), pa.array(np.diff(x.b.first)), pa.array(np.diff(x.group_first)),
        pa.array(np.bincount(doc, minlength=len(texts))), pa.array(np.diff(in_group[x.group_first])), pa.array(text_of.groups(x)),
        listed(key & ((1 << 2 * ID_BITS) - 1), pa.int64()), listed(times, pa.int32()),
    ], names=[c.split()[0] for c in _COLUMNS.split(", ")])


def alignments(docs: DataFrame, byte_tokenizer: bytes, piece_tokenizer: bytes) -> DataFrame:
    """How the tokens of both tokenizers lie over each other in every row's whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns numbers
    of tokens (``n_a``, ``n_b``), ``n_groups``, ``n_links`` (token pairs that
    share bytes), ``n_group_links`` (token pairs of one group), ``groups`` as
    text, and the linked id pairs (``pairs``, the first id shifted left by
    ``ID_BITS``) with how often each occurs (``times``).  A null or empty text,
    or one that a tokenizer changes, has no tokens.
    """
    content = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tools(*content.value)
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield _aligned_batch(ids, texts, tools)
                    ids, texts, size = [], [], 0
            if ids:
                yield _aligned_batch(ids, texts, tools)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, _COLUMNS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, its links ``n`` in all texts, and ``best``: whether no pair of its second id has more."""
    counts = checkpointed(aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(
        F.sum("times").alias("n")))
    second = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    top = counts.groupBy(second.alias("second")).agg(F.max("n").alias("top"))
    return counts.join(top, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("top")).alias("best"))


def _looked_up(held) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the pairs that ``held`` knows, and the pairs that it doesn't know."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = held.value
        for batch in batches:
            asked, times = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (1, 2))
            sizes = np.array(batch.column(1).value_lengths())
            at = np.searchsorted(pair[:-1], asked)
            known = pair[at] == asked
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(np.where(known, x, 0))])[bounds]), pa.int64())
            rest = np.concatenate([[0], np.cumsum(~known)])[bounds]
            left = lambda x, kind: pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(x[~known], kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), total(times * best[at]), total(times * n[at]), left(asked, pa.int64()), left(times, pa.int32())],
                names=["row", "n_best", "count_sum", "pairs", "times"])

    return run


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Stored ``aligned`` rows with ``n_best`` and ``count_sum`` in place of their pairs.

    ``n_best`` counts the links whose pair is the most frequent one of its
    second id, ties included; ``count_sum`` adds up the counts of all links.
    ``row`` must tell the rows apart; it is dropped.
    """
    context = aligned.sparkSession.sparkContext
    counts = checkpointed(pair_counts(aligned))
    power = (F.length(F.bin("n")) - 1).alias("power")
    least, total = 62, 0
    for p, pairs in sorted(counts.groupBy(power).count().collect(), reverse=True):
        total += pairs
        if total > HELD_PAIRS:
            break
        least = p
    frequent = F.col("n") >= F.lit(1 << least)
    held = counts.where(frequent).toArrow().sort_by("pair")
    column = lambda name, end: np.append(held[name].to_numpy(), end).astype(np.int64)
    found = aligned.select("row", "pairs", "times").mapInArrow(
        _looked_up(context.broadcast((column("pair", -1), column("n", 0), column("best", 0)))),
        "row long, n_best long, count_sum long, pairs array<long>, times array<int>")
    rare = found.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(
        counts.where(~frequent), F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    sums = found.select("row", "n_best", "count_sum").join(rare, "row", "left").select(
        "row", *[(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))])
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers cut each text of the ``documents`` table, with a digest of the shared groups."""
    aligned = alignments(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    stored = written(aligned.select("*", digest.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")).drop("groups"), "alignments")
    return with_pair_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
