"""Passages of fifty words or more that repeat across documents, found by super-k-mers.

Every window of fifty words has a minimiser, the least hash among its ten-word
grams.  Consecutive windows with one minimiser form a super-k-mer, which
travels as one packed string to the minimiser's bucket.  Equal windows have
equal minimisers, so sorting a bucket's windows brings them together.

What cannot repeat stays where it is: copies of a whole text are settled by
its digest, and only minimisers that two texts share are packed.  A minimiser
shared by very many texts would overfill its bucket, so its windows are
digested one by one and reduced before the shuffle instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.grams import byte_rule, ngram_hashes, word_chunks
from tidemark.session import checkpointed

WINDOW_WORDS = 50
GRAM_WORDS = 10
COMMON_TEXTS = 1024
BUCKET_ROWS = 1 << 14
BROADCAST_ROWS = 1 << 21


def minimisers(words: np.ndarray) -> np.ndarray:
    """The least ten-word gram hash of each window."""
    least, span, width = ngram_hashes(words, GRAM_WORDS), 1, WINDOW_WORDS - GRAM_WORDS + 1
    if len(least) < width:
        return np.empty(0, np.uint64)
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end of the last."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rule = byte_rule()
    for batch in batches:
        for at, words in word_chunks(batch.column(1), rule):
            rows = []
            for i in range(len(words.first) - 1):
                own = words.of(i)
                text = words.data[words.start[own][0] : words.end[own][-1]].tobytes() if own.start < own.stop else b""
                rows.append((own.stop - own.start, _digest(text.split()), np.unique(minimisers(words.hash[own])).view(np.int64)))
            n, digest, least = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(rows)), pa.array(n, pa.int64()), pa.array(digest), pa.array(least, pa.list_(pa.int64()))],
                names=["doc_id", "n_words", "digest", "minimisers"])


def _listed_runs(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Per text: id, word hashes, words, minimisers, and start and end of each super-k-mer that the row lists."""
    for at, words in word_chunks(batch.column(1), byte_rule()):
        for i in range(len(words.first) - 1):
            own = words.of(i)
            least = minimisers(words.hash[own])
            bounds = _runs(least)
            wanted = np.isin(least[bounds[:-1]], batch.column(2)[at + i].values.to_numpy().view(np.uint64))
            text = words.data[words.start[own][0] : words.end[own][-1]].tobytes().split()
            yield batch.column(0)[at + i].as_py(), words.hash[own], text, least, bounds[:-1][wanted], bounds[1:][wanted]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed super-k-mers of each text as packed strings."""
    for batch in batches:
        for doc, _, words, least, start, end in _listed_runs(batch):
            packed = [b" ".join(words[a : b + WINDOW_WORDS - 1]) for a, b in zip(start, end, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[start].view(np.int64)), pa.array([doc] * len(start), pa.int64()), pa.array(start), pa.array(packed, pa.binary()).cast(pa.string())],
                names=["minimiser", "doc_id", "start", "words"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the listed super-k-mers, one digest each."""
    for batch in batches:
        for doc, hashes, _, least, start, end in _listed_runs(batch):
            at = np.concatenate([np.arange(a, b) for a, b in zip(start, end, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[at].view(np.int64)), pa.array(ngram_hashes(hashes, WINDOW_WORDS)[at].view(np.int64)), pa.array([doc] * len(at), pa.int64()), pa.array(at)],
                names=["minimiser", "window", "doc_id", "start"])


def _sort_bucket(table: pa.Table) -> pa.Table:
    """Windows of a bucket that a text with a smaller id has too, as runs."""
    table = table.combine_chunks()
    windows, rows, starts = [], [], []
    first = table["start"].to_numpy()
    texts = table["words"].combine_chunks()
    for at, words in word_chunks(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, byte_rule()):
        for i in range(len(words.first) - 1):
            windows.append(ngram_hashes(words.hash[words.of(i)], WINDOW_WORDS))
            rows.append(np.full(len(windows[-1]), at + i))
            starts.append(first[at + i] + np.arange(len(windows[-1])))
    window, row, start = np.concatenate(windows), np.concatenate(rows), np.concatenate(starts)
    minimiser, doc = table["minimiser"].to_numpy()[row], table["doc_id"].to_numpy()[row]
    order = np.lexsort((doc, window, minimiser))
    minimiser, window, doc, start = minimiser[order], window[order], doc[order], start[order]
    new = np.concatenate([[True], (window[1:] != window[:-1]) | (minimiser[1:] != minimiser[:-1])])
    earliest = doc[new][np.cumsum(new) - 1]
    doc, start = doc[doc > earliest], start[doc > earliest]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    bounds = _runs(start - np.arange(len(start)) + (np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 40)) if len(doc) else np.zeros(1, np.int64)
    return pa.table({"doc_id": doc[bounds[:-1]], "start": start[bounds[:-1]], "windows": np.diff(bounds)})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests = [], []
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            words = text.as_py().encode().split()
            keep = np.ones(len(words), bool)
            for run in runs.as_py():
                keep[run["start"] : run["start"] + run["windows"] + WINDOW_WORDS - 1] = False
            removed.append(len(words) - int(keep.sum()))
            digests.append(_digest(list(compress(words, keep))))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(removed, pa.int64()), pa.array(digests, pa.string())], names=["doc_id", "removed", "rest"])


def _with(texts: DataFrame, side: DataFrame, rows: int) -> DataFrame:
    return texts.join(F.broadcast(side) if rows <= BROADCAST_ROWS else side, "doc_id")


def repeated_runs(texts: DataFrame, first: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``windows`` of runs of windows that a text with a smaller id has too."""
    listed = first.select("doc_id", F.explode("minimisers").alias("minimiser"))
    shared = listed.groupBy("minimiser").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    listed = checkpointed(listed.join(shared, "minimiser").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("texts") <= COMMON_TEXTS, F.col("minimiser"))).alias("rare"),
        F.collect_list(F.when(F.col("texts") > COMMON_TEXTS, F.col("minimiser"))).alias("common")))
    n = listed.agg(F.sum(F.size("rare")).alias("rare"), F.sum(F.size("common")).alias("common")).first()

    rare = _with(texts, listed.select("doc_id", "rare").where("size(rare) > 0"), n.rare or 0)
    packed = rare.mapInArrow(_pack, "minimiser long, doc_id long, start long, words string")
    bucket = F.pmod(F.xxhash64("minimiser"), F.lit(1 + (n.rare or 0) // BUCKET_ROWS).cast("long"))
    sorted_out = packed.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(
        _sort_bucket, "doc_id long, start long, windows long")
    if not n.common:
        return sorted_out

    common = _with(texts, listed.select("doc_id", "common").where("size(common) > 0"), n.common)
    windows = common.mapInArrow(_windows, "minimiser long, window long, doc_id long, start long")
    earliest = windows.groupBy("minimiser", "window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    again = windows.join(earliest.where("latest > earliest"), ["minimiser", "window"]).where("doc_id > earliest")
    return sorted_out.union(again.select("doc_id", "start", F.lit(1).cast("long")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` for every row of ``docs``.

    Reads ``doc_id`` (integer, unique) and ``text``; other columns are
    ignored.  A word is removed when a window of fifty words around it also
    occurs in a document with a smaller id, judged on the texts as given.
    The digest is of the words left, joined by single spaces.  A null or
    empty text has no words; texts under fifty words lose none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = checkpointed(texts.mapInArrow(_mark, "doc_id long, n_words long, digest string, minimisers array<long>"))
    long = marked.where(F.col("n_words") >= WINDOW_WORDS)
    firsts = long.groupBy("digest").agg(F.min("doc_id").alias("first"))
    judged = marked.drop("minimisers").join(firsts, "digest", "left")

    lead = long.join(firsts, F.col("doc_id") == F.col("first"), "left_semi")
    runs = repeated_runs(texts, lead).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    runs = checkpointed(runs)
    left = _with(texts, runs, runs.count()).mapInArrow(_remove, "doc_id long, removed long, rest string")

    copy = F.col("doc_id") > F.col("first")
    return judged.join(left, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.lit(_digest([]))).otherwise(F.coalesce("rest", "digest")).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of the ``documents`` table once repeated passages are removed."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
