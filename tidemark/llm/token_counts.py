"""Token counts of texts under a word-based BPE vocabulary, without producing tokens.

A word starts as one symbol per byte.  Its symbols form a linked list, and a
heap holds the adjacent pairs that the vocabulary merges; the pair of lowest
rank is merged until none is left.  Each merge removes one symbol, so the
count is the number of symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vocabulary import byte_letters, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048
HELD_WORDS = 1 << 20

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class TokenCounter(dict):
    """Counts tokens of texts; as a mapping, it holds the counts of words met before."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        self._rank = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self._word_end = spec["model"]["end_of_word_suffix"] or ""
        self._letters = byte_letters()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(special)) if special else None

    def __missing__(self, word: str) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = count = self.count_word(word)
        return count

    def count_word(self, word: str) -> int:
        """Symbols of a word less the merges that apply to them."""
        symbols: list[str | None] = [self._letters[b] for b in word.encode()]
        symbols[-1] += self._word_end
        rank = self._rank
        heap = [(rank[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in rank]
        heapq.heapify(heap)
        n = len(symbols)
        symbols.append(None)  # both lists end here, and -1 leads here as well
        before, after = [-1, *range(n)], [*range(1, n + 1), n]
        merges = 0
        while heap:
            _, i, (a, b) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or symbols[j] != b:
                continue
            merged = a + b
            symbols[i], symbols[j] = merged, None
            merges += 1
            after[i] = k = after[j]
            before[k] = i
            h = before[i]
            if (pair := (symbols[h], merged)) in rank:
                heapq.heappush(heap, (rank[pair], h, pair))
            if (pair := (merged, symbols[k])) in rank:
                heapq.heappush(heap, (rank[pair], i, pair))
        return n - merges

    def count(self, text: str | None) -> int:
        """Tokens of a text; each special string in it is one."""
        if not text:
            return 0
        parts = self._special.split(text) if self._special else [text]
        total = len(parts) - 1
        for part in parts:
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            total += sum(map(self.__getitem__, _WORD.findall(part.lower())))
        return total


@cache
def _counter(content: bytes) -> TokenCounter:
    """One counter for all tasks of a worker, so that words met before stay known."""
    return TokenCounter(content)


def token_counts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no bytes and no tokens.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the ``documents`` table, and which texts exceed a context of 2,048 tokens."""
    counts = token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
