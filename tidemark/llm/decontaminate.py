"""Benchmark passages inside training documents, found by winnowing.

Every ten words of a benchmark item are a window; the least hash among the
window's five-word grams is its fingerprint.  Equal windows have equal
fingerprints at the same place, so looking up the fingerprints of a document
finds every window it shares with an item.  Each match is extended to the
window's ten words and compared word by word.  Items of fewer than ten words
are one window, with all its words as the gram.

Documents are read once: a bit map of the benchmark's fingerprints is held
against each gram while the document's words are at hand, and only grams that
pass go on, with the words around them.  A larger benchmark gets a larger map,
and grams that pass by chance fall out of the exact join that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpointed

WINDOW_WORDS = 10
GRAM_WORDS = 5
GRAMS = WINDOW_WORDS - GRAM_WORDS + 1
BROADCAST_WINDOWS = 1 << 17
MAX_MAP_WORDS = 1 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) words of letters, digits and characters beyond ASCII; a null text has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _gram(words: Column, at: Column, n: int) -> Column:
    """Hash of ``n`` words from the zero-based position ``at``."""
    return F.xxhash64(F.lit(n), *[F.get(words, at + i) for i in range(n)])


def _range(n: Column) -> Column:
    """0 to n - 1, empty for n below 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _grams(words: Column, n: int) -> Column:
    return F.transform(_range(F.size(words) - (n - 1)), lambda i: _gram(words, i, n))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window of the items: ``gram``, its place ``skip`` in the window, ``words`` and ``item_id``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w"))
    items = items.where("item_id IS NOT NULL").withColumn("g", _grams(F.col("w"), GRAM_WORDS))
    long = items.where(F.size("w") >= WINDOW_WORDS).select(
        "item_id", "w", "g", F.explode(_range(F.size("w") - (WINDOW_WORDS - 1))).alias("at"))
    around = F.slice("g", F.col("at") + 1, GRAMS)
    long = long.select(
        F.array_min(around).alias("gram"),
        (F.array_position(around, F.array_min(around)) - 1).cast("int").alias("skip"),
        F.slice("w", F.col("at") + 1, WINDOW_WORDS).alias("words"), "item_id")
    whole = F.coalesce(*[F.when(F.size("w") == n, _gram(F.col("w"), F.lit(0), n)) for n in range(1, WINDOW_WORDS)])
    short = items.where(F.size("w").between(1, WINDOW_WORDS - 1)).select(
        whole.alias("gram"), F.lit(0).alias("skip"), F.col("w").alias("words"), "item_id")
    return long.union(short).distinct()


def _bit_map(windows: DataFrame, words: int) -> Column:
    """The fingerprints as ``words`` 64-bit integers, one bit for each hash modulo their number."""
    slot = F.pmod("gram", F.lit(64 * words))
    set_bits = windows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    every = windows.sparkSession.range(words).join(set_bits, F.col("id") == F.col("word"), "left")
    listed = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(listed, lambda x: x.bits)).scalar()


def _candidates(words: Column, n: int, bit_map: Column, size: int) -> Column:
    """Places of ``n``-word grams that the map knows, with the words a window around them can hold."""
    def known(gram: Column) -> Column:
        slot = F.pmod(gram, F.lit(64 * size))
        bits = F.get(bit_map, F.shiftright(slot, 6).cast("int"))
        return F.call_function("getbit", bits, slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    before = GRAMS - 1 if n == GRAM_WORDS else 0
    found = F.filter(F.transform(_grams(words, n), lambda g, i: F.struct(i.alias("at"), g.alias("gram"))), lambda x: known(x.gram))
    return F.transform(found, lambda x: F.struct(
        x["at"].alias("at"), x.gram.alias("gram"), F.greatest(x["at"] - before, F.lit(0)).alias("from"),
        F.slice(words, F.greatest(x["at"] - before, F.lit(0)) + 1, n + 2 * before).alias("near")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs``: its words, those inside a benchmark window, and the items found.

    Reads ``doc_id`` (unique) and ``text`` of ``docs``, and ``item_id`` and
    ``text`` of ``benchmark``; other columns are ignored.  Returns ``doc_id``,
    ``n_words``, ``n_hit``, ``items`` (sorted item ids as strings) and ``spans``
    (distinct matched windows: first word and number of words).  A null text
    has no words; an item without words or id matches nothing; without items
    no document is hit.
    """
    windows = checkpointed(benchmark_windows(benchmark))
    known = windows.groupBy(F.size("words").alias("n")).count().collect()
    lengths = {r["n"] if r["n"] < WINDOW_WORDS else GRAM_WORDS for r in known}
    total = sum(r["count"] for r in known)
    size = min(MAX_MAP_WORDS, 1 << max(8, (total // 2).bit_length()))

    read = docs.select(F.col("doc_id"), words_of(F.col("text")).alias("words"), _bit_map(windows, size).alias("bit_map"))
    empty = F.array().cast("array<struct<at:int,gram:bigint,from:int,near:array<string>>>")
    found = F.concat(empty, *[_candidates(F.col("words"), n, F.col("bit_map"), size) for n in sorted(lengths)])
    marked = checkpointed(read.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found")))

    start = F.col("f.at") - F.col("skip")
    tried = marked.select("doc_id", F.explode("found").alias("f")).join(
        F.broadcast(windows) if total <= BROADCAST_WINDOWS else windows, F.col("f.gram") == F.col("gram"))
    fits = (start >= F.col("f.from")) & (
        F.slice("f.near", F.greatest(start - F.col("f.from"), F.lit(0)) + 1, F.size("words")) == F.col("words"))
    hits = tried.where(fits).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct(start.alias("start"), F.size("words").alias("length")))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    hits = hits.withColumn("n_hit", F.size(covered).cast("long"))
    return marked.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every row of the ``documents`` table, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
