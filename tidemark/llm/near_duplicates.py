"""Near-duplicate documents by word shingles: every pair above a Jaccard similarity, found once.

A document's set is its distinct five-word shingles.  Its signature keeps 15
bits of each of 32 min-hashes, in eight chunks of four.  Two signatures that
differ in at most 15 places agree, by pigeonhole, in three of four places of
some chunk, so enumerating the one allowed error of each chunk (four keys)
finds every such pair: a multi-index Hamming join.

Texts with a common template share keys though they are far from similar.  So
documents that share a key are first compared by a longer sketch: the least
shingle hash of each of 128 ranges, one byte each.  Only those at least 55 %
similar by it, over five standard errors below the limit, are tied.  What hangs
together by such ties forms a family, and full sets are compared inside
families only.

Skew: equal sets are one class from the start.  Documents of a common key and
of a large family are compared in blocks of bounded size, each pair of blocks
being a group of its own, and a block pair returns a spanning forest of its
links, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.grams import byte_rule, mix, shingle_set, word_chunks
from tidemark.operators.components import connected_components
from tidemark.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CHUNKS = 8
PLACES = 4
PLACE_BITS = 15
SKETCH_BITS = 7
SKETCH_PERCENT = 55
KEY_DOCS = 1 << 10
TASK_ROWS = 1 << 14
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 20
BROADCAST_ROWS = 1 << 20

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, CHUNKS * PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The min-hash places of a shingle set, ``PLACES`` packed into each of ``CHUNKS`` integers."""
    least = np.full(CHUNKS * PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _SEEDS).min(0), out=least)
    places = (mix(least) & np.uint64((1 << PLACE_BITS) - 1)).reshape(CHUNKS, PLACES)
    return (places << np.arange(0, PLACES * PLACE_BITS, PLACE_BITS, dtype=np.uint64)).sum(1).astype(np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """A byte of the least hash in each of ``1 << SKETCH_BITS`` equal ranges, 0 for an empty range; hashes are sorted."""
    shift = np.uint64(64 - SKETCH_BITS)
    first = np.searchsorted(shingles, np.arange(1 << SKETCH_BITS, dtype=np.uint64) << shift)
    least = np.append(shingles, np.uint64(0))[first]
    there = (first < len(shingles)) & (least >> shift == np.arange(1 << SKETCH_BITS, dtype=np.uint64))
    return np.where(there, 1 + mix(least) % np.uint64(255), 0).astype(np.uint8).tobytes()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rule = byte_rule(lower=True)
    for batch in batches:
        for at, words in word_chunks(batch.column(1), rule):
            sets = [shingle_set(words.hash[words.of(i)], SHINGLE_WORDS) for i in range(len(words.first) - 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum().astype(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    pa.array([int(mix(~s).sum().astype(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "sketch"],
            )


def _keys(signature: str) -> Column:
    """One key for each chunk and each place of it that may differ."""
    place = (1 << PLACE_BITS) - 1
    every = (1 << (PLACES * PLACE_BITS)) - 1
    return F.array(*[
        F.xxhash64(F.lit(PLACES * c + p), F.col(signature)[c].bitwiseAND(F.lit(every ^ (place << (PLACE_BITS * p)))))
        for c in range(CHUNKS) for p in range(PLACES)])


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first one that it hangs together with."""
    n = len(linked)
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        new = np.where(linked, root[None, :], n).min(1)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def close_sketches(sketches: np.ndarray) -> np.ndarray:
    """Which pairs of sketches agree in enough of the ranges that are not empty in both."""
    n, size = sketches.shape
    filled = (sketches > 0).astype(np.float32)
    either = size - (1 - filled) @ (1 - filled).T
    words = np.ascontiguousarray(sketches).view(np.uint64)
    low, same = np.uint64(0x7F7F7F7F7F7F7F7F), np.zeros((n, n), np.uint16)
    for word in words.T:
        differ = word[:, None] ^ word[None, :]
        same += np.bitwise_count(~(((differ & low) + low) | differ | low))  # one bit for each equal byte
    return 100 * (same - (size - either)) >= SKETCH_PERCENT * either


def _tie(table: pa.Table) -> pa.Table:
    """For each group of a task, its documents with the first one that they are tied to."""
    table = table.sort_by([(c, "ascending") for c in ("key", "low", "high", "rep")])
    ids, sketches = table["rep"].to_numpy(), np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
    group = np.stack([table[c].to_numpy() for c in ("key", "low", "high")])
    cuts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1), len(ids)]
    lead = np.concatenate([ids[a:b][roots(close_sketches(sketches[a:b]))] for a, b in zip(cuts, cuts[1:])])
    tied = lead != ids
    return pa.table({"rep": ids[tied], "lead": lead[tied]})


def _block_pairs(rows: DataFrame, blocks: str) -> DataFrame:
    """Rows dealt to ``blocks`` blocks by ``rep`` and sent to every pair of blocks (``low``, ``high``) that theirs is in."""
    own = F.pmod(F.xxhash64("rep"), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    dealt = rows.select("*", own.alias("own"), other.alias("other")).where(f"own != other OR {blocks} = 1")
    return dealt.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).drop("own", "other", blocks)


def _families(classes: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every class with a candidate partner."""
    keyed = classes.select("rep", F.explode(_keys("signature")).alias("key"))
    shared = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / KEY_DOCS).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = checkpointed(_block_pairs(keyed.join(shared.drop("n"), "key"), "blocks"))
    tasks = F.lit(max(1, -(-met.count() // TASK_ROWS))).cast("long")
    grouped = met.join(classes.select("rep", "sketch"), "rep").groupBy(F.pmod(F.xxhash64("key", "low", "high"), tasks).alias("task"))
    return connected_components(checkpointed(grouped.applyInArrow(_tie, "rep long, lead long").distinct()))


def linked_forest(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each set the index of the first set it hangs together with, over all pairs at least ``percent`` similar."""
    n = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    _, which, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    keep = seen[which] > 1
    _, which = np.unique(which[keep], return_inverse=True)
    owner = owner[keep]
    order = np.argsort(which, kind="stable")
    which, owner = which[order], owner[order]
    common = np.zeros((n, n), np.float64)
    slab = max(256, (1 << 22) // n)
    for low in range(0, int(which[-1]) + 1 if len(which) else 0, slab):
        a, b = np.searchsorted(which, (low, low + slab))
        has = np.zeros((n, slab), np.float32)
        has[owner[a:b], which[a:b] - low] = 1
        common += has @ has.T
    either = size[:, None] + size[None, :] - common
    return roots(100 * common >= percent * either)


def _compare(table: pa.Table) -> pa.Table:
    ids, sets = table.column("rep").to_numpy(), []
    for _, words in word_chunks(table.column("text").combine_chunks(), byte_rule(lower=True)):
        sets += [shingle_set(words.hash[words.of(i)], SHINGLE_WORDS) for i in range(len(words.first) - 1)]
    order = np.argsort(ids)
    root = linked_forest([sets[i] for i in order])
    return pa.table({"rep": ids[order], "lead": ids[order][root]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Reads ``doc_id`` (integer, unique) and ``text``; other columns are
    ignored.  Two documents are linked when their shingle sets are at least
    75 % similar (Jaccard); ``component_id`` is the least id reachable over
    links and ``kept`` marks that document.  Fewer than five words make one
    shingle.  A document without text or words has an empty set and is a
    component of its own.  A row without an id is kept and joins no other.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = checkpointed(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>, sketch binary"))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = marked.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(
        F.min("doc_id").alias("rep"), F.any_value("signature").alias("signature"), F.any_value("sketch").alias("sketch"))
    classes = checkpointed(classes)
    families = checkpointed(_families(classes))

    few = families.count() <= BROADCAST_ROWS
    members = texts.withColumnRenamed("doc_id", "rep").join(
        F.broadcast(families) if few else families, F.col("rep") == F.col("node"))
    heavy = families.join(classes, F.col("node") == F.col("rep")).groupBy("root").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
    sizes = heavy.select("root", F.ceil(F.greatest(
        F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    paired = _block_pairs(members.join(F.broadcast(sizes) if few else sizes, "root").select("root", "rep", "text", "blocks"), "blocks")
    # Kept, as finding components reads the links twice.
    links = checkpointed(paired.groupBy("root", "low", "high").applyInArrow(_compare, "rep long, lead long"))
    roots = connected_components(links)
    placed = classes.join(roots, F.col("rep") == F.col("node"), "left").select(
        *same_set, F.coalesce("root", "rep").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return marked.join(placed, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
