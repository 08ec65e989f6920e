"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such an edit lies somewhere, and all letters before and after it
agree.  So words meet in groups: a window of places where the edit may lie, and
the letters on both sides of it.  A group with many words is cut into two
narrower windows until it is small, which the alphabet ensures at last; each
pair belongs to one window only.

Within a group the sorted words are scanned as a tree of shared prefixes.  The
edit matrix needs three cells per row around its diagonal, a row is computed
once for all words that share a prefix, and words whose prefix is already more
than one edit away are skipped together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed

SHORTEST = 5
FEWEST = 3
FORM_RATIO = 2
GROUP_WORDS = 1 << 10
TASK_WORDS = 1 << 15
QUERY_WORDS = 1 << 12
HELD_WORDS = 1 << 18

_FAR = 9


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``shortest`` letters that occur at least ``fewest`` times.

    Reads ``text``.  Words are runs of Latin letters with A-Z in lower case; a
    null or empty text has none.
    """
    letters = re.compile(rf"[a-zÀ-ÿ]{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                # As bytes, only A-Z have a lower case.
                seen.update(letters.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield flushed()
                    seen.clear()
        yield flushed()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _halves(rows: DataFrame) -> DataFrame:
    """Each window ``[low, high)`` of places cut into two, with the hash of all that its words share.

    ``size`` is the length of the shorter word of a pair.  ``middle`` is what
    lies between the shared letters.
    """
    cut = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    window = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    cuts = F.explode(F.array(window(F.col("low"), cut), window(cut, F.col("high")))).alias("w")
    rows = rows.select("word", "n", "size", cuts).select("word", "n", "size", "w.low", "w.high").where("low < high")
    after = F.greatest(F.col("size") - F.col("high"), F.lit(0))
    shared = F.xxhash64("size", "low", "high", F.substring("word", F.lit(1), F.col("low")), F.right("word", after))
    middle = F.substring("word", F.col("low") + 1, F.char_length("word") - F.col("low") - after)
    return rows.select("*", shared.alias("group"), middle.alias("middle"))


def _groups(words: DataFrame) -> DataFrame:
    """Words by group; every near pair meets in exactly one."""
    length = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.lit(0).alias("low")).where("size > 0")
    rows, ready = rows.withColumn("high", F.col("size") + 1), None
    while True:
        halves = _halves(rows)
        sizes = halves.groupBy("group").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
        met = checkpointed(halves.join(sizes, "group"))
        large = (F.col("words") > GROUP_WORDS) & (F.col("high") - F.col("low") > 1)
        small = met.where(~large)
        ready = small if ready is None else ready.union(small)
        rows = met.where(large)
        if rows.isEmpty():
            return ready


class SortedWords:
    """Words in order, by group, and how many letters each shares with the one before it."""

    def __init__(self, groups: np.ndarray, words: list[str]):
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.offset = np.cumsum(self.length) - self.length
        self.letters = np.append(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.uint32(0))
        self.first = np.searchsorted(groups, groups)
        self.last = np.searchsorted(groups, groups, "right")
        self.shared = np.full(len(words), -1)
        at = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        self.shared[at] = 0
        depth = 0
        while len(at):
            at = at[(self.length[at] > depth) & (self.length[at - 1] > depth)]
            at = at[self.letter(at, depth) == self.letter(at - 1, depth)]
            depth += 1
            self.shared[at] = depth

    def letter(self, word: np.ndarray, place: int) -> np.ndarray:
        """The letter at a place, 0 behind a word's end."""
        inside = self.length[word] > place
        return np.where(inside, self.letters[np.where(inside, self.offset[word] + place, 0)], 0)

    def one_edit_from(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word in ``query`` and a word of its group that is one edit away."""
        # A state is a query and a range of words that share ``depth`` letters; the cells are the edits
        # between these and the query's first depth - 1, depth and depth + 1 letters.
        low, high = self.first[query], self.last[query]
        cells = [np.full(len(query), _FAR), np.zeros(len(query), np.int64), np.where(self.length[query] > 0, 1, _FAR)]
        longer = np.arange(len(self.length))
        found, depth = [], 0
        while len(query):
            size = self.length[query]
            whole = np.choose(np.clip(size - depth + 1, 0, 2), cells)
            hit = (self.length[low] == depth) & (np.abs(size - depth) <= 1) & (whole == 1)
            found.append((query[hit], low[hit]))

            longer = longer[self.length[longer] > depth]
            start = longer[self.shared[longer] <= depth]
            a, b = np.searchsorted(start, low), np.searchsorted(start, high)
            state = np.repeat(np.arange(len(query)), b - a)
            child = np.arange(len(state)) + np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a)
            query, size, high = query[state], size[state], np.minimum(np.append(start, len(self.length))[child + 1], high[state])
            low = start[child]
            c0, c1, c2 = (c[state] for c in cells)
            letter = self.letter(low, depth)
            other = lambda place: self.letter(query, place) != letter
            x0 = np.minimum(c0 + other(depth - 1) if depth else c0, c1 + 1)
            x1 = np.where(size > depth, np.minimum(np.minimum(c1 + other(depth), c2 + 1), x0 + 1), _FAR)
            x2 = np.where(size > depth + 1, np.minimum(c2 + other(depth + 1), x1 + 1), _FAR)
            near = np.minimum(np.minimum(x0, x1), x2) <= 1
            query, low, high = query[near], low[near], high[near]
            cells = [x[near] for x in (x0, x1, x2)]
            depth += 1
        return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (query, query)


def _near_pairs(table: pa.Table) -> pa.Table:
    """Both directions of every near pair in a task's groups."""
    table = table.sort_by([("group", "ascending"), ("middle", "ascending")])
    middles = table["middle"].to_pylist()
    words = SortedWords(table["group"].to_numpy(), middles)
    full = np.array(table["word"].to_pylist(), object)
    size, high, n = (table[c].to_numpy() for c in ("size", "high", "n"))
    long = np.fromiter(map(len, full), np.int64, len(full)) > size
    asked = np.flatnonzero(~long)
    pairs = [words.one_edit_from(asked[i : i + QUERY_WORDS]) for i in range(0, len(asked), QUERY_WORDS)]
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*pairs, strict=True) if pairs else ([], [])))
    # A letter added right behind the middle belongs to the next window.
    later = np.fromiter((long[j] and high[i] <= size[i] and middles[j].startswith(middles[i]) for i, j in zip(a, b)), bool, len(a))
    a, b = a[~later], b[~later]
    back = long[b]  # two words of one length find each other
    word, near = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    return pa.table({"word": pa.array(full[word], pa.string()), "near": pa.array(full[near], pa.string()), "near_n": n[near]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of distinct words one edit apart.

    ``words`` has distinct, non-empty ``word`` and ``n``.
    """
    groups = _groups(words)
    tasks = max(1, -(-groups.count() // TASK_WORDS))
    task = F.pmod(F.xxhash64("group"), F.lit(tasks).cast("long"))
    return groups.select("group", "word", "middle", "n", "size", "high", task.alias("task")).groupBy("task").applyInArrow(
        _near_pairs, "word string, near string, near_n long")


def _followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words with a form.

    Every round doubles how far a word looks ahead, until all look at an end.
    """
    now = checkpointed(forms)
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(ahead, "root", "left_semi").isEmpty():
            return now
        now = checkpointed(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The spelling that each word stands for, from ``word`` and its occurrences ``n``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them, the first in order among equals, if it occurs at least twice as
    often as the word, and ``form_n`` its occurrences; both are null
    otherwise.  ``root`` follows forms to the last one, and is the word itself
    if it has none.  Null and empty words are ignored, repeated ones counted
    together.  An empty table gives an empty result.
    """
    words = checkpointed(words.where(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= FORM_RATIO * F.col("n")
    judged = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")))
    roots = _followed(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    root: Column = F.coalesce("root", "word")
    return judged.join(roots, "word", "left").select("word", "form", root.alias("root"), "n", "n_near", "form_n")
