"""Language identification with letter n-grams and a bitmask Bloom filter.

Training counts the n-grams of every labelled text.  An n-gram belongs to
each language where it is common enough; it sets that language's bit in a few
slots of one filter.  A lookup is one AND over the n-gram's slots and returns
all languages that contain it.  A text's n-grams are counted per language,
the count expected from false positives is taken off, and the language with
most n-grams left decides.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.grams import mix

UNKNOWN = "und"
GRAM_LETTERS = 4
PROBES = 3
MIN_SHARE = 2e-6
MIN_OF_LARGEST = 0.2
MAX_SLOTS = 1 << 24
HELD_GRAMS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-cased letter n-grams; each run of other characters counts as one gap."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    line = np.concatenate([[0, 0], np.where(letter, codes, 0)[keep], [0]]).astype(np.uint64)
    n = len(line) - GRAM_LETTERS + 1
    grams = line[:n].copy()
    for i in range(1, GRAM_LETTERS):
        grams = grams * np.uint64(0x110001) + line[i : i + n]
    return mix(grams)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, summed within the task while they fit in memory."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def give() -> Iterator[pa.RecordBatch]:
        for lang, (grams, counts) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            own = [t for t, x in zip(texts, langs, strict=True) if x == lang]
            for at in range(0, len(own), 256):
                new, counts = np.unique(np.concatenate([letter_grams(t) for t in own[at : at + 256]]), return_counts=True)
                if lang in held:
                    new, which = np.unique(np.concatenate([held[lang][0], new]), return_inverse=True)
                    counts = np.bincount(which, np.concatenate([held[lang][1], counts]), len(new)).astype(np.int64)
                held[lang] = new, counts
        if sum(len(g) for g, _ in held.values()) > HELD_GRAMS:
            yield from give()
    yield from give()


@dataclass(frozen=True)
class LanguageFilter:
    """One row of language bits per slot; ``chance[i]`` is how often language ``i`` matches by accident.

    ``usual[i]`` is the score to expect of another text in language ``i``:
    the share of its n-grams that are known and were seen more than once.
    """

    languages: list[str]
    bits: np.ndarray
    chance: np.ndarray
    usual: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The text's language and the share of its n-grams found there; ``und`` without letters."""
        grams = letter_grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        found = self.bits[slots(grams, 0, len(self.bits))]
        for probe in range(1, PROBES):
            found = found & self.bits[slots(grams, probe, len(self.bits))]
        hits = np.array([np.count_nonzero(found[:, i >> 3] & (1 << (i & 7))) for i in range(len(self.languages))])
        share = (hits / len(grams) - self.chance) / np.maximum(1 - self.chance, 1e-9)
        best = int(np.argmax(share))
        return self.languages[best], float(np.clip(share[best], 0, 1))


def slots(grams: np.ndarray, probe: int, size: int) -> np.ndarray:
    """The slot of each n-gram for one probe; ``size`` is a power of two."""
    return (((grams >> np.uint64(32)) * np.uint64(2 * probe + 1) + grams * np.uint64(probe + 1)) & np.uint64(size - 1)).astype(np.int64)


def _set_bits(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(0).to_numpy().view(np.uint64)
            for probe in range(PROBES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots(grams, probe, size)), batch.column(1)], names=["slot", "language"])

    return run


def train(labelled: DataFrame) -> LanguageFilter:
    """Learn from ``lang`` and ``text`` of every row; rows without either are left out.

    The filter is all that reaches the driver: at most ``MAX_SLOTS`` rows of
    one bit per language, however large the corpus.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counts = rows.where("lang IS NOT NULL AND text IS NOT NULL").mapInArrow(_count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        counts.unpersist()
        return LanguageFilter([], np.zeros((1, 1), np.uint8), np.zeros(0), np.zeros(0))
    total = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, float(totals[k]))]), F.col("lang"))
    index = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)]), F.col("lang"))
    shares = counts.select("gram", F.struct(
        (F.col("n") / total).alias("share"), index.alias("language"), (F.col("n") > 1).alias("again")).alias("of"))
    shares = shares.where(F.col("of.share") >= MIN_SHARE).groupBy("gram").agg(F.collect_list("of").alias("of"))
    common = shares.withColumn("of", F.filter("of", lambda x: x.share >= MIN_OF_LARGEST * F.array_max("of").share))
    common = common.select("gram", F.explode("of").alias("of")).select("gram", "of.*").persist()
    size = min(MAX_SLOTS, 1 << max(10, int(common.count() * 2 * PROBES).bit_length()))
    usual = np.zeros(len(languages))
    for r in common.where("again").groupBy("language").agg(F.sum("share").alias("share")).collect():
        usual[r.language] = r.share
    set_bits = common.select("gram", "language").mapInArrow(_set_bits(size), "slot long, language int").groupBy("slot").agg(
        F.collect_set("language").alias("languages"))
    bits = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
    found = set_bits.select("slot", F.explode("languages").alias("language")).toArrow()
    slot, language = found["slot"].to_numpy(), found["language"].to_numpy()
    np.bitwise_or.at(bits, (slot, language >> 3), (1 << (language & 7)).astype(np.uint8))
    common.unpersist()
    counts.unpersist()
    filled = np.bincount(language, minlength=len(languages)) / size
    return LanguageFilter(languages, bits, filled**PROBES, usual)


def with_language(docs: DataFrame, learned: LanguageFilter, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the column ``text`` alone.

    A null text or one without a letter is ``und`` with score 0, as is every
    text when nothing was learned.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    out = docs.withColumn("_predicted", predict(F.col(text).cast("string")))
    return out.withColumns({"lang_pred": F.col("_predicted.lang_pred"), "score": F.col("_predicted.score")}).drop("_predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; learned from four fifths of the labelled ones, the rest held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    learned = train(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), learned).drop("text")
