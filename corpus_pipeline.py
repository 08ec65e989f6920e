"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but
the last return the columns of ``documents``.  ``run`` writes every stage's
result to the shared folder and reads it back for the next one.  Only the last
result stays there when the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language_id, near_duplicates, packing, personal_data, vocabulary
from tidemark.session import checkpointed, scratch_dir, written

MIN_OF_USUAL_SCORE = 0.2
BROADCAST_IDS = 1 << 20


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``removed``; rows without an id stay."""
    removed = checkpointed(removed.select("doc_id"))
    return docs.join(F.broadcast(removed) if removed.count() <= BROADCAST_IDS else removed, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language learned from the labelled ones: no letters, or hardly a familiar n-gram.

    How many n-grams are familiar depends on the language and on the size of
    the corpus, so a text is held against what is usual for its language.
    Without labelled texts, all texts with letters stay.
    """
    learned = language_id.train(docs.where(F.col("lang") != language_id.UNKNOWN))
    if not learned.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    usual = F.create_map(*[F.lit(x) for k, u in zip(learned.languages, learned.usual, strict=True) for x in (k, float(u))])
    judged = language_id.with_language(docs, learned)
    known = F.col("score") > MIN_OF_USUAL_SCORE * F.element_at(usual, F.col("lang_pred"))
    return judged.where(known).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0"))


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    found = personal_data.with_personal_data(docs, out="_spans")
    clean = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, packed into sequences."""
    return packing.packed(docs, vocabulary.tokenizer_file(packing.TOKENIZER), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", no_benchmark),
    ("personal data", no_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *earlier, (name, last) = STAGES
    for purpose, stage in earlier:
        docs = written(stage(spark, docs, folder), purpose.replace(" ", "-"))
    path = scratch_dir(spark, name.replace(" ", "-"))
    last(spark, docs, folder).write.parquet(path)
    return spark.read.parquet(path)
