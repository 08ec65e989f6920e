"""Allowing or blocking pages by their URL: rules first, boosted trees where no rule fits.

The trees see lexical features only: lengths, depth, digits, entropy,
parameters, and how often URLs with the same last host label are blocked.
They learn from the URLs that the rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpointed

ALLOW, BLOCK = "allow", "block"
TRAINING_ROWS = 20_000
TREES = 10
DEPTH = 3
SUFFIXES = 1 << 16
FEATURES = ["url_length", "host_length", "labels", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked", "suffix_urls"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


PAGE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and path; both empty for a null URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url.cast("string"), "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def decided(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(none, *[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered])


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.char_length(url)
    share = lambda c: (length - F.char_length(F.replace(url, c, F.lit("")))) / length
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    return {
        "url_length": length.cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "labels": F.size(F.split(host, r"\.")).cast("double"),
        "depth": F.size(F.array_remove(F.split(path, "/"), "")).cast("double"),
        "digit_ratio": F.when(length > 0, F.char_length(F.regexp_replace(url, "[^0-9]", "")) / length).otherwise(0.0),
        "entropy": F.aggregate(letters, F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c))),
        "parameters": F.when(url.contains("?"), F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"))).otherwise(0).cast("double"),
    }


def _found(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each row as ``given``, so that its columns clash with none added here, with its URL's parts, rule and label."""
    host, path = url_parts(F.col("given.url"))
    found = pages.select(F.struct(*pages.columns).alias("given")).withColumns({
        "url": F.coalesce(F.col("given.url").cast("string"), F.lit("")), "host": host, "path": path})
    found = found.withColumn("decided", decided(F.col("host"), F.col("path"), rules))
    return found.withColumns({"label": (F.col("decided.verdict") == BLOCK).cast("double"), "suffix": F.xxhash64(F.element_at(F.split("host", r"\."), -1))})


def _described(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with their features; suffix statistics come from the rows ``known``.

    Suffixes of fewer than one in ``SUFFIXES`` URLs are taken together, so at
    most that many are broadcast and no row is sent elsewhere.
    """
    per_suffix = checkpointed(known.groupBy("suffix").agg(F.sum("label").alias("label"), F.count("label").alias("labelled"), F.count(F.lit(1)).alias("urls")))
    total = per_suffix.agg(F.sum("urls")).first()[0] or 0
    statistics = [((F.coalesce(F.sum("label"), F.lit(0.0)) + 1) / (F.sum("labelled") + 2)).alias("suffix_blocked"), F.log1p(F.sum("urls")).alias("suffix_urls")]
    often = F.col("urls") * SUFFIXES >= total
    rest = per_suffix.where(~often).agg(*statistics).first()
    joined = rows.join(F.broadcast(per_suffix.where(often).groupBy("suffix").agg(*statistics)), "suffix", "left")
    return joined.withColumns(_lexical(F.col("url"), F.col("host"), F.col("path"))).fillna(
        {"suffix_blocked": 0.5 if rest[0] is None else rest[0], "suffix_urls": rest[1] or 0.0})


def _trained(described: DataFrame) -> PipelineModel | None:
    """Trees fitted on at most ``TRAINING_ROWS`` distinct labelled URLs, those with the least hashes; none if all labels are alike."""
    labelled = described.where("label IS NOT NULL").select("url", "label", *FEATURES).distinct()
    sample = checkpointed(labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS))
    if sample.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="features", labelCol="label", predictionCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(sample)


def judged(pages: DataFrame, rules: tuple[Rule, ...] = PAGE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` from the column ``url``.

    Columns of these names are replaced, others kept.  ``verdict`` is the
    rule's, else the trees'.  The trees learn from at most ``TRAINING_ROWS``
    distinct URLs that rules decide; statistics of suffixes cover all rows.
    If the rules decide nothing, or all alike, the rest gets that one verdict,
    or ``allow``.  A null URL counts as empty, repeated rows get equal
    verdicts, and an empty table gives an empty result.
    """
    found = _found(pages, rules)
    described = _described(found, found)
    model = _trained(described)
    if model is None:
        alike = found.where("label IS NOT NULL").select("label").first()
        scored, rest = found, F.lit(BLOCK if alike and alike[0] == 1 else ALLOW)
    else:
        scored, rest = model.transform(described), F.when(F.col("blocked") == 1, BLOCK).otherwise(ALLOW)
    out = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("decided.rule"), "verdict": F.coalesce("decided.verdict", rest)}
    kept = {c: F.col("given").getField(c) for c in pages.columns}
    return scored.select(*[column.alias(name) for name, column in (kept | out).items()])


def agreement(pages: DataFrame, rules: tuple[Rule, ...] = PAGE_RULES) -> tuple[float, float]:
    """The share of held-out URLs on which the trees agree with the rules, and the share of the commoner verdict there.

    Every fifth URL by hash is held out of the trees and of the statistics.
    """
    found = _found(pages, rules).where("label IS NOT NULL")
    held = F.pmod(F.xxhash64("url", F.lit(5)), F.lit(5)) == 0
    described = _described(found, found.where(~held))
    model = _trained(described.where(~held))
    if model is None:
        return 1.0, 1.0
    share = model.transform(described.where(held)).agg(F.avg((F.col("blocked") == F.col("label")).cast("double")), F.avg("label")).first()
    return share[0], max(share[1], 1 - share[1])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of the ``pages`` table."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
