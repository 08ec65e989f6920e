"""Orders with their lines as documents, judged by a contract of their own.

Shows the export on documents other than customers: nest, judge, and write
passing and failing documents apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import contracts as C
from tidemark.session import scratch_dir, written
from tidemark.sources import sinks, tables

LINE_TYPES = {"l_linenumber": "int", "l_partkey": "bigint", "l_suppkey": "bigint", "l_quantity": "double",
              "l_extendedprice": "double", "l_shipdate": "timestamp_ntz"}


def _repeated_line() -> F.Column:
    numbers = F.transform("lines", lambda x: x.getField("l_linenumber"))
    return F.size(F.array_distinct(numbers)) < F.size(numbers)


ORDER_CONTRACT = C.Model(
    fields=(
        C.Field("o_custkey", required=True),
        C.Field("o_orderdate", required=True),
        C.Field("o_orderstatus", required=True, allowed=("F", "O", "P")),
        C.Field("lines", kind="list", element=C.Field("line", kind="model", model=C.Model(fields=(
            C.Field("l_linenumber", required=True), C.Field("l_partkey", required=True), C.Field("l_suppkey", required=True))))),
    ),
    record_rules=(
        C.RecordRule("no_lines", lambda: F.size("lines") == 0, "an order needs a line"),
        C.RecordRule("repeated_line", _repeated_line, "a line number occurs twice"),
    ),
)


def order_documents(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One document per order with its lines, sorted; an order without lines has an empty list."""
    line = F.struct(*[F.col(c).cast(t).alias(c) for c, t in LINE_TYPES.items()])
    lines = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    kept = orders.select(F.col("o_orderkey").cast("bigint"), F.col("o_custkey").cast("bigint"), "o_orderstatus",
                         F.col("o_orderdate").cast("timestamp_ntz"))
    return kept.join(lines, "o_orderkey", "left").withColumn("lines", F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)))


def judged_orders(documents: DataFrame, contract: C.Model) -> DataFrame:
    """Adds ``valid``, ``details`` and ``violations``: the failing fields, or the broken record rule."""
    judged = C.with_verdict(documents, contract).withColumn("details", C.details(contract))
    fields = F.array_sort(F.array_distinct(F.transform("violation_rows", lambda v: F.regexp_replace(v.getField("path"), r"\[[0-9]+\]", ""))))
    broken = F.when(F.size("violation_rows") > 0, fields).otherwise(F.col("violations"))
    return judged.select(*documents.columns, "valid", broken.alias("violations"), "details")


def order_document_export(spark: SparkSession, folder: str, contract: C.Model = ORDER_CONTRACT) -> DataFrame:
    """Every order's verdict; valid documents are written for sync, the others with their reasons for review."""
    documents = order_documents(tables.read_table(spark, folder, "orders"), tables.read_table(spark, folder, "lineitem"))
    judged = written(judged_orders(documents, contract), "order-verdicts")
    out, when = scratch_dir(spark, "order-export"), sinks.stamp()
    sinks.write_jsonl(judged.where("valid").select(*documents.columns), sinks.sync_path(out, when))
    sinks.write_jsonl(judged.where("NOT valid").select(F.struct(*documents.columns).alias("payload"), "valid", "details"),
                      sinks.verification_path(out, when))
    return judged.drop("details")
