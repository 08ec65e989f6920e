"""Entity keys lifted out of payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import text
from tidemark.functions.typing import drop_top_fields, read_int, read_string, with_top_fields
from tidemark.spec import EntitySpec


def with_key_columns(df: DataFrame, spec: EntitySpec, payload_col: str = "payload") -> DataFrame:
    """Adds the key parts read from top-level payload names and ``key_valid``.

    String parts are taken exactly as sent (no trimming), a number gives its
    JSON text, anything else null; integer parts follow the integer rule.
    """
    d = with_top_fields(df, payload_col, spec.key_names, prefix="_key")
    parts = []
    for k in spec.keys:
        v, kind = F.col(f"_key_v_{k.name}"), F.col(f"_key_k_{k.name}")
        parts.append((read_int(v, kind) if isinstance(k.dtype, T.IntegerType) else read_string(v, kind, booleans=False)).alias(k.name))
    d = drop_top_fields(d.select("*", *parts), prefix="_key")
    return d.withColumn("key_valid", key_valid(spec))


def part_valid(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.coalesce(text.has_text(col), F.lit(False))
    return col.isNotNull()


def key_valid(spec: EntitySpec) -> Column:
    """Every key part present, and each string part not blank."""
    out = F.lit(True)
    for k in spec.keys:
        out = out & part_valid(F.col(k.name), k.dtype)
    return out


def bad_parts(spec: EntitySpec) -> Column:
    """Names of the invalid key parts, in key order."""
    names = [F.when(~part_valid(F.col(k.name), k.dtype), F.lit(k.name)) for k in spec.keys]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def key_text(spec: EntitySpec) -> Column:
    """The key parts as a JSON array in key order, e.g. ["pms","0001",3,"M1"]."""
    return key_text_of([(F.col(k.name), k.dtype) for k in spec.keys])


def key_text_of(parts: list[tuple[Column, T.DataType]]) -> Column:
    rendered = []
    for col, dtype in parts:
        if isinstance(dtype, T.StringType):
            one = F.to_json(F.array(col))
            rendered.append(F.substring(one, F.lit(2), F.length(one) - 2))
        else:
            rendered.append(F.coalesce(col.cast("string"), F.lit("null")))
    return F.concat(F.lit("["), F.concat_ws(",", *rendered), F.lit("]"))
