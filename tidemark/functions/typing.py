"""Lenient typing of JSON values into a Spark schema.

Every leaf is read on its own, so one unreadable value turns into null while
its siblings survive.  The rules are stricter than Spark's casts where the
contract demands it: booleans must be JSON booleans, dates and times must be
spelled exactly, and integers must have no fraction.

Readers take a variant value and its JSON kind (see :func:`kind_of`).  The
DataFrame helpers compute the variant and the kinds as columns of their own
first, so each payload is parsed once per row rather than once per use.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import text


def kind_of(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean, null; null if absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def read_string(v: Column, kind: Column, *, booleans: bool = True) -> Column:
    """A JSON string as sent; a number (and a boolean, unless ``booleans`` is
    false) as its JSON text; anything else null."""
    out = F.when(kind == "string", F.try_variant_get(v, "$", "string")).when(kind == "number", F.to_json(v))
    if booleans:
        out = out.when(kind == "boolean", F.to_json(v))
    return out


def read_int(v: Column, kind: Column) -> Column:
    """A 32-bit integer from a JSON integer, a number without fraction, or a
    string holding a decimal integer with optional surrounding white space."""
    as_double = F.try_variant_get(v, "$", "double")
    digits = F.regexp_extract(F.try_variant_get(v, "$", "string"), text.DECIMAL_INTEGER, 1)
    number = F.when(
        (as_double == F.floor(as_double)) & (F.abs(as_double) <= 2147483648.0),
        F.try_variant_get(v, "$", "decimal(38,0)").try_cast("int"),
    )
    return (
        F.when(kind == "number", number)
        .when((kind == "string") & (digits != ""), digits.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def read_boolean(v: Column, kind: Column) -> Column:
    return F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))


def read_date(v: Column, kind: Column) -> Column:
    """A valid calendar date written yyyy-MM-dd."""
    s = F.when(kind == "string", F.try_variant_get(v, "$", "string"))
    return F.when(s.rlike(text.DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))


def read_datetime(v: Column, kind: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, or yyyy-MM-dd at midnight, as a timestamp without zone."""
    s = F.when(kind == "string", F.try_variant_get(v, "$", "string"))
    return (
        F.when(s.rlike(text.DATETIME_TEXT), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))
        .when(s.rlike(text.DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd").cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def read_scalar(v: Column, kind: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return read_string(v, kind)
    if isinstance(dtype, T.IntegerType):
        return read_int(v, kind)
    if isinstance(dtype, T.DoubleType):
        return F.when(kind == "number", F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, T.BooleanType):
        return read_boolean(v, kind)
    if isinstance(dtype, T.DateType):
        return read_date(v, kind)
    if isinstance(dtype, T.TimestampNTZType):
        return read_datetime(v, kind)
    raise TypeError(f"no scalar JSON reader for {dtype.simpleString()}")


def with_top_fields(df: DataFrame, payload_col: str, names: list[str], prefix: str = "_f") -> DataFrame:
    """Adds ``<prefix>_v_<name>`` (variant) and ``<prefix>_k_<name>`` (kind) for
    top-level names of a JSON text column, parsing the text once."""
    parsed, values, kinds = _top_fields(payload_col, tuple(names), prefix)
    return df.withColumn(f"{prefix}_v", parsed).select("*", *values).select("*", *kinds)


@cache
def _top_fields(payload_col: str, names: tuple[str, ...], prefix: str) -> tuple[Column, list[Column], list[Column]]:
    """The columns of :func:`with_top_fields`, made once: a job of small steps would spend much of its time on making them."""
    values = [F.try_variant_get(F.col(f"{prefix}_v"), f"$.{n}", "variant").alias(f"{prefix}_v_{n}") for n in names]
    return F.parse_json(F.col(payload_col)), values, [kind_of(F.col(f"{prefix}_v_{n}")).alias(f"{prefix}_k_{n}") for n in names]


def drop_top_fields(df: DataFrame, prefix: str = "_f") -> DataFrame:
    return df.drop(*[c for c in df.columns if c == f"{prefix}_v" or c.startswith(f"{prefix}_v_") or c.startswith(f"{prefix}_k_")])


def read_list(v: Column, element: T.DataType) -> Column:
    """A JSON array read element by element, so an unreadable element or leaf
    is null while the others survive; null for anything but an array."""
    def leaf(x: Column, dtype: T.DataType) -> Column:
        as_json = F.to_json(x)
        if isinstance(dtype, T.BooleanType):
            return F.when(as_json == "true", F.lit(True)).when(as_json == "false", F.lit(False))
        if isinstance(dtype, T.StringType):
            return F.when(~as_json.rlike(r"^[{\[]"), F.try_variant_get(x, "$", "string"))
        return read_scalar(x, kind_of(x), dtype)

    def read(x: Column) -> Column:
        if not isinstance(element, T.StructType):
            return leaf(x, element)
        fields = [leaf(F.try_variant_get(x, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in element.fields]
        return F.when(F.schema_of_variant(x).startswith("OBJECT"), F.struct(*fields))

    return F.transform(F.try_variant_get(v, "$", "array<variant>"), read)


def with_typed(df: DataFrame, payload_col: str, schema: T.StructType, out: str) -> DataFrame:
    """Adds ``out``: the payload text shaped into ``schema``, each leaf read on its own."""
    d = with_top_fields(df, payload_col, schema.fieldNames(), prefix="_t")
    return drop_top_fields(d.withColumn(out, _typed(payload_col, schema)), prefix="_t")


@cache
def _typed(payload_col: str, schema: T.StructType) -> Column:
    """The struct of :func:`with_typed`, made once per schema."""
    fields = []
    for f in schema.fields:
        v, kind = F.col(f"_t_v_{f.name}"), F.col(f"_t_k_{f.name}")
        value = read_list(v, f.dataType.elementType) if isinstance(f.dataType, T.ArrayType) else read_scalar(v, kind, f.dataType)
        fields.append(value.alias(f.name))
    return F.when(F.col(payload_col).isNotNull(), F.struct(*fields))


def _sent(v: Column) -> Column:
    """Whether a variant holds a value other than JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _lost(path: str, raw: Column, typed: Column) -> Column:
    """array<struct<path, value>>: the raw value at ``path`` if it was sent and typing nulled it."""
    hit = F.struct(F.lit(path).alias("path"), F.to_json(raw).alias("value"))
    return F.when(typed.isNull() & _sent(raw), F.array(hit)).otherwise(F.array().cast(f"array<{_HIT}>"))


_HIT = "struct<path:string,value:string>"


def _lost_in_list(path: str, raw_list: Column, typed_list: Column, element: T.DataType) -> Column:
    """Lost values inside a list, its elements paired with the typed list by position."""
    pairs = F.transform(raw_list, lambda x, i: F.struct(x.alias("r"), F.element_at(typed_list, i + 1).alias("t")))

    def lost_in_element(e: Column) -> Column:
        if not isinstance(element, T.StructType):
            return _lost(f"{path}[]", e["r"], e["t"])
        not_object = F.when(
            e["t"].isNull() & ~kind_of(e["r"]).isin("object", "null"),
            F.array(F.struct(F.lit(f"{path}[]").alias("path"), F.to_json(e["r"]).alias("value"))),
        ).otherwise(F.array().cast(f"array<{_HIT}>"))
        fields = [_lost(f"{path}[].{f.name}", F.try_variant_get(e["r"], f"$.{f.name}", "variant"), e["t"][f.name])
                  for f in element.fields]
        return F.concat(not_object, *fields)

    return F.coalesce(F.flatten(F.transform(pairs, lost_in_element)), F.array().cast(f"array<{_HIT}>"))


def uncastable(payload: Column, typed: Column, schema: T.StructType) -> Column:
    """Every leaf of a JSON payload that holds a value which typing into
    ``schema`` turned into null, as array<struct<path, value>>; ``value`` is
    the raw JSON text.  List elements are written ``name[]``
    (``phones[].is_primary``); a list sent as something else is ``name``."""
    return uncastable_in(F.parse_json(payload), typed, schema)


def uncastable_in(v: Column, typed: Column, schema: T.StructType) -> Column:
    """:func:`uncastable` for a payload held as a variant column, which every
    leaf reads, so a text is not parsed again for each."""
    parts = []
    for f in schema.fields:
        raw = F.try_variant_get(v, f"$.{f.name}", "variant")
        if isinstance(f.dataType, T.ArrayType):
            parts.append(F.when(typed[f.name].isNull() & ~kind_of(raw).isin("array", "null"),
                                F.array(F.struct(F.lit(f.name).alias("path"), F.to_json(raw).alias("value"))))
                         .otherwise(F.array().cast(f"array<{_HIT}>")))
            raw_list = F.try_variant_get(v, f"$.{f.name}", "array<variant>")
            parts.append(_lost_in_list(f.name, raw_list, typed[f.name], f.dataType.elementType))
        else:
            parts.append(_lost(f.name, raw, typed[f.name]))
    return F.concat(*parts)
