"""JSON lines to canonical records, all inside Spark's variant functions.

A delivered line is parsed as a variant.  Variant objects keep their names
sorted by code point at every depth, so rendering a variant with ``to_json``
gives a canonical text: name order, spacing and escapes vanish, numbers are
normalised (``1``, ``1.0`` and ``1e0`` render alike), nulls and array order stay.

Parsing needs ``spark.sql.variant.allowDuplicateKeys=true`` so that a
repeated name keeps its last value instead of failing the whole line; see
:func:`tidemark.session.prepare`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.functions.typing import kind_of
from tidemark.spec import LINEAGE_FIELD, RESERVED_FIELDS


# A JSON number with an exponent of up to three digits: sign, whole part, fraction, exponent.
_EXPONENT_NUMBER = r"^(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?[eE]([+-]?0*[0-9]{1,3})$"
# Where such a number may stand in a line; strings can hold it as well.
_MAYBE_EXPONENT = r"[:\[,][ \t\r\n]*-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]"


# A JSON number without exponent, and text that may hold one of more digits than a variant keeps.
_PLAIN_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
_MAYBE_LONG = "[0-9.]{39}"
# Set before the digits of a long number while it travels as a string, in JSON's own escape.
_LONG_MARK = r"\u0003"


def _plain_number(token: Column) -> Column:
    """``15e-1`` as ``1.5``; any other token as it is."""
    part = lambda i: F.regexp_extract(token, _EXPONENT_NUMBER, i)
    digits = F.concat(part(2), part(3))
    point = F.char_length(part(2)) + part(4).cast("int")
    whole = F.when(point <= 0, F.lit("0")).otherwise(F.rpad(F.substring(digits, F.lit(1), point), point, "0"))
    fraction = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(F.substring(digits, point + 1, F.length(digits)))
    plain = F.concat(part(1), F.regexp_replace(whole, "^0+(?=[0-9])", ""), F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(F.lit("")))
    return F.when(token.rlike(_EXPONENT_NUMBER), plain).otherwise(token)


def _exact_number(token: Column) -> Column:
    """The number written out; as a marked string if it has over 38 digits, which a variant would round."""
    plain = _plain_number(token)
    short = F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain)
    long = F.length(F.translate(short, "-.", "")) > 38
    exact = F.when(long, F.concat(F.lit('"' + _LONG_MARK), short, F.lit('"'))).otherwise(short)
    return F.when(plain.rlike(_PLAIN_NUMBER), exact).otherwise(plain)


def _json_text(value: Column) -> Column:
    """Canonical JSON text, with long numbers as numbers again."""
    return F.regexp_replace(F.to_json(value), r'"\\u0003(-?[0-9.]{39,})"', "$1")


def plain_numbers(line: Column) -> Column:
    """The line with exponent numbers outside strings written out, and long ones kept exactly.

    The parser reads ``1e2`` as a double and ``100`` as an integer, which it
    renders differently.  Escaped backslashes and quotes are set aside as
    control characters, which JSON text can't hold, so the remaining quotes
    split the line into strings (odd parts) and structure (even parts).
    Numbers with longer exponents don't fit a double either.  A part with a
    number before a colon is no JSON and stays as it is.
    """
    masked = F.replace(F.replace(line, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    tokens = lambda part: F.regexp_extract_all(part, F.lit("[-+0-9.eE]++|[^-+0-9.eE]++"), F.lit(0))
    parts = F.transform(F.split(masked, '"', -1), lambda part, i: F.when(
        (i % 2 == 0) & part.rlike(f"[0-9][eE]|{_MAYBE_LONG}") & ~part.rlike(r"[0-9][ \t\r\n]*:"),
        F.array_join(F.transform(tokens(part), _exact_number), "")).otherwise(part))
    plain = F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.when(line.rlike(f"{_MAYBE_EXPONENT}|{_MAYBE_LONG}") & ~line.rlike(r"[\x01\x02]"), plain).otherwise(line)


def wrapped_objects(line: Column) -> Column:
    """The line and its hash parsed as one array (null if that fails).

    The parser ignores text after a complete value, so the line is parsed as
    the first element of an array whose second is a hash of the line: other
    text in the line would end the array early or displace the hash.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), plain_numbers(line), F.lit(","), F.xxhash64(line).cast("string"), F.lit("]")))
    return F.try_variant_get(wrapped, "$", "array<variant>")


def object_of(line: Column, values: Column) -> Column:
    """The line's top-level object as ``map<string, variant>``, given :func:`wrapped_objects`;
    null unless the line is exactly one JSON object with optional JSON white space around it."""
    whole = (F.size(values) == 2) & (F.try_variant_get(F.get(values, F.lit(1)), "$", "bigint") == F.xxhash64(line))
    return F.when(
        line.rlike(text.STARTS_WITH_OBJECT) & line.rlike(text.ENDS_WITH_OBJECT) & whole,
        F.try_variant_get(F.get(values, F.lit(0)), "$", "map<string,variant>"),
    )


def record_text(obj: Column) -> Column:
    """The whole record as canonical JSON text."""
    return _json_text(obj)


def canonical_payload(obj: Column) -> Column:
    """The record without its reserved top-level names, as canonical JSON text."""
    reserved = F.array(*[F.lit(n) for n in RESERVED_FIELDS])
    return _json_text(F.map_filter(obj, lambda k, v: ~F.array_contains(reserved, k)))


def payload_hash(payload: Column) -> Column:
    """SHA-256 of the canonical payload text, 64 lower-case hex digits."""
    return F.sha2(payload, 256)


def lineage_value(obj: Column) -> Column:
    return F.try_element_at(obj, F.lit(LINEAGE_FIELD))


def lineage_kind(obj: Column, kind: Column) -> Column:
    """'object', 'missing', 'null' or 'other' for the record's lineage field,
    given the lineage value's JSON kind."""
    return (
        F.when(~F.map_contains_key(obj, F.lit(LINEAGE_FIELD)), F.lit("missing"))
        .when(kind == "null", F.lit("null"))
        .when(kind == "object", F.lit("object"))
        .otherwise(F.lit("other"))
    )


def lineage_metadata(value: Column, kind: Column) -> Column:
    """The lineage object as canonical JSON text, '{}' when absent or not an object."""
    return F.when(kind == "object", _json_text(value)).otherwise(F.lit("{}"))
