"""Personal data in texts: patterns propose spans, checks confirm them, context words adjust their score.

Everything is a column expression.  Positions come from splitting a text at a
pattern's matches: the lengths of the pieces and of the matches add up to
each match's place, in code points.

The patterns find what their plain forms find, leftmost first and without
overlap, but start only where a run of characters starts and never give a run
back, so a long run costs one pass and no recursion.  Long lists of matches are
worked through in blocks, as a list that grows by one is copied each time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
BLOCK = 512
MIN_SCORE = 0.5
_SPAN = "struct<kind:string,start:int,end:int,score:double>"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a confirmed match is worth alone; one of the
    ``context`` words just before it adds 0.4.  Matches under ``MIN_SCORE``
    are dropped.  ``hint`` is a text without which there is no match.
    """

    name: str
    pattern: str
    score: float
    context: str
    hint: str = ""


# The countries of each length of an account code, spaces left out.
_ACCOUNT_CODES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU"}
# The country's length ends a code, so the words after it are never taken for a part of it.
_ACCOUNT_CODE = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in _ACCOUNT_CODES.items())

EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write", "@")
IP = Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address", ".")
CARD = Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", 0.6, "card|visa|credit|pay")
PHONE = Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|tel|call|fax|mobile", "+")
IBAN = Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT_CODE})(?![A-Za-z0-9])", 0.6, "iban|account|bank")
SOCIAL_SECURITY = Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, "ssn|social security", "-")
BASE = (EMAIL, IP, CARD, PHONE)
KINDS = (*BASE, IBAN, SOCIAL_SECURITY)

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def luhn_valid(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account code without spaces leaves remainder 1 (letters count from A = 10)."""
    moved = F.split(F.concat(F.substring(code, 5, 99), F.substring(code, 1, 4)), "")
    step = lambda a, c: F.when(c == "", a).when(c >= "A", (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97)
    return F.aggregate(moved, F.lit(0), step) == 1


def _confirmed(kind: Kind, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind is IP:
        return found.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind is CARD:
        return luhn_valid(digits)
    if kind is PHONE:
        return F.length(digits).between(8, 15)
    if kind is IBAN:
        return mod97_valid(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.contains(kind.hint), found) if kind.hint else found


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, start: Callable[[Column], Column], add: Callable[[Column, Column], Column], out: str) -> Column:
    """What a fold over ``items`` has collected in the list ``out`` of its state.

    The fold starts anew for each block, from the state that ``start`` makes of
    all items before it.
    """
    def block(k: Column) -> Column:
        return F.aggregate(F.slice(items, k * BLOCK + 1, F.lit(BLOCK)), start(F.slice(items, F.lit(1), k * BLOCK)), add, lambda s: s[out])

    return F.flatten(F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), block))


def _spans(text: Column, found: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind among its matches ``found``, in order."""
    last = lambda x: F.right(x, F.lit(CONTEXT_CHARS))
    length = lambda x: F.char_length(x["gap"]) + F.char_length(x["found"])

    def start(before: Column) -> Column:
        # No match is empty, so these are enough for the letters before a match.
        latest = F.slice(before, F.greatest(F.size(before) - CONTEXT_CHARS + 1, F.lit(1)), F.lit(CONTEXT_CHARS))
        tail = F.array_join(F.transform(latest, lambda x: F.concat(x["gap"], x["found"])), "")
        return F.struct(F.aggregate(before, F.lit(0), lambda a, x: a + length(x)).alias("end"), last(tail).alias("tail"),
                        F.array().cast("array<struct<start:int,end:int,found:string,near:string>>").alias("all"))

    def add(state: Column, x: Column) -> Column:
        end, near = state["end"] + length(x), last(F.concat(state["tail"], x["gap"]))
        span = F.struct((end - F.char_length(x["found"])).alias("start"), end.alias("end"), x["found"].alias("found"), near.alias("near"))
        return F.struct(end.alias("end"), last(F.concat(near, x["found"])).alias("tail"), F.array_append(state["all"], span).alias("all"))

    steps = F.zip_with(F.split(text, kind.pattern, -1), found, lambda p, m: F.struct(p.alias("gap"), m.alias("found")))
    placed = _with(F.slice(steps, F.lit(1), F.size(found)), lambda items: _running(items, start, add, "all"))
    score = lambda x: F.lit(kind.score) + F.when(x["near"].rlike(rf"(?i)\b(?:{kind.context})"), 0.4).otherwise(0.0)
    scored = F.transform(F.filter(placed, lambda x: _confirmed(kind, x["found"])), lambda x: F.struct(
        F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.least(score(x), F.lit(1.0)).alias("score")))
    return F.when(F.size(found) > 0, F.filter(scored, lambda x: x["score"] >= MIN_SCORE))


def with_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, out: str = "personal_data") -> DataFrame:
    """``docs`` with ``out``: spans of personal data (kind, start, end, score) in the order of ``kinds``, then by start.

    Positions count code points from 0, the end exclusive.  Spans of one kind
    never overlap; spans of different kinds may.  A null or empty text has none.
    Rows are judged one by one, so repeated ones give equal spans and an empty
    table gives an empty result.
    """
    given = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.withColumns({f"_{out}_{k.name}": _matches(given, k) for k in kinds})
    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.concat(*[F.coalesce(_spans(given, F.col(f"_{out}_{k.name}"), k), none) for k in kinds])
    return found.withColumn(out, spans).drop(*[f"_{out}_{k.name}" for k in kinds])


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans by the first one's."""
    def replaced(pieces: Column, ordered: Column) -> Column:
        def cut(a: Column, b: Column) -> Column:
            first = F.floor(a / BLOCK).cast("int")
            return F.substring(F.array_join(F.slice(pieces, first + 1, F.floor(b / BLOCK).cast("int") - first + 1), ""), a - first * BLOCK + 1, b - a)

        def start(before: Column) -> Column:
            end = F.aggregate(before, F.lit(0), lambda a, x: F.greatest(a, x["end"]))
            return F.struct(end.alias("end"), F.array().cast("array<string>").alias("parts"))

        def add(state: Column, x: Column) -> Column:
            mark = F.concat(cut(state["end"], x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
            return F.struct(F.greatest(state["end"], x["end"]).alias("end"), F.when(
                x["start"] < state["end"], state["parts"]).otherwise(F.array_append(state["parts"], mark)).alias("parts"))

        end = F.aggregate(ordered, F.lit(0), lambda a, x: F.greatest(a, x["end"]))
        return F.concat(F.array_join(_running(ordered, start, add, "parts"), ""), cut(end, F.char_length(text)))

    # Pieces of one length, as finding a place in a long text means reading up to it.
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, _with(pieces, lambda p: _with(ordered, lambda o: replaced(p, o)))).otherwise(text)


def _number(spans: Column, kind: Kind) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind.name)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table: counts, a digest of the basic kinds and all spans."""
    found = with_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    spans = F.col("personal_data")
    basic = F.filter(spans, lambda x: x["kind"].isin([k.name for k in BASE]))
    return found.select(
        "doc_id", *[_number(spans, k).alias(f"n_{k.name}") for k in BASE],
        F.sha2(_listed(basic).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans"))
