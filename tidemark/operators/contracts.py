"""Declarative data contracts evaluated as Spark columns.

A :class:`Model` lists :class:`Field` rules; a field may hold a nested model
(an object), a list of any fields, or a JSON text object such as the lineage,
to any depth.  A contract judges typed columns (:func:`violations`) or JSON as
it was sent (:func:`json_violations`), where every value must also have its
type.  Both give one column holding every broken field rule of a row as
``array<struct<rule, path, value, problem, element>>``: ``path`` names the
place (``phones[1].country_code``), ``element`` the list element or lineage
object that directly holds it.  Record rules are plain boolean columns judged
after the field rules.  Nothing leaves the JVM and a bad row never fails the
job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import text, typing

REQUIRED = "rule_required_typed"
NON_BLANK = "rule_non_blank"
ENUM = "rule_enum_values"
KANA = "rule_kana_names"
COUNTRY = "rule_country_code"
EMAIL = "rule_email_syntax"
NESTED = "rule_nested_elements"
MEMBER = "rule_member_has_membership"
UNIQUE = "rule_unique_emails"

FIELD_RULES = (REQUIRED, NON_BLANK, ENUM, KANA, COUNTRY, EMAIL)


KINDS = ("value", "model", "list", "json_object")
JSON_TYPES = ("string", "boolean", "integer", "number", "date", "timestamp", "datetime")


@dataclass(frozen=True)
class Field:
    """One field of a model.

    ``kind``: 'value' (typed scalar), 'model' (nested struct), 'list' (array
    of ``element``), 'json_object' (an object stored as JSON text, checked
    against ``model``).  ``json_type``, one of ``JSON_TYPES``, is the type a
    value must have where it is read from JSON: 'integer', 'date' and
    'timestamp' hold for all that typing can read, 'datetime' for a date or a
    time with optional fraction and zone.  A rule that can't apply to the kind
    of field raises ``ValueError``.
    """

    name: str
    kind: str = "value"
    required: bool = False
    non_blank: bool = False
    allowed: tuple[str, ...] = ()
    pattern: tuple[str, str] | None = None  # (rule name, Java regex)
    email: bool = False
    model: "Model | None" = None
    element: "Field | None" = None
    json_type: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"{self.name}: unknown kind {self.kind!r}; known: {KINDS}")
        if self.json_type not in (None, *JSON_TYPES):
            raise ValueError(f"{self.name}: unknown JSON type {self.json_type!r}; known: {JSON_TYPES}")
        if (self.model is None) == (self.kind in ("model", "json_object")):
            raise ValueError(f"{self.name}: a {self.kind} field {'needs a' if self.model is None else 'has no'} model")
        if self.element is not None and self.kind != "list":
            raise ValueError(f"{self.name}: a {self.kind} field has no elements")
        if self.kind != "value" and (self.non_blank or self.allowed or self.pattern or self.email or self.json_type):
            raise ValueError(f"{self.name}: text rules and JSON types need a value, not a {self.kind}")


@dataclass(frozen=True)
class RecordRule:
    name: str
    broken: Callable[[], Column]
    message: str


@dataclass(frozen=True)
class Model:
    fields: tuple[Field, ...]
    record_rules: tuple[RecordRule, ...] = field(default_factory=tuple)


def _v(rule: str, path: Column, value: Column, problem: str, element: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), path.alias("path"), value.cast("string").alias("value"),
                    F.lit(problem).alias("problem"), element.cast("string").alias("element"))


VIOLATION_DDL = "array<struct<rule:string,path:string,value:string,problem:string,element:string>>"


def _one(cond: Column, v: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.array(v)).otherwise(F.array().cast(VIOLATION_DDL))


def _join(prefix: Column, name: str) -> Column:
    return F.concat(prefix, F.lit("." + name))


class _Typed:
    """How to look into typed columns."""

    @staticmethod
    def opened(value: Column, checks: Callable[[Column], Column]) -> Column:
        return checks(value)

    @staticmethod
    def missing(x: Column) -> Column:
        return x.isNull()

    @staticmethod
    def mistyped(f: Field, x: Column) -> Column | None:
        return None

    @staticmethod
    def text(x: Column) -> Column:
        return x.cast("string")

    @staticmethod
    def member(x: Column, name: str) -> Column:
        return x.getField(name)

    @staticmethod
    def elements(x: Column) -> Column:
        return x


class _Json:
    """How to look into variants: each is opened once, as its value and its JSON kind."""

    _READ = {"integer": typing.read_int, "date": typing.read_date, "timestamp": typing.read_datetime}

    @staticmethod
    def opened(value: Column, checks: Callable[[Column], Column]) -> Column:
        return F.flatten(F.transform(F.array(value), lambda v: F.flatten(F.transform(
            F.array(F.struct(v.alias("value"), typing.kind_of(v).alias("kind"))), checks))))

    @staticmethod
    def missing(x: Column) -> Column:
        return x["kind"].isNull() | (x["kind"] == "null")

    @classmethod
    def mistyped(cls, f: Field, x: Column) -> Column | None:
        if f.kind != "value":
            return x["kind"] != ("array" if f.kind == "list" else "object")
        if f.json_type is None:
            return None
        if f.json_type in cls._READ:
            return cls._READ[f.json_type](x["value"], x["kind"]).isNull()
        if f.json_type == "datetime":
            sent = F.try_variant_get(x["value"], "$", "string")
            real = sent.rlike(text.LINEAGE_DATETIME) & F.try_to_date(F.substring(sent, 1, 10), "yyyy-MM-dd").isNotNull()
            return (x["kind"] != "string") | ~F.coalesce(real, F.lit(False))
        return x["kind"] != f.json_type

    @staticmethod
    def text(x: Column) -> Column:
        return F.when(x["kind"] == "string", F.try_variant_get(x["value"], "$", "string")).otherwise(F.to_json(x["value"]))

    @staticmethod
    def member(x: Column, name: str) -> Column:
        return F.try_variant_get(x["value"], f"$['{name}']", "variant")

    @staticmethod
    def elements(x: Column) -> Column:
        return F.try_variant_get(x["value"], "$", "array<variant>")


def _checks(f: Field, value: Column, path: Column, element: Column, within: type[_Typed] | type[_Json]) -> Column:
    """Every broken rule of a field and of all that it holds."""
    none = F.array().cast(VIOLATION_DDL)

    def judged(x: Column) -> Column:
        missing, mistyped = within.missing(x), within.mistyped(f, x)
        sound = ~missing if mistyped is None else ~missing & ~mistyped
        out = []
        if f.required:
            out.append(_one(missing, _v(REQUIRED, path, F.lit(None), "missing", element)))
        if mistyped is not None:
            out.append(_one(~missing & mistyped, _v(REQUIRED, path, F.to_json(x["value"]), "type", element)))
        if f.kind == "value":
            out.extend(_one(sound & broken, _v(rule, path, within.text(x), "value", element)) for rule, broken in _text_rules(f, within.text(x)))
        elif f.kind == "list":
            place = lambda i: F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))
            member = replace(f.element or Field(f.name), required=True)
            inner = F.transform(within.elements(x), lambda e, i: _checks(member, e, place(i), place(i), within))
            out.append(F.when(sound, F.flatten(inner)).otherwise(none))
        elif f.kind == "json_object" and within is _Typed:
            held = replace(f, kind="model", required=True)
            out.append(F.when(sound, _checks(held, F.try_parse_json(x), path, path, _Json)).otherwise(none))
        else:
            inner = [_checks(g, within.member(x, g.name), _join(path, g.name), path, within) for g in f.model.fields]
            out.append(F.when(sound, F.concat(*inner)).otherwise(none) if inner else none)
        return F.concat(*out) if out else none

    return within.opened(value, judged)


def _text_rules(f: Field, value: Column) -> list[tuple[str, Column]]:
    """The name of each text rule of a field, and whether a value breaks it."""
    out = []
    if f.non_blank:
        out.append((NON_BLANK, ~text.not_blank(value)))
    if f.allowed:
        out.append((ENUM, ~value.isin(*f.allowed)))
    if f.pattern:
        out.append((f.pattern[0], ~value.rlike(f.pattern[1])))
    if f.email:
        out.append((EMAIL, ~F.coalesce(text.is_valid_email(value), F.lit(False))))
    return out


def violations(model: Model) -> Column:
    """Every broken field rule of a row of typed columns, as one array column."""
    return F.concat(*[_checks(f, F.col(f.name), F.lit(f.name), F.lit(None), _Typed) for f in model.fields])


def json_violations(model: Model, record: Column, **given: Column) -> Column:
    """Every broken field rule of a variant, judged as it was sent.

    ``given`` holds variants for fields that are kept outside ``record``.
    """
    sent = lambda f: given.get(f.name, F.try_variant_get(record, f"$['{f.name}']", "variant"))
    return F.concat(*[_checks(f, sent(f), F.lit(f.name), F.lit(None), _Json) for f in model.fields])


_JSON_TYPE_OF = {T.StringType: "string", T.BooleanType: "boolean", T.IntegerType: "integer", T.DoubleType: "number",
                 T.DateType: "date", T.TimestampNTZType: "timestamp"}


def as_sent(model: Model, schema: T.StructType) -> Model:
    """``model`` for JSON that is typed into ``schema`` later: its fields in ``schema`` must have their types.

    Fields that only ``schema`` has become optional ones.
    """
    def typed(name: str, kind: T.DataType, f: Field | None) -> Field:
        required = f is not None and f.required
        if isinstance(kind, T.StructType):
            return Field(name, "model", required, model=as_sent(f.model if f else Model(()), kind))
        if isinstance(kind, T.ArrayType):
            return Field(name, "list", required, element=typed(name, kind.elementType, f.element if f else None))
        return replace(f or Field(name), json_type=_JSON_TYPE_OF[type(kind)])

    of = {f.name: f.dataType for f in schema.fields}
    fields = [typed(f.name, of.pop(f.name), f) if f.name in of else f for f in model.fields]
    return Model((*fields, *[typed(name, kind, None) for name, kind in of.items()]), model.record_rules)


def verdict(model: Model) -> dict[str, Column]:
    """The columns that judge documents by ``model``, each of which may use those before it.

    ``violation_rows`` lists broken field rules, ``violations`` the names of
    broken rules, and ``valid`` says that there are none.  Field rules are
    reported together; record rules are judged only when every field rule
    holds, in order, and the first broken one is reported.  Any field violation
    inside a list element or lineage object also breaks the nested-elements
    rule.  Build them once to judge many tables, as that takes longer than
    judging a small one.
    """
    names = F.array_distinct(F.transform("violation_rows", lambda v: v.getField("rule")))
    nested = F.when(F.exists("violation_rows", lambda v: v.getField("element").isNotNull()), F.array(F.lit(NESTED))).otherwise(
        F.array().cast("array<string>"))
    field_rules = F.array_sort(F.array_distinct(F.concat(names, nested)))
    record = F.array().cast("array<string>")
    for rule in reversed(model.record_rules):
        record = F.when(F.coalesce(rule.broken(), F.lit(False)), F.array(F.lit(rule.name))).otherwise(record)
    return {
        "violation_rows": violations(model),
        "violations": F.when(F.size(field_rules) > 0, field_rules).otherwise(record),
        "valid": F.size("violations") == 0,
    }


def with_verdict(docs: DataFrame, model: Model) -> DataFrame:
    """Adds the columns of :func:`verdict`."""
    return judged(docs, verdict(model))


def judged(docs: DataFrame, by: dict[str, Column]) -> DataFrame:
    """``docs`` with the columns of a :func:`verdict` made before."""
    for name, column in by.items():
        docs = docs.withColumn(name, column)
    return docs


def details(model: Model) -> Column:
    """'success', or text naming every broken rule and where it failed."""
    field_text = F.transform("violation_rows", lambda v: F.concat(
        v.getField("rule"), F.lit(": "), v.getField("path"), F.lit(" ("), v.getField("problem"),
        F.when(v.getField("value").isNotNull(), F.concat(F.lit(" "), F.to_json(F.array(v.getField("value"))))).otherwise(F.lit("")),
        F.lit(")")))
    nested = F.when(F.array_contains("violations", NESTED), F.array(F.concat(F.lit(NESTED + ": "), F.array_join(
        F.array_distinct(F.filter(F.transform("violation_rows", lambda v: v.getField("element")), lambda e: e.isNotNull())), ", ")))).otherwise(
        F.array().cast("array<string>"))
    record = F.array().cast("array<string>")
    for rule in model.record_rules:
        record = F.when(F.array_contains("violations", rule.name), F.array(F.lit(f"{rule.name}: {rule.message}"))).otherwise(record)
    body = F.array_join(F.concat(field_text, nested, record), "; ")
    return F.when(F.col("valid"), F.lit("success")).otherwise(body)


def validate(docs: DataFrame, model: Model) -> DataFrame:
    """Any DataFrame against any contract: adds ``valid`` and ``details``."""
    v = with_verdict(docs, model)
    return v.withColumn("details", details(model)).drop("violation_rows", "violations")


def changed_verdicts(docs: DataFrame, before: Model, after: Model) -> DataFrame:
    """Documents valid under exactly one of two contracts.

    Adds ``valid_before``, ``valid_after`` and ``violations``, the rules
    broken under the contract that rejects the document.
    """
    judged = docs
    for model, name in ((before, "before"), (after, "after")):
        judged = with_verdict(judged, model).withColumnsRenamed({"valid": f"valid_{name}", "violations": f"_broken_{name}"}).drop("violation_rows")
    flipped = judged.where(F.col("valid_before") != F.col("valid_after"))
    return flipped.withColumn("violations", F.when(F.col("valid_before"), F.col("_broken_after")).otherwise(F.col("_broken_before"))).drop(
        "_broken_before", "_broken_after")


def explode_violations(verdicts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per field-rule violation: keys, rule, path, value, problem, element."""
    e = verdicts.select(*keys, F.explode("violation_rows").alias("v"))
    return e.select(*keys, *[F.col(f"v.{n}").alias(n) for n in ("rule", "path", "value", "problem", "element")])
