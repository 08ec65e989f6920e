"""Entity specifications and the table schemas derived from them.

An entity is a name, an ordered list of key parts and the typed payload
schema.  The raw log and the entity table of every entity have the same
bookkeeping columns; only the keys and the payload struct differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import types as T

# The open end of a current version's validity interval.
OPEN_END = "9999-12-31 23:59:59"
# The watermark of an entity table that has no versions yet.
EMPTY_WATERMARK = "1900-01-01 00:00:00"
# Top-level names the load keeps out of the business payload.
RESERVED_FIELDS = ("ingestion_timestamp", "batch_id", "batch_offset", "metadata", "etl_metadata")
# The lineage object's name in a delivered record.
LINEAGE_FIELD = "etl_metadata"


@dataclass(frozen=True)
class KeyPart:
    name: str
    dtype: T.DataType


@dataclass(frozen=True)
class EntitySpec:
    """An entity: its name, key parts in key order, and payload schema."""

    name: str
    keys: tuple[KeyPart, ...]
    payload: T.StructType

    @property
    def key_names(self) -> list[str]:
        return [k.name for k in self.keys]

    @property
    def struct_name(self) -> str:
        return self.name

    def extended(self, fields: Sequence[T.StructField] = (), elements: Mapping[str, Sequence[T.StructField]] | None = None) -> EntitySpec:
        """The entity with further payload ``fields`` after the present ones, and
        with further fields before those in the elements of the lists named in ``elements``."""
        def wider(f: T.StructField) -> T.StructField:
            more = (elements or {}).get(f.name)
            return T.StructField(f.name, T.ArrayType(T.StructType([*more, *f.dataType.elementType.fields]))) if more else f

        return replace(self, payload=T.StructType([*map(wider, self.payload.fields), *fields]))

    def raw_schema(self) -> T.StructType:
        return RAW_SCHEMA

    def entity_schema(self) -> T.StructType:
        """Bookkeeping columns, key columns, then the payload struct."""
        fields = list(HISTORY_COLUMNS.fields)
        fields += [T.StructField(k.name, k.dtype, True) for k in self.keys]
        fields.append(T.StructField(self.struct_name, self.payload, True))
        return T.StructType(fields)


RAW_SCHEMA = T.StructType([
    T.StructField("ingestion_timestamp", T.TimestampNTZType(), True),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("batch_offset", T.LongType(), True),
    T.StructField("payload_hash", T.StringType(), True),
    T.StructField("metadata", T.StringType(), True),
    T.StructField("payload", T.StringType(), True),
])

HISTORY_COLUMNS = T.StructType([
    T.StructField("ingestion_timestamp", T.TimestampNTZType(), True),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("batch_offset", T.LongType(), True),
    T.StructField("payload_hash", T.StringType(), True),
    T.StructField("metadata", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("delta", T.BooleanType(), True),
    T.StructField("valid_from", T.TimestampNTZType(), True),
    T.StructField("valid_to", T.TimestampNTZType(), True),
])

EMAIL = T.StructType([
    T.StructField("is_primary", T.BooleanType()),
    T.StructField("email", T.StringType()),
])
PHONE = T.StructType([
    T.StructField("is_primary", T.BooleanType()),
    T.StructField("category", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("country_code", T.StringType()),
])
ADDRESS = T.StructType([
    T.StructField("is_primary", T.BooleanType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("prefecture_or_state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("building_name_and_number", T.StringType()),
    T.StructField("full_address", T.StringType()),
])

PROFILE_PAYLOAD = T.StructType([
    T.StructField("source_type", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("guest_type", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name_kana", T.StringType()),
    T.StructField("first_name_kana", T.StringType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("emails", T.ArrayType(EMAIL)),
    T.StructField("phones", T.ArrayType(PHONE)),
    T.StructField("addresses", T.ArrayType(ADDRESS)),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampNTZType()),
])

MEMBERSHIP_PAYLOAD = T.StructType([
    T.StructField("source_type", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("program_id", T.IntegerType()),
    T.StructField("program_name", T.StringType()),
    T.StructField("membership_id", T.StringType()),
    T.StructField("rank_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

PROFILE = EntitySpec(
    name="customer_profile",
    keys=(KeyPart("source_type", T.StringType()), KeyPart("source_id", T.StringType())),
    payload=PROFILE_PAYLOAD,
)

# Profiles with fields that senders already deliver beyond the first schema.
PROFILE_WITH_NOTES = PROFILE.extended(
    [T.StructField("loyalty_score", T.DoubleType()), T.StructField("notes", T.StringType())],
    {"addresses": [T.StructField("id", T.IntegerType())]},
)

MEMBERSHIP = EntitySpec(
    name="membership",
    keys=(
        KeyPart("source_type", T.StringType()),
        KeyPart("source_id", T.StringType()),
        KeyPart("program_id", T.IntegerType()),
        KeyPart("membership_id", T.StringType()),
    ),
    payload=MEMBERSHIP_PAYLOAD,
)

ENTITIES = {PROFILE.name: PROFILE, MEMBERSHIP.name: MEMBERSHIP}

# Every key part any entity uses, in key order; reports that cover several
# entities carry all of them and leave the unused ones null.
ALL_KEY_PARTS = ("source_type", "source_id", "program_id", "membership_id")


def entity(name: str) -> EntitySpec:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; known: {sorted(ENTITIES)}") from None
