"""Type 2 history: fold arrivals into versions.

Every accepted raw row becomes a version.  A key's versions are ordered by
(ingestion_timestamp, batch_offset); the first is an INSERT, a version equal
to its predecessor is a NOOP and any other an UPDATE.  The last version is
CURRENT and open-ended, every other one ends where the next begins.  Within
one run the first arrival of a key is compared with the key's current row
from before the run.  ``delta`` marks the current row of every key that got
an INSERT or UPDATE in the latest run that read anything.

Grouping arrivals into runs changes nothing but ``delta``, so a whole raw log
can be folded in one plan and the flags placed from the run schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import typing
from tidemark.functions.keys import with_key_columns
from tidemark.operators.sequence import DEFAULT_SEGMENT_ROWS, keyed_sequence
from tidemark.session import written
from tidemark.spec import HISTORY_COLUMNS, OPEN_END, EntitySpec

INSERT, UPDATE, NOOP = "INSERT", "UPDATE", "NOOP"
CURRENT, HISTORICAL = "CURRENT", "HISTORICAL"
# Where a raw row came from; no two rows of a raw log share it.
PLACE = ["batch_id", "batch_offset"]
# Columns that folding adds to a raw row.
ADDED = ("status", "action", "delta", "valid_from", "valid_to")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def with_keys(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Adds the key columns and ``key_valid`` read from the payload."""
    return with_key_columns(raw, spec)


def with_typed(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Adds the typed payload struct, named after the entity."""
    return typing.with_typed(df, "payload", spec.payload, spec.struct_name)


def entity_columns(spec: EntitySpec) -> list[str]:
    return [f.name for f in HISTORY_COLUMNS.fields] + spec.key_names + [spec.struct_name]


def sequence(valid: DataFrame, spec: EntitySpec, *,
             segment_rows: int = DEFAULT_SEGMENT_ROWS, prev: tuple[str, ...] = (), nxt: tuple[str, ...] = ()) -> DataFrame:
    """Actions and validity for arrivals with valid keys.

    Adds action, status, valid_from, valid_to, position, key_rows and
    next_ingestion_timestamp.
    """
    keys = spec.key_names
    s = keyed_sequence(valid, keys, "ingestion_timestamp", "batch_offset",
                       prev=["payload_hash", *prev], nxt=["ingestion_timestamp", *nxt], segment_rows=segment_rows)
    return with_states(s)


def with_states(placed: DataFrame, known_action: Column | None = None) -> DataFrame:
    """Adds action, status and validity to rows that know their neighbours; ``known_action`` stays where it is not null."""
    action = (
        F.when(F.col("prev_payload_hash").isNull(), F.lit(INSERT))
        .when(F.col("prev_payload_hash") == F.col("payload_hash"), F.lit(NOOP))
        .otherwise(F.lit(UPDATE))
    )
    return placed.withColumns({
        "action": action if known_action is None else F.coalesce(known_action, action),
        "status": F.when(F.col("next_ingestion_timestamp").isNull(), F.lit(CURRENT)).otherwise(F.lit(HISTORICAL)),
        "valid_from": F.col("ingestion_timestamp"),
        "valid_to": F.coalesce(F.col("next_ingestion_timestamp"), open_end()),
    })


def place_delta(versions: DataFrame, spec: EntitySpec, changed_scope: Column | None) -> DataFrame:
    """Sets ``delta`` on the CURRENT row of every key with an INSERT or UPDATE
    among the rows selected by ``changed_scope`` (all rows when None).

    Only current rows look for their key, so earlier versions of a key are
    spread by their position."""
    keys = spec.key_names
    scope = F.col("action") != NOOP
    if changed_scope is not None:
        scope = scope & changed_scope
    changed = versions.where(scope).select(*keys).distinct().withColumns({"_earlier": F.lit(0).cast("long"), "_changed": F.lit(True)})
    placed = versions.withColumn("_earlier", F.when(F.col("status") == CURRENT, 0).otherwise(F.col("position")).cast("long"))
    return placed.join(changed, [*keys, "_earlier"], "left").withColumn("delta", F.col("_changed").isNotNull()).drop("_earlier", "_changed")


def with_payloads(versions: DataFrame, payloads: DataFrame, rows: int, segment_rows: int) -> DataFrame:
    """Joins the ``payloads`` of ``rows`` rows to their versions by :data:`PLACE`.

    Tasks get about ``segment_rows`` payloads each when there are more of them
    than the session's shuffle partitions could hold at that size.
    """
    tasks = -(-rows // segment_rows)
    if tasks > int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        versions, payloads = versions.repartition(tasks, *PLACE), payloads.repartition(tasks, *PLACE)
    return versions.join(payloads, PLACE)


def fold(valid: DataFrame, spec: EntitySpec, *, changed_scope: Column | None = None, segment_rows: int = DEFAULT_SEGMENT_ROWS,
         carried: tuple[str, ...] = (), prev: tuple[str, ...] = (), nxt: tuple[str, ...] = ()) -> DataFrame:
    """All versions of ``valid`` (rows with valid keys and a typed payload)
    as entity-table rows, folded from an empty history.

    Rows are ordered by key without their payloads, which join the versions by
    :data:`PLACE` at the end.  So the task that orders a key with many large
    records reads only their times and hashes.  Also returns the columns
    ``carried`` and the neighbours' ``prev`` and ``nxt`` ones.
    """
    slim = [c.name for c in HISTORY_COLUMNS if c.name in valid.columns and c.name not in ADDED]
    arrivals = written(valid.select(*slim, *spec.key_names, *carried), "arrivals")
    v = sequence(arrivals, spec, segment_rows=segment_rows, prev=prev, nxt=nxt)
    v = with_payloads(place_delta(v, spec, changed_scope), valid.select(*PLACE, spec.struct_name), arrivals.count(), segment_rows)
    neighbours = [f"prev_{c}" for c in ("payload_hash", *prev)] + [f"next_{c}" for c in ("ingestion_timestamp", *nxt)]
    return v.select(*entity_columns(spec), *carried, "position", "key_rows", *neighbours)


def flatten_profile(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Entity-table rows with the payload struct's fields lifted beside the keys."""
    lifted = [F.col(f"{spec.struct_name}.{f.name}").alias(f.name) for f in spec.payload.fields if f.name not in spec.key_names]
    base = [c for c in df.columns if c != spec.struct_name]
    return df.select(*base, *lifted)
