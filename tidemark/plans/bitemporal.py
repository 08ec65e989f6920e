"""Profiles with two times: when a state held at the sender, and when it was known here.

The version history orders a customer's records by load, so a late batch
replaces newer data.  Here records are ordered by the time they were sent, and
what earlier loads made believe stays on record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import typing
from tidemark.operators.history import open_end
from tidemark.operators.sequence import DEFAULT_SEGMENT_ROWS
from tidemark.plans.feed import Feed
from tidemark.session import written
from tidemark.spec import LINEAGE_FIELD, PROFILE

PLACE = ["batch_id", "batch_offset"]
SENT = T.StructType([T.StructField("processed_at", T.TimestampNTZType())])


def _followers(keys: int, sent: int, loaded: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds each row's followers among a partition's rows, which come in order of key and place.

    A row is followed by another as long as every row between them is loaded
    later than both.  Gives the row, when its follower was sent and since when
    it follows (``_side`` 0).  A row that none of its key goes before (-1) or
    after (1), by what was loaded with or before it, is given with that side,
    as its neighbour may be in another partition.
    """
    def find(batches):
        waiting, schema = [], None

        def out(found):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        for batch in batches:
            time = pa.timestamp("us")
            schema = pa.schema([*batch.schema, pa.field("valid_to", time), pa.field("known_from", time), pa.field("_side", pa.int32())])
            found = []
            for row in zip(*batch.to_pydict().values()):
                if waiting and waiting[-1][:keys] != row[:keys]:
                    found += [(*r, None, r[loaded], 1) for r in waiting]
                    waiting = []
                while waiting and waiting[-1][loaded] > row[loaded]:
                    found.append((*waiting[-1], row[sent], waiting.pop()[loaded], 0))
                if waiting:
                    found.append((*waiting[-1], row[sent], row[loaded], 0))
                    if waiting[-1][loaded] == row[loaded]:
                        waiting.pop()
                else:
                    found.append((*row, None, row[loaded], -1))
                waiting.append(row)
            if found:
                yield out(found)
        if waiting:
            yield out([(*r, None, r[loaded], 1) for r in waiting])

    return find


def _across(edges: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Followers in another segment, for keys whose rows lie in several.

    A row's neighbour is in the nearest segment that holds a row loaded with
    or before it; there it is the latest loaded one of those at the near edge.
    """
    side, part, loaded = F.col("_side"), F.col("_segment"), F.col("ingestion_timestamp")
    least = edges.where(side == 1).groupBy(*keys, "_segment").agg(F.min("ingestion_timestamp").alias("least"))
    segments = least.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_segment", "least"))).alias("_segments")).where(F.size("_segments") > 1)
    # A boundary between segments splits one key at most, so these are few.
    asked = edges.join(F.broadcast(segments), keys)
    reached = F.filter("_segments", lambda s: ((s["_segment"] - part) * side > 0) & (s["least"] <= loaded))
    asked = asked.withColumn("_at", F.when(side == 1, F.get(reached, F.lit(0))).otherwise(F.element_at(F.when(F.size(reached) > 0, reached), -1))["_segment"])
    row = F.struct(*columns)
    rows = asked.select(*keys, part.alias("_at"), (-side).alias("_side"), loaded.alias("_loaded"), F.lit(0).alias("_asks"), row.alias("_one"))
    asks = asked.where(F.col("_at").isNotNull()).select(*keys, "_at", "_side", loaded.alias("_loaded"), F.lit(1).alias("_asks"), row.alias("_one"))
    upto = Window.partitionBy(*keys, "_at", "_side").orderBy("_loaded", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.unionByName(asks).withColumn("_other", F.last(F.when(F.col("_asks") == 0, F.col("_one")), True).over(upto)).where("_asks = 1")
    first, second = (F.when(side == 1, F.col(a)).otherwise(F.col(b)) for a, b in (("_one", "_other"), ("_other", "_one")))
    return found.select(first.alias("_first"), second["valid_from"].alias("valid_to"), F.col("_loaded").alias("known_from")).select("_first.*", "valid_to", "known_from")


def known_periods(arrivals: DataFrame, keys: Sequence[str], *, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Every period in which a row was believed to hold for the same time.

    ``arrivals`` holds the keys, none null, batch_id, batch_offset,
    ingestion_timestamp and valid_from.  A row holds until the key's next one
    by valid_from, load time and offset, among those loaded by then.  Rows are
    dealt to segments of that order, so all loads are taken in at once and a
    key with many rows is spread over tasks; a row has two neighbours when it
    is loaded, so there are at most twice as many periods as rows.
    """
    keys, columns = list(keys), arrivals.columns
    order = [*keys, "valid_from", "ingestion_timestamp", "batch_offset", "batch_id"]
    rows = arrivals.select(*keys, *[c for c in columns if c not in keys])
    dealt = rows.repartitionByRange(max(1, -(-rows.count() // segment_rows)), *order).sortWithinPartitions(*order).withColumns({
        "_row": F.monotonically_increasing_id(), "_segment": F.spark_partition_id()})
    schema = T.StructType([*dealt.schema.fields, *[T.StructField(n, T.TimestampNTZType()) for n in ("valid_to", "known_from")], T.StructField("_side", T.IntegerType())])
    find = _followers(len(keys), dealt.columns.index("valid_from"), dealt.columns.index("ingestion_timestamp"))
    # Written, as the bounds of segments are sampled and must not be drawn again.
    found = written(dealt.mapInArrow(find, schema), "followers")
    wanted = [*columns, "_row", "valid_to", "known_from"]
    # A row is the last of its key from its load on, unless a later segment holds its follower.
    later = _across(found.where("_side != 0"), keys, [*columns, "_row"]).select(*wanted)
    last = found.where("_side = 1").withColumn("valid_to", open_end())
    periods = found.where("_side = 0").select(*wanted).unionByName(last.select(*wanted)).unionByName(later)
    # Followers only come nearer, so of two since the same time the nearer one holds.
    of_row = Window.partitionBy("_row").orderBy("known_from", F.col("valid_to").desc())
    changes = periods.withColumn("_next", F.lead("known_from").over(of_row)).where(F.col("_next").isNull() | (F.col("_next") > F.col("known_from")))
    changes = changes.withColumn("_before", F.lag("valid_to").over(of_row)).where(F.col("_before").isNull() | (F.col("_before") != F.col("valid_to")))
    known = changes.withColumn("known_to", F.coalesce(F.lead("known_from").over(of_row), open_end()))
    return known.where(F.col("valid_from") < F.col("valid_to")).select(*columns, "known_from", "known_to", "valid_to")


def bitemporal_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded profile record with when it held at the sender and when that was known.

    A record holds from the time its lineage says it was sent, or from its
    load if that is unreadable or later.
    """
    f = Feed(spark, folder)
    raw = f.raw(PROFILE.name).where("key_valid")
    sent = F.least(F.coalesce(f"{LINEAGE_FIELD}.processed_at", "ingestion_timestamp"), "ingestion_timestamp")
    arrivals = typing.with_typed(raw.select(*PROFILE.key_names, *PLACE, "ingestion_timestamp", "metadata"), "metadata", SENT, LINEAGE_FIELD)
    arrivals = f.keep(arrivals.select(*PROFILE.key_names, *PLACE, "ingestion_timestamp", sent.alias("valid_from")), "arrivals")
    periods = known_periods(arrivals, PROFILE.key_names, segment_rows=f.segment_rows).drop("ingestion_timestamp", *PROFILE.key_names)
    fields = [F.col(f"{PROFILE.struct_name}.{n}").alias(n) for n in PROFILE.payload.fieldNames() if n not in PROFILE.key_names]
    return periods.join(raw.select(*PLACE, *PROFILE.key_names, *fields), PLACE).select(
        *PLACE, "known_from", "known_to", "valid_from", "valid_to", *PROFILE.key_names, *[n for n in PROFILE.payload.fieldNames() if n not in PROFILE.key_names])
