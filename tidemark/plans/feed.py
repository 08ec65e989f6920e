"""A feed folder as DataFrames: decisions, raw logs and histories in bulk.

:class:`Feed` judges every delivery of a folder at once, derives the raw log
each load would have appended, and folds the whole log into history with the
run schedule's delta flags, one plan per step.  Parsed lines,
raw logs and histories are written to the shared checkpoint folder, so later
steps read them instead of parsing JSON again; small tables are derived anew.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators import ingest, runs
from tidemark.operators.sequence import DEFAULT_SEGMENT_ROWS
from tidemark.session import prepare, written
from tidemark.sources import tables
from tidemark.spec import ENTITIES, MEMBERSHIP, PROFILE


# Columns the bulk history carries beside the entity table's own: the run that
# added the version, its place among the key's versions, and its neighbours.
SEQUENCE_COLUMNS = ["run_id", "position", "key_rows", "prev_payload_hash", "prev_metadata", "prev_batch_id",
                    "prev_batch_offset", "prev_run_id", "next_ingestion_timestamp", "next_run_id"]


class Feed:
    """Bulk view of one feed folder (deliveries, lines and run schedule)."""

    def __init__(self, spark: SparkSession, folder: str, *, segment_rows: int = DEFAULT_SEGMENT_ROWS,
                 materialize: bool = True):
        self.spark = prepare(spark)
        self.folder = folder
        self.segment_rows = segment_rows
        self.materialize = materialize
        self._raw: dict[str, DataFrame] = {}
        self._parsed: dict[str, DataFrame] = {}
        self._decisions: dict[str, DataFrame] = {}
        self._hist: dict[tuple, DataFrame] = {}
        self._sched: dict[str, DataFrame] = {}

    def _keep(self, df: DataFrame, name: str = "step") -> DataFrame:
        """An intermediate table that several later steps read, written once."""
        return written(df, name) if self.materialize else df

    def keep(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Materializes a derived table the same way the feed's own steps are."""
        return self._keep(df, name)

    # -- deliveries and lines -------------------------------------------------
    def deliveries(self, entity: str | None = None) -> DataFrame:
        return tables.deliveries(self.spark, self.folder, entity)

    def parsed_lines(self, entity: str) -> DataFrame:
        """Every delivered line of the entity, parsed once and kept.

        Lines are dealt out evenly first, however few files hold them, so every
        later step that reads them has tasks of like size, and more lines make
        more tasks, not larger ones."""
        if entity not in self._parsed:
            lines = tables.lines(self.spark, self.folder, entity).hint("rebalance", "delivery_id", "line_no")
            self._parsed[entity] = self._keep(ingest.parse_lines(lines))
        return self._parsed[entity]

    def all_parsed_lines(self) -> DataFrame:
        return self.parsed_lines(PROFILE.name).unionByName(self.parsed_lines(MEMBERSHIP.name))

    def decisions_of(self, entity: str) -> DataFrame:
        """The load's decision on every delivery of one entity."""
        if entity not in self._decisions:
            stats = ingest.delivery_line_stats(self.parsed_lines(entity))
            self._decisions[entity] = ingest.load_decisions_from_stats(self.deliveries(entity), stats)
        return self._decisions[entity]

    @cached_property
    def decisions(self) -> DataFrame:
        """The load's decisions for both entities."""
        return self.decisions_of(PROFILE.name).unionByName(self.decisions_of(MEMBERSHIP.name))

    # -- raw log ---------------------------------------------------------------
    def raw(self, entity: str) -> DataFrame:
        """The raw log of one entity with keys, key_valid, run assignment and typed payload."""
        if entity not in self._raw:
            spec = ENTITIES[entity]
            loads = ingest.loads_of(self.decisions_of(entity))
            place = ["entity", "ingestion_timestamp"]
            assigned = runs.assign_loads(loads.select(*place).distinct(), self.runs(entity))
            # Written, so that its few rows go to the lines and no line is moved to meet its load.
            loads = self._keep(loads.join(assigned, place, "left"), "loads")
            keyed = H.with_keys(ingest.raw_of(loads, self.parsed_lines(entity), carried=["run_id"]), spec)
            typed = H.with_typed(keyed, spec).withColumn(
                spec.struct_name, F.when(F.col("key_valid"), F.col(spec.struct_name)))
            self._raw[entity] = self._keep(typed)
        return self._raw[entity]

    def all_raw(self) -> DataFrame:
        """Raw rows of both entities with the key parts all entities use."""
        out = []
        for name in (PROFILE.name, MEMBERSHIP.name):
            r = self.raw(name)
            cols = ["entity", "delivery_id", *ingest.RAW_COLUMNS, "lineage_kind", "key_valid", "run_id"]
            parts = [F.col(p) if p in r.columns else F.lit(None).cast("int" if p == "program_id" else "string").alias(p)
                     for p in ("source_type", "source_id", "program_id", "membership_id")]
            out.append(r.select(*cols, *parts))
        return out[0].unionByName(out[1])

    @staticmethod
    def loads(keyed: DataFrame) -> DataFrame:
        return runs.load_summary(keyed)

    def runs(self, entity: str) -> DataFrame:
        return tables.runs(self.spark, self.folder, entity).select("run_id", "entity", "started_at")

    def schedule(self, entity: str) -> DataFrame:
        """run_watermarks of one entity, plus each run's predecessor and sequence number."""
        if entity not in self._sched:
            raw = self.raw(entity)
            self._sched[entity] = runs.run_schedule(self.loads(raw), self.runs(entity))
        return self._sched[entity]

    # -- history ---------------------------------------------------------------
    def history(self, entity: str, *, upto_run: int | None = None) -> DataFrame:
        """The entity table after every run (or right after run ``upto_run``),
        as entity-table columns plus ``run_id`` (the run that added the row),
        ``position`` and ``key_rows``."""
        key = (entity, upto_run)
        if key not in self._hist:
            spec = ENTITIES[entity]
            sched = self.schedule(entity)
            if upto_run is not None:
                sched = sched.where(F.col("started_at") <= F.lit(
                    sched.where(F.col("run_id") == upto_run).select("started_at").first()[0]))
            last = runs.last_effective_run(sched).first()
            valid = self.raw(entity).where(F.col("key_valid") & F.col("run_id").isNotNull())
            if upto_run is not None:
                valid = valid.join(sched.select("run_id"), "run_id", "left_semi")
            scope = F.col("run_id") == F.lit(last["run_id"]) if last is not None else F.lit(False)
            v = H.fold(valid, spec, changed_scope=scope, segment_rows=self.segment_rows, carried=("run_id",),
                       prev=("metadata", "batch_id", "batch_offset", "run_id"), nxt=("run_id",))
            self._hist[key] = self._keep(v.select(*H.entity_columns(spec), *SEQUENCE_COLUMNS), "history")
        return self._hist[key]

    def current(self, entity: str) -> DataFrame:
        return self.history(entity).where(F.col("status") == H.CURRENT)
