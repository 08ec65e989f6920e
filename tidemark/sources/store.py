"""Raw logs and entity tables as Parquet folders with all-or-nothing steps.

Layout under a root folder, one writer per entity::

    raw_<entity>/unit=<load_us>-<id>/load_us=<us>/batch_id=<id>/part-*.parquet   one unit per load (or backfill)
    <entity>/run=<seq>-<id>/status=CURRENT/part-*.parquet          every current row after the run
    <entity>/run=<seq>-<id>/status=HISTORICAL/part-*.parquet       rows the run closed or added closed
    <entity>/run=<seq>-part-<id>/...                               the same, with current rows of the run's own keys only

Every load and every run is a single Spark write into a fresh unit folder,
and ``_SUCCESS`` marks a finished one.  Readers take only units
with that marker, so a stopped step leaves nothing visible and its retry
writes a new unit.  An entity table is the latest run's current rows plus
every run's closed rows; each run rewrites the current rows (O(current +
new)) and never touches a closed one.  Runs of a backlog are written together:
only the last one holds every current row, and the earlier ones add their
own keys' rows to those of the run before.  ``load_us`` partitions let an
incremental read skip every load at or below the watermark by listing alone.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import RAW_SCHEMA, EntitySpec

_STORED_RAW = T.StructType([*RAW_SCHEMA.fields, T.StructField("load_us", T.LongType())])
_UNIT = re.compile(r"^unit=(\d+)-[0-9a-f]+$")
_RUN = re.compile(r"^run=(\d+)-(?:part-)?[0-9a-f]+$")
_GENERATION = re.compile(r"^gen=(\d+)$")
# Hadoop's setting for whether finished writes are marked.
_MARKS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class FileSystem:
    """Directory listing and markers through Hadoop's FileSystem, so the same
    code works on local disks, HDFS and object stores."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory())

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), False).close()

    def glob(self, pattern: str) -> list[str]:
        """Paths of the files matching a Hadoop glob, sorted."""
        found = self._fs(pattern).globStatus(self._path(pattern)) or []
        return sorted(str(s.getPath().toString()) for s in found if s.isFile())

    def set_modified(self, p: str, millis: int) -> None:
        self._fs(p).setTimes(self._path(p), millis, -1)


@dataclass(frozen=True)
class RunUnit:
    seq: int
    path: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/run=", 1)[1]

    @property
    def whole(self) -> bool:
        """Whether it holds every current row after the run, not only those of the run's own keys."""
        return "-part-" not in self.name


class TableStore:
    """The raw log and entity table of every entity under one root folder.

    ``tables`` names the folders of entity tables kept elsewhere, such as compacted ones.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables or {})
        self.fs = FileSystem(spark)
        self._finished: set[str] = set()  # markers seen before; they stay
        self._raw: dict[str, tuple[list[str], DataFrame]] = {}
        self._batches: dict[str, set[str]] = {}  # batch ids by finished raw unit

    # -- naming ----------------------------------------------------------------
    # Creating a table with ``replace`` starts a new folder gen=<n>, and readers
    # use the newest, so nothing is deleted.
    def _generation(self, entity: str) -> int:
        found = [_GENERATION.match(n) for n in self.fs.list_dirs(f"{self.root}/{entity}")]
        return max((int(m.group(1)) for m in found if m and self.fs.exists(f"{self.root}/{entity}/{m.group(0)}/_CREATED")), default=0)

    def raw_dir(self, entity: str) -> str:
        return f"{self.root}/raw_{entity}/gen={self._generation(entity)}"

    def entity_dir(self, entity: str) -> str:
        return self.tables.get(entity) or f"{self.root}/{entity}/gen={self._generation(entity)}"

    def with_table(self, spec: EntitySpec, folder: str, rows: DataFrame) -> TableStore:
        """Writes ``rows``, the whole entity table laid out anew, to ``folder`` and
        returns the store that reads it there and continues it.

        This store and its table stay as they are.  A folder that already
        holds a table is refused.
        """
        moved = TableStore(self.spark, self.root, {**self.tables, spec.name: folder.rstrip("/")})
        if moved.runs(spec.name):
            raise ValueError(f"{folder} already holds a table")
        moved.write_run(spec, self.runs(spec.name)[-1].seq, rows)
        return moved

    def _committed(self, folder: str, pattern: re.Pattern) -> list[tuple[int, str]]:
        out = []
        for name in self.fs.list_dirs(folder):
            m, unit = pattern.match(name), f"{folder}/{name}"
            if m and (unit in self._finished or self.fs.exists(f"{unit}/_SUCCESS")):
                self._finished.add(unit)
                out.append((int(m.group(1)), unit))
        return sorted(out)

    # -- tables ------------------------------------------------------------------
    def exists(self, entity: str) -> bool:
        return self._generation(entity) > 0

    def create(self, spec: EntitySpec, *, replace: bool = False) -> bool:
        """Creates the entity's raw log and entity table, empty.  Existing
        tables are kept unless ``replace``, which starts a new, empty
        generation; the old one stays on disk, unread."""
        gen = self._generation(spec.name)
        if gen and not replace:
            return False
        nxt = gen + 1
        raw, ent = f"{self.root}/raw_{spec.name}/gen={nxt}", f"{self.root}/{spec.name}/gen={nxt}"
        self.fs.mkdirs(raw)
        self.fs.mkdirs(ent)
        for marker in (f"{raw}/_CREATED", f"{ent}/_CREATED"):  # an earlier attempt may have left the first
            if not self.fs.exists(marker):
                self.fs.touch(marker)
        self.tables.pop(spec.name, None)
        return True

    # -- raw log -----------------------------------------------------------------
    def raw_units(self, entity: str) -> list[tuple[int, str]]:
        return self._committed(self.raw_dir(entity), _UNIT)

    def last_load_us(self, entity: str) -> int | None:
        units = self.raw_units(entity)
        return units[-1][0] if units else None

    def read_raw(self, entity: str, *, after_us: int | None = None, before_us: int | None = None) -> DataFrame:
        """Committed raw rows, optionally only loads with after_us < load_us < before_us."""
        # A unit is named after its latest load.
        units = [p for us, p in self.raw_units(entity) if after_us is None or us > after_us]
        if not units:
            return self.spark.createDataFrame([], _STORED_RAW)
        known, df = self._raw.get(entity, (None, None))
        if known != units:  # units never change, so their files are listed once
            df = self.spark.read.schema(_STORED_RAW).option("basePath", self.raw_dir(entity)).parquet(*units)
            self._raw[entity] = units, df
        if after_us is not None:
            df = df.where(F.col("load_us") > F.lit(after_us))
        if before_us is not None:
            df = df.where(F.col("load_us") < F.lit(before_us))
        return df.select(*RAW_SCHEMA.fieldNames(), "load_us")

    def batches(self, entity: str) -> set[str]:
        """Every batch id with rows in the raw log, told from the names of its folders."""
        units = [unit for _, unit in self.raw_units(entity)]
        for unit in units:
            if unit not in self._batches:
                folders = [f"{unit}/{load}" for load in self.fs.list_dirs(unit)]
                self._batches[unit] = {unquote(b.removeprefix("batch_id=")) for f in folders for b in self.fs.list_dirs(f)}
        return set().union(*(self._batches[unit] for unit in units))

    def has_batch(self, entity: str, batch_id: str) -> bool:
        """Whether the raw log already holds rows of ``batch_id``."""
        return batch_id in self.batches(entity)

    def append_raw(self, entity: str, rows: DataFrame, last_us: int, *, finish: bool = True, gather: bool = True) -> str:
        """Writes one load (or backfill) as a new unit in a single job.
        ``rows`` carries the raw columns and ``load_us``; the unit is named
        after its latest load, which the next load must follow.  Unless
        ``finish``, readers see it after :meth:`finish_unit` only; unless
        ``gather``, its files are as many as the partitions of ``rows``."""
        unit = f"{self.raw_dir(entity)}/unit={last_us:020d}-{uuid.uuid4().hex[:12]}"
        rows = rows.select(*RAW_SCHEMA.fieldNames(), "load_us")
        if gather:  # small loads into one file each; adaptive execution splits large ones over tasks
            rows = rows.hint("rebalance", "load_us")
        write = rows.write if finish else rows.write.option(_MARKS, "false")
        write.partitionBy("load_us", "batch_id").parquet(unit)
        return unit

    def finish_unit(self, unit: str) -> bool:
        """Lets readers see a unit whose rows are all written, unless finished writes are not marked."""
        marked = self.spark.conf.get(_MARKS, "true") != "false"
        if marked:
            self.fs.touch(f"{unit}/_SUCCESS")
        return marked

    # -- entity table ------------------------------------------------------------
    def runs(self, entity: str) -> list[RunUnit]:
        return [RunUnit(s, p) for s, p in self._committed(self.entity_dir(entity), _RUN)]

    def _read_parts(self, entity: str, parts: list[str], spec: EntitySpec, *, latest: str | None = None) -> DataFrame:
        """The rows of ``parts``; with ``latest``, the name of the last run among them, each key's row of its latest run."""
        parts = [p for p in parts if self.fs.exists(p)]
        if not parts:
            return self.spark.createDataFrame([], spec.entity_schema())
        df = self.spark.read.schema(spec.entity_schema()).option("basePath", self.entity_dir(entity)).parquet(*parts)
        if latest:
            newest = Window.partitionBy(*spec.key_names).orderBy(F.desc("run"))
            df = df.withColumn("_newest", F.row_number().over(newest)).where(F.col("_newest") == 1)
            df = df.withColumn("delta", F.col("delta") & (F.col("run") == latest))
        return df.select(*spec.entity_schema().fieldNames())

    def _read_current(self, spec: EntitySpec, runs: list[RunUnit]) -> DataFrame:
        """Every current row after the last of ``runs``, the table's first ones."""
        since = max((i for i, r in enumerate(runs) if r.whole), default=0)
        parts = [f"{r.path}/status=CURRENT" for r in runs[since:]]
        return self._read_parts(spec.name, parts, spec, latest=runs[-1].name if len(parts) > 1 or parts and not runs[-1].whole else None)

    def read_unit(self, spec: EntitySpec, unit: str) -> DataFrame:
        """Both status parts of one run unit, with ``status``."""
        return self._read_parts(spec.name, [f"{unit}/status=CURRENT", f"{unit}/status=HISTORICAL"], spec)

    def read_current(self, spec: EntitySpec) -> DataFrame:
        return self._read_current(spec, self.runs(spec.name))

    def read_table(self, spec: EntitySpec, *, upto_seq: int | None = None) -> DataFrame:
        """The entity table after the latest run (or after run ``upto_seq``)."""
        runs = [r for r in self.runs(spec.name) if upto_seq is None or r.seq <= upto_seq]
        if not runs:
            return self.spark.createDataFrame([], spec.entity_schema())
        closed = [f"{r.path}/status=HISTORICAL" for r in runs]
        if runs[-1].whole:
            return self._read_parts(spec.name, [*closed, f"{runs[-1].path}/status=CURRENT"], spec)
        return self._read_parts(spec.name, closed, spec).unionByName(self._read_current(spec, runs))

    def write_run(self, spec: EntitySpec, seq: int, rows: DataFrame) -> str:
        """Writes one run's output, current and closed rows, in a single job."""
        unit = f"{self.entity_dir(spec.name)}/run={seq:010d}-{uuid.uuid4().hex[:12]}"
        rows.select(*spec.entity_schema().fieldNames()).write.partitionBy("status").parquet(unit)
        return unit

    def stage_runs(self, spec: EntitySpec, seqs: list[int], rows: DataFrame) -> dict[int, str]:
        """Writes the output of several runs in a single job and gives each one's unit, which :meth:`finish_unit` shows to readers.

        ``rows`` carries its run's number as ``seq``.  Those of the last run
        hold every current row, the others' only those of their own keys.
        """
        token = uuid.uuid4().hex[:12]
        last = f"{max(seqs):010d}-{token}"
        name = F.when(F.col("seq") == max(seqs), last).otherwise(F.concat(F.lpad(F.col("seq").cast("string"), 10, "0"), F.lit(f"-part-{token}")))
        rows = rows.select(*spec.entity_schema().fieldNames(), name.alias("run")).hint("rebalance", "run", "status")
        folder = self.entity_dir(spec.name)
        rows.write.mode("append").option(_MARKS, "false").partitionBy("run", "status").parquet(folder)
        return {n: f"{folder}/run={last if n == max(seqs) else f'{n:010d}-part-{token}'}" for n in seqs}
