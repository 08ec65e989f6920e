"""Session settings the library relies on, and where it keeps its own tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: repeated JSON names keep their last value, and
# timestamps without zone are the only time type used.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a session (idempotent)."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A session for running the jobs locally; clusters configure their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Noting the Python line of every column takes longer than planning a small run.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write: ``spark.checkpoint.dir``.

    The cluster names it; local sessions without one get a fresh temporary
    folder, which is the cluster's shared storage in local mode only.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    Later steps then read only the columns and rows they need, and a lost
    executor costs only its own tasks.  Rows of one value of ``by`` lie in a
    folder of their own, so reading them opens no other.  The folder is removed when the
    application ends, as the results that read it are lazy.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, purpose)
    if by is None:
        df.write.parquet(path)
    else:  # few files per folder; adaptive execution splits large ones over tasks
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut.

    Spark removes the files when the result is no longer used if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
