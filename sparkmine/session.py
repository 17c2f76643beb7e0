"""Session settings and the shared work folder.

Jobs that cut lineage or keep state between runs write to the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; only a local session without it gets a fresh temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution with skew-join splitting,
# UTC session time, Arrow batches for the few Python stages, and removal of
# reliable checkpoint files once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Whether Spark removes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "sparkmine",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when not given. Local sessions get a
    checkpoint folder of their own only when none is configured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). A local-mode session without one gets a new temporary folder;
    anywhere else a missing setting is an error, since a machine-local folder
    would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return os.path.dirname(current.rstrip("/"))
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="sparkmine-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's state."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sparkmine-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives lost executors, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Folders that ``materialize`` wrote in this run, by their unique names.
_written: dict[str, str] = {}


def materialize(df: DataFrame, purpose: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and
    read it back: a lineage cut whose later scans read only the columns they need.

    Nothing reads the shuffle files of the write again, so Spark removes them at once.
    ``settings`` are session settings for the write alone."""
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    with session_settings(spark, {FREE_SHUFFLES: "true"} | (settings or {})):
        df.write.parquet(path)
    _written[path.rsplit("/", 1)[1]] = path
    return spark.read.parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing will read them again."""
    for table in tables:
        spark = table.sparkSession
        for name in {file.rsplit("/", 2)[1] for file in table.inputFiles()} & _written.keys():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
