"""Run-wide settings: run date, shared folders and session tuning.

Jobs take every parameter explicitly. When a caller leaves the run date or
the working folder out, they are resolved here from the Spark session, so
that one cluster configuration drives every job.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session keys this library reads.
RUN_DATE_KEY = "arrears.as_of"
RUN_DATE_ENV = "ARREARS_AS_OF"
OUTPUT_DIR_KEY = "arrears.output.dir"
MESSAGE_KEY_KEY = "arrears.message.secret"  # "secret" keeps it under Spark's default redaction
MESSAGE_KEY_ENV = "ARREARS_MESSAGE_KEY"


def to_date(value) -> dt.date:
    """Accept a date, datetime or ISO string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime(value) -> dt.datetime:
    """Accept a datetime, date or ISO string and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def run_date(spark: SparkSession, as_of=None) -> dt.date:
    """The explicit run date, else the session's ``arrears.as_of``, else the environment's."""
    if as_of is not None:
        return to_date(as_of)
    configured = spark.conf.get(RUN_DATE_KEY, None) or os.environ.get(RUN_DATE_ENV)
    if not configured:
        raise ValueError(f"no run date: pass as_of=, set {RUN_DATE_KEY} or {RUN_DATE_ENV}")
    return to_date(configured)


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can reach, for checkpoints and staged tables.

    The context's checkpoint folder if set, else ``spark.checkpoint.dir``
    (which then becomes the context's). Only a local-mode session with neither
    gets a fresh private folder; a cluster without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="arrears-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def private_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared one that only its owner can open; it goes when the application ends."""
    path = scratch_path(spark, name)
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.setPermission(folder, hadoop.permission.FsPermission("700"))
    files.deleteOnExit(folder)
    return path


def output_dir(spark: SparkSession, output=None) -> str:
    """Where a job writes its files: the argument, the session key, or scratch."""
    if output:
        return str(output)
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    return scratch_path(spark, "out")


def message_key(spark: SparkSession, key=None) -> bytes:
    """The 32-byte message key: argument, session key, then environment."""
    value = key or spark.conf.get(MESSAGE_KEY_KEY, None) or os.environ.get(MESSAGE_KEY_ENV)
    if value is None:
        raise RuntimeError(
            f"no message key: pass key=, set {MESSAGE_KEY_KEY} or {MESSAGE_KEY_ENV}"
        )
    raw = value if isinstance(value, bytes) else str(value).encode("utf-8")
    if len(raw) not in (16, 24, 32):
        raise ValueError("the message key must be 16, 24 or 32 bytes long")
    return raw


SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpointed positions (batches, rankings) are removed once their DataFrame is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream state (one row per contract ever seen) lives on local disk, not the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "arrears", **conf) -> SparkSession:
    """A session with the settings the jobs assume; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
