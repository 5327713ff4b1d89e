"""Tables that are updated in place: readers see one whole version or the next, never a part of one.

A table is a folder with one sub-folder per version and a small file that names the current one. An update writes its
version completely, then replaces that file by a rename, which the file system does at once. Earlier versions stay for
readers that have opened them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CURRENT = "current.txt"


def _current(spark: SparkSession, path: str) -> str | None:
    try:
        return spark.read.text(f"{path}/{CURRENT}").first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table, or None if it has none yet."""
    version = _current(spark, path)
    return None if version is None else spark.read.parquet(f"{path}/{version}")


def publish(df: DataFrame, path: str) -> str:
    """Make ``df``, which may read the table itself, the table's current version; returns its name."""
    spark = df.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")

    fs = spark._jvm.org.apache.hadoop.fs
    files = fs.FileContext.getFileContext(fs.Path(path).toUri(), spark._jsc.hadoopConfiguration())
    named = fs.Path(f"{path}/_{version}")
    stream = fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()).create(named)
    stream.write(bytearray(version.encode()))
    stream.close()
    options = spark._sc._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = spark._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files.rename(named, fs.Path(f"{path}/{CURRENT}"), options)
    return version
