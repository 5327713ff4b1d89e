"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from arrears.settings import scratch_path


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The files are removed when the application ends. Spark deletes the shuffle files
    of a finished step once the driver's collector finds them unused, so the collector
    runs here; else every step's files would stay on the executors' disks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    for _ in range(2):  # the first pass lets go of what the second one frees
        gc.collect()
        spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
