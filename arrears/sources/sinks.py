"""File sinks for reports, dialer layouts and exclusion feeds.

Every sink writes a folder of part files through Spark's writers, so output
scales with the cluster; nothing is gathered on the driver. Row counts come
from an observation on the write itself. Spark removes an old output before it
writes the new one, so the rows are computed in full first: a failing job leaves
the old output as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arrears.sources.staging import staged

BOM = "﻿"

# Date-stamp styles for snapshot folders.
STAMPS = {"ddMMyyyy": "%d%m%Y", "yyyyMMdd": "%Y%m%d", "yyyy-MM-dd": "%Y-%m-%d", "ddMMyy": "%d%m%y"}


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; ``path`` may hold wildcards."""
    fs, hpath = _fs(spark, path)
    return bool(fs.globStatus(hpath))


def _remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete the output folder that this very call has just written in full."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _observed_write(df: DataFrame, write) -> int:
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def csv_writer(df: DataFrame, sep: str = ";", header: bool = True, bom: bool = False):
    """A CSV writer that quotes only when needed, doubles inner quotes, keeps white space,
    and writes NULL and empty strings as nothing."""
    if bom and header and df.columns:
        first = df.columns[0]
        df = df.withColumnRenamed(first, BOM + first)
    return (
        df.write.option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
    )


def write_delimited(df: DataFrame, path: str, sep: str = ";", bom: bool = False, header: bool = True,
                    on_empty: str = "header", mode: str = "overwrite") -> int:
    """Write a delimited file folder; returns the rows written.

    ``on_empty``: ``"header"`` keeps a header-only output, ``"skip"`` leaves no
    output at all for an empty result.
    """
    spark = df.sparkSession
    rows = _observed_write(staged(df, "output"), lambda d: csv_writer(d, sep, header, bom).mode(mode).csv(path))
    if rows == 0 and on_empty == "skip":
        _remove_own_output(spark, path)
    return rows


def write_exclusions(df: DataFrame, path: str, mode: str = "overwrite", column: str = "linha") -> int:
    """Dialer exclusion feed: one line per row, no header; overwrite or append."""
    return _observed_write(staged(df.select(column), "output"), lambda d: d.write.mode(mode).text(path))


def write_batches(df: DataFrame, path: str, batch: str = "lote", columns: list[str] | None = None,
                  sep: str = ";") -> int:
    """One output folder per batch number (``lote=N``), one file each; those of an earlier run are replaced."""
    cols = columns or [c for c in df.columns if c != batch]
    return _write_folders(staged(df.select(*cols, batch), "output").repartition(batch), path, batch, sep)


def _write_folders(df: DataFrame, path: str, by: str, sep: str) -> int:
    """One folder per value of ``by``; folders of values that are gone go too, whatever the session's overwrite mode."""
    return _observed_write(
        df, lambda d: csv_writer(d, sep).option("partitionOverwriteMode", "static").partitionBy(by).mode("overwrite").csv(path))


def write_by_segment(df: DataFrame, path: str, segment: str, sep: str = ";") -> int:
    """One output folder per segment value in a single pass; an empty segment gets none.

    Rows are not shuffled by segment, so a segment holding most rows is still
    written by every task in parallel (one part file per task and segment).
    """
    return _write_folders(staged(df, "output").sortWithinPartitions(segment), path, segment, sep)


def stamp(as_of: dt.date, style: str = "yyyy-MM-dd") -> str:
    return as_of.strftime(STAMPS[style])


def write_snapshot(df: DataFrame, path: str, as_of: dt.date, style: str = "yyyy-MM-dd", fmt: str = "csv",
                   sep: str = ";", on_empty: str = "write") -> int:
    """Date-stamped output under ``path/data_ref=<stamp>``; a rerun replaces only that day."""
    spark, df = df.sparkSession, staged(df, "output")
    day_path = f"{path.rstrip('/')}/data_ref={stamp(as_of, style)}"
    if fmt == "csv":
        rows = _observed_write(df, lambda d: csv_writer(d, sep).mode("overwrite").csv(day_path))
    else:
        rows = _observed_write(df, lambda d: d.write.mode("overwrite").parquet(day_path))
    if rows == 0 and on_empty == "skip":
        _remove_own_output(spark, day_path)
    return rows


def write_partitioned_days(df: DataFrame, path: str, day: str = "dia") -> int:
    """Parquet partitioned by day; dynamic overwrite replaces only the days present.

    Rows of a day are brought together first, and a large day is split, so files are few and of even size.
    """
    return _observed_write(
        df.hint("rebalance", day),
        lambda d: d.write.option("partitionOverwriteMode", "dynamic").partitionBy(day).mode("overwrite").parquet(path),
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    return _observed_write(df, lambda d: d.write.mode(mode).parquet(path))
