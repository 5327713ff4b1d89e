"""Readers for the source tables.

``Tables`` opens each table lazily under a root folder (one Parquet file or
folder per table) with its declared schema, so column pruning and filters
reach the scan. The same class reads JDBC sources partitioned on a numeric
column, for databases that hold the tables directly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arrears.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Read ``root/name.parquet`` with its declared schema.

    Dates are read without calendar rebasing, so the unpaid sentinel
    0001-01-01 survives unchanged. A declared column that the files lack is an
    error: the reader alone would fill it with NULLs. The files' own columns are
    read once and again only after the table has changed.
    """
    declared = schema if schema is not None else SCHEMAS.get(name)
    reader = spark.read.option("datetimeRebaseMode", "CORRECTED").option(
        "int96RebaseMode", "CORRECTED"
    )
    path = f"{root.rstrip('/')}/{name}.parquet"
    if declared is None:
        return reader.parquet(path)
    frame = reader.schema(declared).parquet(path)
    missing = sorted(set(frame.columns) - _stored_columns(spark, path))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return frame


_COLUMNS: dict[str, tuple[int, set[str]]] = {}


def _stored_columns(spark: SparkSession, path: str) -> set[str]:
    """The columns in the table's files, kept until the time of the file or folder changes."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    changed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).getModificationTime()
    if _COLUMNS.get(path, (None,))[0] != changed:
        _COLUMNS[path] = (changed, set(spark.read.parquet(path).columns))
    return _COLUMNS[path][1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column``."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run an ad-hoc statement over named frames, with named parameters."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty frame for an optional source that is missing."""
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy access to every source table under one root folder."""

    def __init__(self, spark: SparkSession, root: str, optional: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.optional = set(optional)
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            try:
                frame = read_table(self.spark, self.root, name)
                if name in self.optional:
                    frame.schema  # resolve now, so a missing optional source falls back
            except AnalysisException as error:
                if name not in self.optional or error.getCondition() != "PATH_NOT_FOUND":
                    raise
                frame = empty_like(self.spark, name)
            self._cache[name] = frame
        return self._cache[name]


def tables(spark: SparkSession, source, optional: tuple[str, ...] = ()) -> Tables:
    """Accept a ``Tables`` or a root folder; ``optional`` tables may be missing (typed empty frames)."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source), optional=optional)


def load_sources(spark: SparkSession, root: str, required: list[str], optional: list[str] = ()) -> dict[str, DataFrame]:
    """Open the tables one report needs; a missing optional one is a typed empty frame."""
    t = Tables(spark, root, optional=tuple(optional))
    return {name: t.get(name) for name in [*required, *optional]}
