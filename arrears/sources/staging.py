"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arrears.settings import private_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a private folder under the shared one, and read back.

    Later readers share one computation, and a lost executor costs a reread. The files are removed when the
    application ends.
    """
    path = private_folder(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
