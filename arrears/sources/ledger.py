"""The first-seen ledger of exclusion ids, kept as append-only text lines.

Each line reads ``[yyyy-MM-dd HH:mm:ss] Adicionado LABEL: id``. Reading parses
the lines with Spark and keeps, per id, the first time it was added; updating
appends each id the first time any run lists it. New ids are materialised
before the append, because the append target is also the ledger being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.operators.ranking import asc, top1
from arrears.settings import scratch_path
from arrears.sources.sinks import path_exists

LINE_PATTERN = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] Adicionado ([A-Za-z_]+): (\d+)\s*$"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rotulo", T.StringType()),
        T.StructField("primeiro", T.TimestampNTZType()),
    ]
)


def parse_ledger_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per id with the earliest 'Adicionado' time and that line's label.

    Lines that do not match the pattern are ignored. Ties at the earliest time
    go to the smallest label.
    """
    text = F.col(column)
    parsed = lines.filter(text.contains("Adicionado")).select(
        F.regexp_extract(text, LINE_PATTERN, 1).alias("_ts"),
        F.regexp_extract(text, LINE_PATTERN, 2).alias("rotulo"),
        F.regexp_extract(text, LINE_PATTERN, 3).alias("_id"),
    )
    valid = parsed.filter(F.col("_id") != "").select(
        F.col("_id").try_cast("bigint").alias("id"),
        "rotulo",
        F.to_timestamp_ntz(F.col("_ts"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("primeiro"),
    ).filter(F.col("id").isNotNull() & F.col("primeiro").isNotNull())
    return top1(valid, ["id"], [asc("primeiro"), asc("rotulo")]).select("id", "rotulo", "primeiro")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Parse a ledger folder or file; a missing ledger is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return parse_ledger_lines(spark.read.text(path))


def ledger_line(label, key, when: dt.datetime) -> F.Column:
    return F.concat(
        F.lit(f"[{when.strftime('%Y-%m-%d %H:%M:%S')}] Adicionado "), label, F.lit(": "), key.cast("string")
    )


def update_first_seen(spark: SparkSession, ledger_path: str, batch: DataFrame, run_ts: dt.datetime,
                      id_col: str = "id", label_col: str = "rotulo", priority_col: str | None = "origem") -> DataFrame:
    """Append each id of ``batch`` not yet in the ledger, once; return the ids added.

    When an id occurs several times in the batch, the row with the smallest
    ``priority_col`` supplies its label (schema A before schema B). The new ids
    are written to a staging table first, then appended by a single writer.
    """
    order = [asc(priority_col)] if priority_col else []
    candidates = top1(batch.select(id_col, label_col, *([priority_col] if priority_col else [])), [id_col],
                      order + [asc(label_col)])
    known = read_ledger(spark, ledger_path).select(F.col("id").alias(id_col))
    new_ids = candidates.join(known, id_col, "left_anti")
    staging = scratch_path(spark, "ledger-new")
    new_ids.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    ordered = staged.orderBy(*([priority_col] if priority_col else []), id_col)
    ordered.select(ledger_line(F.col(label_col), F.col(id_col), run_ts).alias("value")).write.mode("append").text(
        ledger_path
    )
    return staged.select(id_col, label_col)
