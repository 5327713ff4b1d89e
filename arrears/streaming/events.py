"""Contact events consumed as a stream.

Both jobs read the event table as a file stream (new files are new events,
in any order, late or repeated) and keep their progress in a checkpoint, so
a stopped job resumes without repeating or losing output.

* ``first_seen_ledger_stream``: a streaming aggregate per contract of the
  earliest event and load times. State holds one row per contract and never
  expires, because the ledger must remember every id. Each micro-batch writes
  its updated rows under its batch id (idempotent on replay); the ledger is
  the per-id minimum over those rows.
* ``exclusions_contacted_stream``: qualifying events joined to the fixed
  contract and phone tables. Each micro-batch is reduced to one line per (day,
  contract), combined before the shuffle, and the lines that the feed does not
  have yet are appended to each day's folder, so a replay adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import exclusion_line, tax_id_key
from arrears.plans.exclusions import CLASSES_TODAY, CONTACTED_CLASSES
from arrears.settings import scratch_path
from arrears.sources.schemas import SCHEMAS
from arrears.sources.sinks import path_exists
from arrears.sources.tables import tables


def event_stream(spark: SparkSession, folder: str, name: str = "historico", max_files: int | None = None) -> DataFrame:
    """A stream of the event Parquet files, or folders of part files, in ``folder`` whose names start with ``name``."""
    reader = spark.readStream.schema(SCHEMAS["historico"]).option("datetimeRebaseMode", "CORRECTED")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def start_first_seen(events: DataFrame, output: str, checkpoint: str, classes=CLASSES_TODAY):
    """Start the ledger stream; returns the running query (``availableNow`` trigger)."""
    firsts = (
        events.filter(F.col("classe").isin(list(classes)))
        .groupBy("id_contr")
        .agg(F.min("data").alias("primeiro_evento"), F.min("dt_carga").alias("primeira_carga"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/lote={batch_id}")

    return (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_first_seen(spark: SparkSession, output: str) -> DataFrame:
    """The ledger: one row per contract with its earliest event and load times; empty before any event."""
    schema = "id_contr bigint, primeiro_evento timestamp_ntz, primeira_carga timestamp_ntz"
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(output)
    return rows.groupBy("id_contr").agg(
        F.min("primeiro_evento").alias("primeiro_evento"), F.min("primeira_carga").alias("primeira_carga"))


def first_seen_ledger_stream(spark: SparkSession, source, classes=CLASSES_TODAY, work: str | None = None) -> DataFrame:
    """Run the ledger stream over every event file under ``source`` and return the ledger."""
    base = work or scratch_path(spark, "first-seen")
    query = start_first_seen(event_stream(spark, str(source)), f"{base}/ledger", f"{base}/checkpoint", classes)
    query.awaitTermination()
    return read_first_seen(spark, f"{base}/ledger")


def contacted_lines(events: DataFrame, contracts: DataFrame, phones: DataFrame, days: int = 0) -> DataFrame:
    """Qualifying portfolio-140 events joined to fixed tables, as (dia, id_contr, linha); repeats stay."""
    eligible = contracts.filter(
        (F.col("id_carteira") == 140) & F.col("status").isNotNull() & (F.col("status") != 8)
    ).select("id_contr", tax_id_key("cpf").alias("cpf_key"))
    reached = (
        phones.filter(F.col("data_ult_cpc").isNotNull())
        .select(tax_id_key("cpf").alias("cpf_key"), F.to_date("data_ult_cpc").alias("dia"))
        .filter(F.col("cpf_key").isNotNull())
        .distinct()
    )
    hits = (
        events.filter(F.col("classe").isin(list(CONTACTED_CLASSES)))
        .select("id_contr", F.to_date("data").alias("dia"))
        .join(eligible, "id_contr", "inner")
        .join(reached, ["cpf_key", "dia"], "inner")
        .select("dia", "id_contr")
    )
    return hits.select(
        "dia", "id_contr", exclusion_line("id_contr", F.col("dia"), "A", "A", days).alias("linha"))


def start_contacted(spark: SparkSession, events: DataFrame, source, output: str, checkpoint: str, days: int = 0):
    """Start the contacted-exclusion stream: each day's new lines are appended as text to ``output/dia=<day>``."""
    t = tables(spark, source)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        days = [row.dia for row in batch.select("dia").distinct().collect()]  # only their folders are read
        known = read_feed_lines(batch.sparkSession, output).where(F.col("dia").isin(days)).select("dia", "id_contr")
        new = batch.distinct().join(known, ["dia", "id_contr"], "left_anti")
        new.select("linha", "dia").write.mode("append").partitionBy("dia").text(output)

    return (
        contacted_lines(events, t.contrato, t.telefone, days)
        .writeStream.foreachBatch(append_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_feed_lines(spark: SparkSession, feed: str) -> DataFrame:
    """The day feeds as (dia, id_contr, linha); the account id is the fifth field of a line.

    Before any line is written there is no day folder, and the result is empty.
    """
    if not path_exists(spark, f"{feed}/dia=*"):
        return spark.createDataFrame([], "dia date, id_contr bigint, linha string")
    rows = spark.read.text(feed)
    return rows.select(
        F.col("dia").cast("date").alias("dia"),
        F.split(F.col("value"), r"\|").getItem(4).cast("bigint").alias("id_contr"),
        F.col("value").alias("linha"),
    )


def exclusions_contacted_stream(spark: SparkSession, source, days: int = 0, work: str | None = None) -> DataFrame:
    """Run the contacted-exclusion stream over the event files under ``source``; return all lines."""
    base = work or scratch_path(spark, "contacted")
    query = start_contacted(spark, event_stream(spark, str(source)), source, f"{base}/feed", f"{base}/checkpoint", days)
    query.awaitTermination()
    return read_feed_lines(spark, f"{base}/feed")
