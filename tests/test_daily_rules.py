"""Rules of the daily jobs on rows written for the test: reading, publishing, lazy plans and outcomes."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from arrears.plans import analytics, campaigns, exclusions, messages, reminders
from arrears.settings import run_date
from arrears.sources.ledger import update_first_seen
from arrears.sources.schemas import SCHEMAS
from arrears.sources.sinks import write_exclusions
from arrears.sources.tables import Tables, read_table
from arrears.streaming import events


def test_a_missing_column_stops_the_read(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/contrato.parquet").withColumnRenamed("cpf", "documento").write.parquet(
        f"{scratch}/contrato.parquet")
    with pytest.raises(ValueError, match="cpf"):
        read_table(spark, scratch, "contrato")


def test_only_an_absent_optional_table_counts_as_empty(spark, scratch):
    assert Tables(spark, scratch, optional=("contrato",)).contrato.count() == 0
    # A deliberately damaged file, made for the test.
    Path(scratch, "cadcontrato.parquet").write_text("not a table")
    with pytest.raises(Exception):
        Tables(spark, scratch, optional=("cadcontrato",)).cadcontrato.count()


def test_building_a_job_starts_no_spark_job(spark, sf0001):
    jobs = [reminders.due_reminders_a, reminders.due_reminders_b, exclusions.exclusions_agreements,
            exclusions.exclusions_contacted, exclusions.exclusions_wrong_number, campaigns.payment_sms]
    tracker = spark.sparkContext.statusTracker()
    for job in jobs:
        Tables(spark, sf0001)
        spark.sparkContext.setJobGroup(job.__name__, job.__name__)
        df = job(spark, sf0001)
        started = len(tracker.getJobIdsForGroup(job.__name__))
        # Reading a file's footer for its columns is a job of one task per table; counting rows is not allowed.
        assert started <= 8, job.__name__
        assert "Limit" not in df._jdf.queryExecution().logical().toString()
    spark.sparkContext._jsc.clearJobGroup()


def test_a_failing_rewrite_keeps_the_old_feed(spark, scratch):
    feed = f"{scratch}/feed"
    write_exclusions(spark.createDataFrame([("a",)], "linha string"), feed)
    failing = spark.range(3).select(F.expr("if(id = 2, raise_error('stop'), 'b')").alias("linha"))
    with pytest.raises(Exception):
        write_exclusions(failing, feed)
    assert [r[0] for r in spark.read.text(feed).collect()] == ["a"]


def test_ledger_lines_list_schema_a_first(spark, scratch):
    batch = spark.createDataFrame([(5, "CD_CONTRATO", "B"), (9, "ID_CONTR", "A"), (1, "CD_CONTRATO", "B"), (2, "ID_CONTR", "A")],
                                  "id long, rotulo string, origem string")
    update_first_seen(spark, f"{scratch}/ledger", batch, dt.datetime(2024, 6, 28))
    lines = [line for part in sorted(Path(scratch, "ledger").glob("part-*")) for line in part.read_text().splitlines()]
    assert [line.rsplit(" ", 1)[1] for line in lines] == ["2", "9", "1", "5"]


@pytest.mark.parametrize("folder", [True, False])
def test_ledger_stream_reads_files_and_folders(spark, sf0001, scratch, folder):
    rows = spark.read.schema(SCHEMAS["historico"]).parquet(f"{sf0001}/historico.parquet")
    if folder:
        rows.repartition(3).write.parquet(f"{scratch}/historico.parquet")
        source = scratch
    else:
        source = sf0001
    got = events.first_seen_ledger_stream(spark, source)
    want = rows.where(F.col("classe").isin(list(exclusions.CLASSES_TODAY))).select("id_contr").distinct()
    assert {r[0] for r in got.select("id_contr").collect()} == {r[0] for r in want.collect()}


def test_streams_without_qualifying_events_are_empty(spark, sf0001, scratch):
    for name in ("contrato", "telefone"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([], SCHEMAS["historico"]).write.parquet(f"{scratch}/historico.parquet")
    assert events.first_seen_ledger_stream(spark, scratch).count() == 0
    assert events.exclusions_contacted_stream(spark, scratch).count() == 0


def test_outcomes_of_every_status(spark):
    df = spark.createDataFrame([(i,) for i in [*range(10), None]], "s int").select("s", analytics.outcome("s").alias("o"))
    assert {r["s"]: r["o"] for r in df.collect()} == {
        0: "EM ANDAMENTO", 1: "PROPOSTO", 2: "REFEITO", 3: "PROPOSTO", 4: "QUEBRADO", 5: "QUEBRADO", 6: "QUEBRADO",
        7: "QUITADO", 8: "QUITADO", 9: "INDEFINIDO", None: "INDEFINIDO",
    }


def test_the_message_key_is_not_in_any_plan(spark, sf0001):
    from tests.conftest import DEMO_MESSAGE_KEY

    for job in (messages.message_decrypt, messages.message_report_daily, messages.message_report_period):
        df = job(spark, sf0001)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().toString() + json.dumps(spark.conf.get("spark.sql.redaction.string.regex", ""))
        assert DEMO_MESSAGE_KEY not in plan
        assert DEMO_MESSAGE_KEY.encode().hex() not in plan.lower()


def test_a_run_date_is_required(spark, monkeypatch):
    monkeypatch.delenv("ARREARS_AS_OF", raising=False)
    other = spark.newSession()
    other.conf.set("arrears.as_of", "")
    with pytest.raises(ValueError, match="run date"):
        run_date(other)
