"""Sinks write what the receiving tools expect, read back byte for byte."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from arrears.sources import ledger, sinks


def _text(folder):
    parts = sorted(Path(folder).glob("part-*"))
    return "".join(p.read_text(encoding="utf-8") for p in parts)


def test_delimited_dialect_with_bom(spark, scratch):
    rows = [(1, "a;b", 'say "hi"', None), (2, " padded ", "", "x\ny")]
    df = spark.createDataFrame(rows, "id int, f1 string, f2 string, f3 string").coalesce(1)
    n = sinks.write_delimited(df, f"{scratch}/bom", sep=";", bom=True)
    assert n == 2
    text = _text(f"{scratch}/bom")
    assert text.startswith("﻿id;f1;f2;f3\n")
    assert '1;"a;b";"say ""hi""";\n' in text
    assert '2; padded ;;"x\ny"\n' in text


def test_comma_dialect_without_bom(spark, scratch):
    df = spark.createDataFrame([(1, "a,b")], "id int, v string").coalesce(1)
    sinks.write_delimited(df, f"{scratch}/comma", sep=",")
    assert _text(f"{scratch}/comma") == 'id,v\n1,"a,b"\n'


def test_empty_results(spark, scratch):
    empty = spark.createDataFrame([], "id int, v string")
    assert sinks.write_delimited(empty, f"{scratch}/skipped", on_empty="skip") == 0
    assert not Path(f"{scratch}/skipped").exists()
    assert sinks.write_delimited(empty.coalesce(1), f"{scratch}/header") == 0
    assert Path(f"{scratch}/header").exists()


def test_exclusion_feed_lines(spark, scratch):
    from arrears.functions.columns import exclusion_line

    df = spark.createDataFrame([(7,), (42,)], "id long").select(
        exclusion_line("id", dt.date(2025, 10, 5), "A", "A", 0).alias("linha"))
    assert sinks.write_exclusions(df.coalesce(1), f"{scratch}/feed") == 2
    lines = _text(f"{scratch}/feed").splitlines()
    assert lines == ["A|A|Oct 05 2025 04:00AM|Oct 05 2025 11:59PM|7|ALL",
                     "A|A|Oct 05 2025 04:00AM|Oct 05 2025 11:59PM|42|ALL"]
    phone = spark.createDataFrame([("11999990000",)], "f string").select(
        exclusion_line("f", dt.date(2024, 2, 27), "A", "V", 3).alias("linha"))
    assert phone.first()["linha"] == "A|V|Feb 27 2024 04:00AM|Mar 01 2024 11:59PM|11999990000|ALL"


def test_snapshot_rerun_replaces_only_that_day(spark, scratch):
    path = f"{scratch}/snap"
    one = spark.createDataFrame([(1,)], "id int")
    two = spark.createDataFrame([(2,), (3,)], "id int")
    sinks.write_snapshot(one, path, dt.date(2024, 6, 27))
    sinks.write_snapshot(one, path, dt.date(2024, 6, 28))
    sinks.write_snapshot(two, path, dt.date(2024, 6, 28))
    back = spark.read.option("header", "true").option("sep", ";").csv(path)
    got = sorted((str(r["data_ref"]), int(r["id"])) for r in back.collect())
    assert got == [("2024-06-27", 1), ("2024-06-28", 2), ("2024-06-28", 3)]


def test_segments_and_batches(spark, scratch):
    df = spark.createDataFrame([(i, "A" if i % 3 else "B") for i in range(10)], "id int, seg string").repartition(3)
    assert sinks.write_by_segment(df, f"{scratch}/seg", "seg") == 10
    assert sorted(p.name for p in Path(f"{scratch}/seg").glob("seg=*")) == ["seg=A", "seg=B"]
    batches = df.withColumn("lote", (F.col("id") / 4).cast("int") + 1)
    assert sinks.write_batches(batches, f"{scratch}/lotes") == 10
    assert sorted(p.name for p in Path(f"{scratch}/lotes").glob("lote=*")) == ["lote=1", "lote=2", "lote=3"]


def test_ledger_rerun_adds_nothing(spark, scratch):
    path = f"{scratch}/ledger"
    assert ledger.read_ledger(spark, path).count() == 0
    batch = spark.createDataFrame([(5, "ID_CONTR", "A"), (5, "CD_CONTRATO", "B"), (9, "CD_CONTRATO", "B")],
                                  "id long, rotulo string, origem string")
    added = ledger.update_first_seen(spark, path, batch, dt.datetime(2024, 6, 27, 8, 0, 0))
    assert sorted((r["id"], r["rotulo"]) for r in added.collect()) == [(5, "ID_CONTR"), (9, "CD_CONTRATO")]
    again = ledger.update_first_seen(spark, path, batch, dt.datetime(2024, 6, 28, 8, 0, 0))
    assert again.count() == 0
    lines = sorted(l for l in _text(path).splitlines() if l)
    assert lines == ["[2024-06-27 08:00:00] Adicionado CD_CONTRATO: 9", "[2024-06-27 08:00:00] Adicionado ID_CONTR: 5"]
    parsed = {r["id"]: r["primeiro"] for r in ledger.read_ledger(spark, path).collect()}
    assert parsed == {5: dt.datetime(2024, 6, 27, 8), 9: dt.datetime(2024, 6, 27, 8)}
