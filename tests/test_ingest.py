"""Ingestion splits every input row between the clean table and quarantine."""

import duckdb
import pytest
from pyspark.sql import functions as F

from arrears.plans import ingest
from arrears.sources.tables import tables


def _count(root, table):
    return duckdb.sql(f"SELECT count(*) FROM read_parquet('{root}/{table}.parquet')").fetchall()[0][0]


def _distinct(root, table):
    return duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{root}/{table}.parquet'))").fetchall()[0][0]


@pytest.mark.parametrize("split, table, exact", [
    (ingest.contracts_a, "contrato", True),
    (ingest.phones_a, "telefone", True),
    (ingest.contracts_b, "cadcontrato", True),
    (ingest.instalments_b, "cadprestacao", False),
])
def test_every_row_lands_once(spark, odd, split, table, exact):
    clean, bad, _ = split(tables(spark, odd))
    expected = _count(odd, table) if exact else _distinct(odd, table)
    assert clean.count() + bad.count() == expected
    assert bad.filter(F.col("motivo").isNull()).count() == 0


def test_contacts_split_phones_emails_and_quarantine(spark, odd):
    phones, emails, bad, _ = ingest.contacts_b(tables(spark, odd))
    assert phones.count() + emails.count() + bad.count() == _distinct(odd, "cadcontato")
    assert emails.filter(~F.col("email").rlike("^[^@]+@[^@]+$")).count() == 0
    assert phones.filter((F.length("ddd") != 2) | ~F.length("numero").isin(8, 9)).count() == 0


def test_cleaned_values_follow_the_rules(spark, odd):
    a = ingest.ingest_contracts_a(spark, odd)
    assert a.filter(~F.col("cpf").rlike("^[0-9]{11}$")).count() == 0
    assert a.filter(F.col("nome").rlike(r"^\s|\s$|\s\s")).count() == 0
    b = ingest.ingest_contracts_b(spark, odd)
    assert b.filter(~F.col("cpf").rlike("^[0-9]{11}$")).count() == 0
    assert b.filter(F.col("suspenso").isNotNull() & ~F.col("suspenso").isin("S", "N")).count() == 0


def test_sentinel_date_survives(spark, odd):
    rows = ingest.ingest_instalments_b(spark, odd)
    unpaid = rows.filter(F.col("pago") == F.lit(False)).count()
    expected = duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{odd}/cadprestacao.parquet')) "
        "WHERE data_pagamento = DATE '0001-01-01' AND data_vencimento IS NOT NULL"
    ).fetchall()[0][0]
    assert unpaid == expected > 0
    assert rows.filter(F.col("pago") == F.lit(False)).filter(F.col("data_pago").isNotNull()).count() == 0


def test_publish_writes_every_table(spark, sf0001, scratch):
    counts = ingest.publish_ingest(spark, sf0001, f"{scratch}/lake")
    assert counts["contratos_a"] + counts["contratos_a_quarentena"] == _count(sf0001, "contrato")
    back = spark.read.parquet(f"{scratch}/lake/eventos")
    assert back.count() == counts["eventos"]
    assert "dia" in back.columns
