"""Reminder and daily agreement lists.

Contracts whose agreement or open instalment falls due soon (or fell due
yesterday) get the debtor's best reachable phone, so the dialer and SMS teams
can call before the payment breaks. Filters on the due dates are written as
half-open ranges, which reach the Parquet scan; the phone side is reduced to
one row per person before it is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import days_since, full_phone, tax_id_key, within_days
from arrears.functions.labels import AGREEMENT_STATUS, CONTRACT_STATUS, PORTFOLIO_A, SEGMENT_B, decode
from arrears.operators.ranking import asc, desc, top1
from arrears.settings import run_date
from arrears.sources.sinks import write_snapshot
from arrears.sources.tables import tables


def latest_phone_for(contracts: DataFrame, phones: DataFrame) -> DataFrame:
    """Left-join each contract with the phone of its person (digits-only tax id) that has
    the latest right-party contact, NULL last, ties to the smallest id_tel.

    Phones are first restricted to the persons in ``contracts``, then reduced
    to one row per person.
    """
    keyed = contracts.withColumn("cpf_key", tax_id_key("cpf"))
    persons = keyed.select("cpf_key").filter(F.col("cpf_key").isNotNull()).distinct()
    cand = phones.select(tax_id_key("cpf").alias("cpf_key"), "id_tel", "ddd", "numero", "data_ult_cpc").join(
        persons, "cpf_key", "left_semi"
    )
    best = top1(cand, ["cpf_key"], [desc("data_ult_cpc"), asc("id_tel")]).select(
        "cpf_key", full_phone("ddd", "numero").alias("telefone")
    )
    return keyed.join(best, "cpf_key", "left").drop("cpf_key")


def _agreements_due(spark: SparkSession, source, as_of, portfolios, contract_status, exclude_status,
                    agreement_status, lo: int, hi: int, contract_labels, with_principal: bool,
                    portfolio_labels=None) -> DataFrame:
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(F.col("id_carteira").isin(list(portfolios)))
    if contract_status is not None:
        contracts = contracts.filter(F.col("status").isin(list(contract_status)))
    if exclude_status is not None:
        contracts = contracts.filter(F.col("status").isNotNull() & ~F.col("status").isin(list(exclude_status)))
    contracts = contracts.select(
        "id_contr", "num_contrato", "cpf", "nome", "principal",
        decode("id_carteira", portfolio_labels or PORTFOLIO_A).alias("carteira"),
        decode("status", CONTRACT_STATUS, subset=contract_labels).alias("status_contrato"),
    )
    agreements = t.acordo.filter(
        F.col("status").isin(list(agreement_status)) & within_days("venc_parc_aberto", d, lo, hi)
    ).select(
        "id_acordo", "id_contr", decode("status", AGREEMENT_STATUS).alias("status_acordo"), "venc_parc_aberto"
    )
    with_phone = latest_phone_for(agreements.join(contracts, "id_contr", "inner"), t.telefone)
    cols = ["id_contr", "num_contrato", "cpf", "nome", "carteira", "status_contrato", "id_acordo",
            "status_acordo", "venc_parc_aberto"]
    return with_phone.select(*cols, *(["principal"] if with_principal else []), "telefone")


def due_reminders_a(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Schema-A contracts in agreement (portfolios 110-115, status 4 or 5) whose open
    instalment falls due in ``as_of .. as_of+2``, with the person's latest phone."""
    return _agreements_due(spark, source, as_of, range(110, 116), (4, 5), None, range(0, 9), 0, 2,
                           (4, 5), False)


def due_today(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Portfolio 140 agreements (status 0-3) whose open instalment is due on ``as_of``."""
    return _agreements_due(spark, source, as_of, (140,), None, None, range(0, 4), 0, 0, (0, 4, 5, 8), True)


def broken_agreements(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Portfolio 140 agreements (status 0-8) whose open instalment fell due yesterday."""
    return _agreements_due(spark, source, as_of, (140,), None, (8,), range(0, 9), -1, -1, (0, 4, 5), True)


def due_reminders_b(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Active schema-B contracts (73-75) with an agreement in status 0 or 2 due in
    ``as_of .. as_of+2``, with the contract's latest phone of at least 8 digits."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.cadcontrato.filter((F.col("ativo") == 1) & F.col("cd_banco").isin(73, 74, 75)).select(
        "cd_contrato", "contrato", "cpf", "nome", decode("cd_banco", SEGMENT_B).alias("segmento"), "dias_atraso"
    )
    agreements = t.cadacordo.filter(F.col("status").isin(0, 2) & within_days("dt_vencimento", d, 0, 2)).select(
        "cd_contrato", "cd_acordo", "id_acordo_api", "qtd_parcelas", "dt_vencimento",
        F.col("status").alias("status_acordo"),
    )
    base = agreements.join(contracts, "cd_contrato", "inner")
    phones = (
        t.cadcontato.filter(
            (F.col("canal") == "FONE") & F.col("ddd").isNotNull() & F.col("numero").isNotNull()
            & (F.length("numero") >= 8)
        )
        .select("cd_contrato", full_phone("ddd", "numero").alias("telefone"), "dt_ult_cpc")
        .join(base.select("cd_contrato").distinct(), "cd_contrato", "left_semi")
    )
    best = top1(phones, ["cd_contrato"], [desc("dt_ult_cpc"), asc("telefone")]).select("cd_contrato", "telefone")
    return base.join(best, "cd_contrato", "left").select(
        "cd_contrato", "contrato", "cpf", "nome", "segmento", "cd_acordo", "id_acordo_api", "qtd_parcelas",
        "dt_vencimento", "status_acordo", "dias_atraso", "telefone",
    )


def daily_production(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Agreements made on ``as_of`` (status 0, 3, 4, 7) in portfolio 111 (contract status
    4 or 5), with the contract's days past due."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter((F.col("id_carteira") == 111) & F.col("status").isin(4, 5)).select(
        "id_contr", "num_contrato", "cpf", "nome",
        decode("id_carteira", PORTFOLIO_A).alias("carteira"),
        decode("status", CONTRACT_STATUS, subset=(4, 5)).alias("status_contrato"),
        days_since("prim_venc_original", d).alias("dias_atraso"),
    )
    agreements = t.acordo.filter(F.col("status").isin(0, 3, 4, 7) & within_days("dt_acordo", d, 0, 0)).select(
        "id_acordo", "id_contr", decode("status", AGREEMENT_STATUS).alias("status_acordo"), "dt_acordo", "total",
        "num_parcelas", "id_funcionario",
    )
    return agreements.join(contracts, "id_contr", "inner").select(
        "id_acordo", "id_contr", "num_contrato", "cpf", "nome", "carteira", "status_contrato", "status_acordo",
        "dt_acordo", "total", "num_parcelas", "id_funcionario", "dias_atraso",
    )


def publish_reminders(df: DataFrame, path: str, as_of: dt.date, skip_empty: bool = False) -> int:
    """Semicolon-delimited file with header for the run date."""
    return write_snapshot(df, path, as_of, style="ddMMyyyy", on_empty="skip" if skip_empty else "write")


def publish_production(df: DataFrame, path: str, as_of: dt.date) -> int:
    """Date-stamped production file; a rerun replaces only that day."""
    return write_snapshot(df, path, as_of, style="yyyy-MM-dd")


__all__ = [
    "due_reminders_a", "due_reminders_b", "due_today", "broken_agreements", "daily_production",
    "latest_phone_for", "publish_reminders", "publish_production",
]
