"""Daily stock bases for BI and planning.

Each base is one lazy plan: scans, per-contract aggregates and top-1 picks,
then left joins on the contract id. Children (phones, e-mails, instalments)
are reduced before they are joined, so the base keeps its own row count
except where an instalment band multiplies rows on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import (
    active_or_returned, between_times, date_lit, days_since, flag, full_phone, phone_type, tax_id_key, within_days,
)
from arrears.operators.changes import changed_rows
from arrears.operators.joins import attach_due_window, latest_with_ties
from arrears.plans.aging import instalment_summary
from arrears.plans.contacts import contract_contact_summary
from arrears.plans.reminders import latest_phone_for
from arrears.settings import output_dir, run_date, to_datetime
from arrears.sources.sinks import path_exists, write_delimited, write_snapshot
from arrears.sources.staging import staged
from arrears.sources.tables import tables


def abandoned_cart(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Portfolio 112 contracts with aging band, state, latest phone and a new-today flag."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(
        (F.col("id_carteira") == 112) & F.col("status").isNotNull() & (F.col("status") != 8)
    ).select(
        "id_contr", "num_contrato", "cpf", "nome", "id_carteira",
        L.decode("status", L.CONTRACT_STATUS, subset=(0, 4, 5)).alias("status_contrato"), "principal",
        "prim_venc_original", days_since("prim_venc_original", d).alias("dias_atraso"), "uf", "data_importacao",
    )
    with_phone = latest_phone_for(contracts, t.telefone)
    return with_phone.select(
        "id_contr", "num_contrato", "cpf", "nome", "status_contrato", "principal", "prim_venc_original",
        "dias_atraso", L.ladder_a("dias_atraso", "id_carteira").alias("faixa"), "uf",
        L.state_name("uf").alias("uf_nome"), "telefone", "data_importacao",
        F.when(within_days("data_importacao", d, 0, 0), F.lit(1)).alias("novo"),
    )


def portfolio_master(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Schema-B contracts in stock with DPD, bands, instalments, contact lag and best contacts.

    Every child table is reduced per contract (oldest unpaid instalment, best
    phone, best e-mail, next instalment: aggregates combined map-side) and
    left-joined on the contract id, so the contract side is shuffled once and
    its partitioning is reused along the chain of joins.
    """
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.cadcontrato.filter(
        F.col("cd_banco").isin(73, 74, 75) & active_or_returned("ativo", "dt_hora_retomada", d)
    ).select("cd_contrato", "contrato", "cpf", "nome", "cd_banco", "ativo", "dt_ult_acionamento",
             "cd_status_judicial", "tramite_nome")
    instalments = t.cadprestacao
    # Oldest unpaid due date and next instalment from one pass over the instalments.
    summary = instalment_summary(instalments, d).select(
        "cd_contrato", F.datediff(date_lit(d), F.col("vencimento_mais_antigo")).alias("dias_atraso"),
        F.col("numero_prestacao").alias("proxima_prestacao"), F.col("data_vencimento").alias("proximo_vencimento"))
    # Top phone and preferred e-mail from one pass over the contact points.
    contact = contract_contact_summary(t.cadcontato).select(
        "cd_contrato", F.col("telefone").alias("_telefone"), L.decode("cd_tipo_fone", L.PHONE_TYPE_B).alias("_tipo"),
        "email")
    out = (
        attach_due_window(contracts.join(summary, "cd_contrato", "left"), instalments, d, 16)
        .withColumnsRenamed({"numero_prestacao": "prestacao_atual", "data_vencimento": "vencimento_atual",
                             "valor_principal": "valor_atual"})
        .join(contact, "cd_contrato", "left")
    )
    # Phones are drawn only for active contracts; one taken back today shows none.
    active = F.col("ativo") == 1
    return out.select(
        "cd_contrato", "contrato", "cpf", "nome", "cd_banco", "dias_atraso",
        L.ladder_b("dias_atraso", "cd_banco").alias("faixa"),
        L.stock_class("dias_atraso", "cd_banco").alias("classe_estoque"),
        "prestacao_atual", "vencimento_atual", "valor_atual",
        days_since("dt_ult_acionamento", d).alias("dias_sem_acionamento"),
        flag(F.col("cd_status_judicial") != 0, "SIM", "NAO").alias("judicial"),
        "tramite_nome", F.when(active, F.col("_telefone")).alias("telefone"),
        F.when(active & F.col("_telefone").isNotNull(), F.col("_tipo")).otherwise("SEM TELEFONE").alias("tipo_telefone"),
        "email", "proxima_prestacao", "proximo_vencimento",
    )


def portfolio_changes(spark: SparkSession, source, as_of=None, dias: int = 1, output: str | None = None) -> DataFrame:
    """Rows of the master base that were added, removed or changed in the ``dias`` days up to the run date.

    Each day's base is kept under ``output``/portfolio_master and its changes under ``output``/portfolio_changes, both
    by day; a rerun replaces its own day only. The old day's base is the kept one, or computed when there is none.
    """
    d = run_date(spark, as_of)
    out = output_dir(spark, output)
    now = staged(portfolio_master(spark, source, d), "portfolio")
    before = d - dt.timedelta(days=dias)
    kept = f"{out}/portfolio_master/data_ref={before.isoformat()}"
    if before == d:
        old = now
    elif path_exists(spark, f"{kept}/_SUCCESS"):
        old = spark.read.schema(now.schema).parquet(kept)
    else:
        old = portfolio_master(spark, source, before)
    keys = ["cd_contrato", "prestacao_atual", "vencimento_atual", "valor_atual"]
    changes = staged(changed_rows(old, now, keys), "portfolio-changes")
    write_snapshot(now, f"{out}/portfolio_master", d, fmt="parquet")
    write_snapshot(changes, f"{out}/portfolio_changes", d, fmt="parquet")
    return changes


def running_agreements(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Portfolio-111 contracts whose latest agreement is valid, multi-instalment and due
    within 15 days, with value, phase, deadline and last payment."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(
        (F.col("id_carteira") == 111) & F.col("status").isNotNull() & (F.col("status") != 8)
    ).select("id_contr", "num_contrato", "cpf", "nome", F.col("status").alias("status_contrato"),
             "prim_venc_original", "id_tel")
    agreements = t.acordo.join(contracts.select("id_contr"), "id_contr", "left_semi").select(
        "id_acordo", "id_contr", "status", "dt_acordo", "total", "num_parcelas", "num_parc_aberto",
        "venc_parc_aberto", "id_funcionario", "datas_pagamento")
    latest = latest_with_ties(agreements, "id_contr", "dt_acordo").filter(
        (F.col("status") == 0) & (F.col("num_parcelas") >= 2) & (F.col("num_parc_aberto") > 1)
        & (F.to_date("venc_parc_aberto") <= date_lit(d + dt.timedelta(days=15)))
    )
    phones = t.telefone.select("id_tel", full_phone("ddd", "numero").alias("telefone"))
    joined = latest.join(contracts, "id_contr", "inner").join(phones, "id_tel", "left")
    dpd = days_since("prim_venc_original", d)
    return joined.select(
        "id_acordo", "id_contr", "num_contrato", "cpf", "nome", "status_contrato", "dt_acordo", "total",
        "num_parcelas", "num_parc_aberto", "venc_parc_aberto",
        F.try_divide(F.col("total"), F.col("num_parcelas")).cast("decimal(22,6)").alias("valor_parcela"),
        dpd.alias("dias_atraso"), L.litigation_phase(dpd).alias("fase"),
        F.date_add(F.to_date("venc_parc_aberto"), 12).alias("prazo_pagamento"),
        F.array_max(F.col("datas_pagamento")).alias("ultimo_pagamento"), "telefone",
        ((F.col("status_contrato") == 5) & (F.col("num_parcelas") <= 5)).alias("bsc"),
        (F.col("id_funcionario") == 9999).alias("indireto"), "id_funcionario",
    )


# Schema-A portfolios covered by the blocked-phone audit.
AUDIT_PORTFOLIOS = (110, 111, 113, 114, 115)


def blocked_phone_audit(spark: SparkSession, source, start=None, end=None) -> DataFrame:
    """Numbers blocked within ``start..end``, matched to every phone with that number and to
    the owners' contracts; nothing is deduplicated."""
    t = tables(spark, source)
    d = run_date(spark)
    t_end = to_datetime(end) if end is not None else dt.datetime.combine(d, dt.time.max)
    t_start = to_datetime(start) if start is not None else dt.datetime.combine(d.replace(day=1), dt.time())
    blocks = t.telefone_bloqueado.filter(between_times("inclusao", t_start, t_end)).select(
        F.col("cpf").alias("cpf_bloqueio"), "ddd", "numero", "observacao", "inclusao", "origem_cadastro")
    phones = t.telefone.select("ddd", "numero", tax_id_key("cpf").alias("cpf_key"))
    contracts = t.contrato.filter(F.col("id_carteira").isin(list(AUDIT_PORTFOLIOS))).select(
        "id_contr", tax_id_key("cpf").alias("cpf_key"), "id_carteira")
    rows = blocks.join(phones, ["ddd", "numero"], "inner").join(contracts, "cpf_key", "inner")
    return rows.select(
        "cpf_bloqueio", "ddd", "numero", phone_type(full_phone("ddd", "numero")).alias("tipo"), "observacao",
        "inclusao", "origem_cadastro", "id_contr", L.decode("id_carteira", L.PORTFOLIO_A).alias("carteira"),
    )


def publish_snapshot(df: DataFrame, path: str, as_of: dt.date, skip_empty: bool = False) -> int:
    """Semicolon-delimited file stamped with the run date, replacing only that day."""
    return write_snapshot(df, path, as_of, style="yyyyMMdd", on_empty="skip" if skip_empty else "write")


def publish_block_audit(df: DataFrame, path: str) -> int:
    """Comma-delimited audit file with header."""
    return write_delimited(df, path, sep=",")
