"""Days past due, aging bands, instalment picks and calendar fields.

These are the building blocks of the stock and campaign bases: each runs over
a whole table and is either a projection or a per-contract aggregate, so
hot contracts are folded map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import (
    UNPAID_SENTINEL,
    date_lit, days_since, format_date, money_br, parse_decimal_br, safe_divide, shift_time, week_of_month,
    weekday_pt, within_days,
)
from arrears.operators.joins import latest_with_ties
from arrears.operators.ranking import asc, first_by_order, top1
from arrears.settings import run_date
from arrears.sources.tables import tables

UNPAID = UNPAID_SENTINEL


def oldest_unpaid(instalments: DataFrame) -> DataFrame:
    """Per contract, the earliest due date among instalments still unpaid (sentinel date)."""
    return (
        instalments.filter((F.col("data_pagamento") == date_lit(UNPAID)) & F.col("data_vencimento").isNotNull())
        .groupBy("cd_contrato")
        .agg(F.min("data_vencimento").alias("vencimento_mais_antigo"))
    )


def days_past_due_b(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Days since each schema-B contract's oldest unpaid instalment; negative when it lies
    ahead, NULL when nothing is unpaid."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    oldest = oldest_unpaid(t.cadprestacao)
    return t.cadcontrato.select("cd_contrato").join(oldest, "cd_contrato", "left").select(
        "cd_contrato", "vencimento_mais_antigo",
        F.datediff(date_lit(d), F.col("vencimento_mais_antigo")).alias("dias_atraso"),
    )


def aging_bucket_a(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Aging band, litigation phase and campaign band of every schema-A contract."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    base = t.contrato.select("id_contr", "id_carteira", days_since("prim_venc_original", d).alias("dias_atraso"))
    return base.select(
        "id_contr", "id_carteira", "dias_atraso",
        L.ladder_a("dias_atraso", "id_carteira").alias("faixa"),
        L.litigation_phase("dias_atraso").alias("fase"),
        L.campaign_band("dias_atraso", "id_carteira").alias("campanha"),
    )


def aging_bucket_b(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Aging band and stock class of every schema-B contract by its portfolio's ladder."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    dpd = oldest_unpaid(t.cadprestacao).select(
        "cd_contrato", F.datediff(date_lit(d), F.col("vencimento_mais_antigo")).alias("dias_atraso"))
    base = t.cadcontrato.select("cd_contrato", "cd_banco").join(dpd, "cd_contrato", "left")
    return base.select(
        "cd_contrato", "cd_banco", "dias_atraso",
        L.ladder_b("dias_atraso", "cd_banco").alias("faixa"),
        L.stock_class("dias_atraso", "cd_banco").alias("classe_estoque"),
    )


def _instalment_rows(instalments: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    rows = instalments.filter(F.col("data_vencimento").isNotNull()).select(
        "cd_contrato", "numero_prestacao", "data_vencimento", "valor_principal",
        (F.col("data_pagamento") == date_lit(UNPAID)).alias("_aberta"),
        ((F.col("data_pagamento") == date_lit(UNPAID)) & within_days("data_vencimento", as_of, -days, days, False))
        .alias("na_janela"),
    )
    return rows.withColumn("na_janela", F.coalesce("na_janela", F.lit(False)))


def _next_order():
    """In-window instalments first, then earliest due date, smallest number, smallest value."""
    return [asc(~F.col("na_janela")), asc("data_vencimento"), asc("numero_prestacao"), asc("valor_principal")]


NEXT_COLUMNS = ["numero_prestacao", "data_vencimento", "valor_principal", "na_janela"]


def next_instalment(instalments: DataFrame, as_of: dt.date, days: int = 15) -> DataFrame:
    """Per contract: the earliest unpaid instalment due within ``as_of ± days``, else the
    earliest instalment of all; then smallest number and value."""
    return top1(_instalment_rows(instalments, as_of, days).drop("_aberta"), ["cd_contrato"], _next_order())


def instalment_summary(instalments: DataFrame, as_of: dt.date, days: int = 15) -> DataFrame:
    """Per contract, in one aggregate over the instalments: the oldest unpaid due date and the
    next instalment to collect (as ``next_instalment``)."""
    rows = _instalment_rows(instalments, as_of, days)
    nxt = first_by_order(rows, _next_order(), NEXT_COLUMNS, "_next")
    summary = rows.groupBy("cd_contrato").agg(
        F.min(F.when(F.col("_aberta"), F.col("data_vencimento"))).alias("vencimento_mais_antigo"), nxt)
    return summary.select(
        "cd_contrato", "vencimento_mais_antigo",
        *[F.col(f"_next.{c}").alias(c) for c in NEXT_COLUMNS],
    )


def next_instalment_b(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The instalment to collect next for each schema-B contract."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    return next_instalment(t.cadprestacao, d).select(
        "cd_contrato", "numero_prestacao", "data_vencimento", "valor_principal", "na_janela"
    )


def instalment_value(spark: SparkSession, source) -> DataFrame:
    """Instalment value (total over count, six decimals) and payment deadline (+12 days)."""
    t = tables(spark, source)
    return t.acordo.select(
        "id_acordo",
        safe_divide("total", "num_parcelas").alias("valor_parcela"),
        F.date_add(F.to_date("venc_parc_aberto"), 12).alias("prazo_pagamento"),
    )


def last_payment_per_agreement(spark: SparkSession, source) -> DataFrame:
    """Latest payment date and number of recorded payments of every schema-A agreement."""
    t = tables(spark, source)
    dates = F.filter(F.col("datas_pagamento"), lambda x: x.isNotNull())
    return t.acordo.select(
        "id_acordo",
        F.array_max(dates).alias("ultimo_pagamento"),
        F.coalesce(F.size(dates), F.lit(0)).cast("int").alias("pagamentos"),
    )


def latest_agreement_with_ties(spark: SparkSession, source) -> DataFrame:
    """Each contract's agreements at its latest agreement time, ties all kept, with the tie count."""
    t = tables(spark, source)
    ag = t.acordo.select("id_acordo", "id_contr", "dt_acordo", "status")
    return latest_with_ties(ag, "id_contr", "dt_acordo", count_name="empatados").select(
        "id_acordo", "id_contr", "dt_acordo", "status", "empatados"
    )


def due_date_calendar(spark: SparkSession, source) -> DataFrame:
    """Portuguese weekday and week-of-month quarter of every schema-B agreement due date."""
    t = tables(spark, source)
    rows = t.cadacordo.filter(F.col("dt_vencimento").isNotNull()).select(
        "cd_acordo", F.to_date("dt_vencimento").alias("vencimento")
    )
    return rows.select(
        "cd_acordo", "vencimento", weekday_pt("vencimento").alias("dia_semana"),
        week_of_month("vencimento").alias("semana_mes"),
    )


def follow_up_times(spark: SparkSession, source, days: int = 0, hours: int = 0, minutes: int = 0,
                    seconds: int = 0, months: int = 0, years: int = 0) -> DataFrame:
    """Follow-up time of each taken-back contract: the take-back time shifted by the given parts."""
    t = tables(spark, source)
    rows = t.cadcontrato.filter(F.col("dt_hora_retomada").isNotNull()).select(
        "cd_contrato", F.col("dt_hora_retomada").alias("retomada")
    )
    shifted = rows.withColumn("retorno", shift_time("retomada", days, hours, minutes, seconds, months, years))
    return shifted.withColumn("retorno_texto", format_date("retorno", "dd/MM/yyyy HH:mm:ss"))


def contact_recency_b(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Contact lag and status flags of every schema-B contract."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    retaken = F.coalesce(F.to_date("dt_hora_retomada") == date_lit(d), F.lit(False))
    return t.cadcontrato.select(
        "cd_contrato",
        days_since("dt_ult_acionamento", d).alias("dias_sem_acionamento"),
        F.when(F.col("ativo") == 1, "SIM").otherwise("NAO").alias("ativo_flag"),
        F.when(F.col("suspenso") == "S", "SIM").otherwise("NAO").alias("suspenso_flag"),
        F.when(F.coalesce(F.col("cd_status_judicial") != 0, F.lit(False)), "SIM").otherwise("NAO").alias("judicial"),
        retaken.alias("retomado_hoje"),
        ((F.col("ativo") == 1) | retaken).alias("em_estoque"),
    )


def status_labels_a(spark: SparkSession, source) -> DataFrame:
    """Portfolio, contract status and agreement status labels of every schema-A agreement."""
    t = tables(spark, source)
    c = t.contrato.select("id_contr", "id_carteira", F.col("status").alias("status_c"))
    return t.acordo.select("id_acordo", "id_contr", "status").join(c, "id_contr", "left").select(
        "id_acordo", "id_contr",
        L.decode("id_carteira", L.PORTFOLIO_A).alias("carteira"),
        L.decode("status_c", L.CONTRACT_STATUS).alias("status_contrato"),
        L.decode("status", L.AGREEMENT_STATUS, default=L.UNDEFINED).alias("status_acordo"),
    )


def debtor_state_names(spark: SparkSession, source) -> DataFrame:
    """State name of every contract's state code, in both schemas."""
    t = tables(spark, source)
    a = t.contrato.select(F.lit("A").alias("origem"), F.col("id_contr").alias("id_contrato"), "uf")
    b = t.cadcontrato.select(F.lit("B").alias("origem"), F.col("cd_contrato").alias("id_contrato"),
                             F.col("uf_operacao").alias("uf"))
    both = a.unionByName(b)
    return both.withColumn("uf_nome", L.state_name("uf"))


def formatted_balance(spark: SparkSession, source) -> DataFrame:
    """Current balance as a decimal and as decimal-comma text for the dialer."""
    t = tables(spark, source)
    base = t.contrato.select("id_contr", parse_decimal_br("saldo_att").alias("saldo"))
    return base.withColumn("saldo_texto", money_br("saldo"))
