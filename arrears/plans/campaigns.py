"""SMS and WhatsApp campaign lists.

Campaign lists pick each contract's best mobile, band the days past due, and
are split into fixed-size batches for the sending tool. Batch numbers are
global positions computed without a single-task window (see
``assign_batches``). Slip campaigns pair every slip of today's agreements with
every good confirmed mobile of the contract, one distinct message each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import dpd_between, days_since, lenient_cast, render_template, within_days
from arrears.operators.joins import join_best_mobile
from arrears.operators.ranking import assign_batches
from arrears.operators.select import contactable
from arrears.plans.aging import days_past_due_b
from arrears.plans.contacts import rank_contract_phones
from arrears.settings import run_date
from arrears.sources.sinks import write_batches, write_by_segment, write_delimited
from arrears.sources.tables import tables


def _whatsapp_batches(spark, source, as_of, portfolio: int, lo: int, hi: int, size: int) -> DataFrame:
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(
        (F.col("id_carteira") == portfolio) & (F.col("status") == 0) & dpd_between("prim_venc_original", d, lo, hi)
    ).select("id_contr", "num_contrato", "cpf", "nome", "id_carteira",
             days_since("prim_venc_original", d).alias("dias_atraso"))
    chosen = join_best_mobile(contracts, t.telefone, t.telefone_bloqueado)
    listed = chosen.select(
        "id_contr", "num_contrato", "cpf", "nome", L.decode(F.lit(0), L.CONTRACT_STATUS).alias("status_contrato"),
        "dias_atraso", L.campaign_band("dias_atraso", "id_carteira").alias("faixa"), "telefone",
    )
    return assign_batches(listed, ["id_contr"], size).drop("posicao")


def whatsapp_batches_late(spark: SparkSession, source, as_of=None, size: int = 30) -> DataFrame:
    """Portfolio 90 at 361-1800 days past due with each contract's best mobile, in batches of 30."""
    return _whatsapp_batches(spark, source, as_of, 90, 361, 1800, size)


def whatsapp_batches_early(spark: SparkSession, source, as_of=None, size: int = 100) -> DataFrame:
    """Portfolio 140 at 6-30 days past due with each contract's best mobile, in batches of 100."""
    return _whatsapp_batches(spark, source, as_of, 140, 6, 30, size)


def publish_whatsapp_batches(df: DataFrame, path: str) -> int:
    """The full list, plus one file per batch with the sender's columns (nome, numero, email)."""
    write_delimited(df, f"{path}/lista")
    sender = df.select("nome", F.col("telefone").alias("numero"), F.lit("").alias("email"), "lote")
    return write_batches(sender, f"{path}/lotes")


def campaign_batches(spark: SparkSession, source, size: int = 30, portfolio: int = 140) -> DataFrame:
    """Every contract of a portfolio in id order, numbered and split into batches of ``size``."""
    t = tables(spark, source)
    listed = t.contrato.filter(F.col("id_carteira") == portfolio).select("id_contr")
    return assign_batches(listed, ["id_contr"], size).select("id_contr", "posicao", "lote")


def publish_campaign_batches(df: DataFrame, path: str) -> int:
    """One output folder per batch number."""
    return write_batches(df, path)


def whatsapp_contact_base(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Active schema-B contracts paired with each active good mobile, in contact-priority order."""
    t = tables(spark, source)
    contracts = t.cadcontrato.filter((F.col("ativo") == 1) & F.col("cd_banco").isin(73, 74, 75)).select(
        "cd_contrato", "contrato", "cpf", "nome", "cd_banco")
    phones = contactable(t.cadcontato, "FONE", confirmed=(0, 1), mobile=True).select(
        "cd_contrato", "ddd", "numero", "confirmado", "pontuacao", "dt_ult_cpc", "cd_tipo_fone")
    phones = phones.join(contracts.select("cd_contrato"), "cd_contrato", "left_semi")
    ranked = rank_contract_phones(phones)
    dpd = days_past_due_b(spark, t, as_of).select("cd_contrato", "dias_atraso")
    return (
        contracts.join(ranked, "cd_contrato", "inner")
        .join(dpd, "cd_contrato", "left")
        .select(
            "cd_contrato", "contrato", "cpf", "nome", L.decode("cd_banco", L.SEGMENT_B).alias("segmento"),
            "dias_atraso", L.ladder_b("dias_atraso", "cd_banco").alias("faixa"), "telefone",
            L.decode("confirmado", L.PHONE_CONFIRMATION_B).alias("status_telefone"),
            F.col("rank").cast("int").alias("prioridade"),
        )
    )


# Default texts of the slip campaigns; each deployment passes its own.
DEFAULT_SMS_TEMPLATES = {
    73: "E&F: sua parcela vence hoje. Pague com a linha digitavel {linha}",
    74: "E&F: evite encargos, pague hoje com a linha digitavel {linha}",
    75: "E&F: seu acordo vence hoje. Linha digitavel: {linha}",
}
DEFAULT_WHATSAPP_TEMPLATE = "Seu boleto do acordo vence hoje. Acesse: {link}"


def _slips_today(t, d: dt.date, need_line: bool) -> DataFrame:
    contracts = t.cadcontrato.filter((F.col("ativo") == 1) & F.col("cd_banco").isin(73, 74, 75)).select(
        "cd_contrato", "cd_banco")
    cond = (F.col("status") == 0) & within_days("dt_vencimento", d, 0, 0) & F.col("boleto_link").isNotNull()
    if need_line:
        cond = cond & F.col("linha_digitavel").isNotNull()
    slips = t.cadacordo.filter(cond).select("cd_contrato", "linha_digitavel", "boleto_link")
    return slips.join(contracts, "cd_contrato", "inner")


def _good_mobiles(t) -> DataFrame:
    """Active, good, confirmed mobiles with both phone parts."""
    return contactable(t.cadcontato, "FONE", confirmed=(1,), mobile=True).select("cd_contrato", "ddd", "numero")


def payment_sms(spark: SparkSession, source, as_of=None, templates: dict | None = None) -> DataFrame:
    """Every slip of today's agreements x each good confirmed mobile, texts filled per portfolio."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    texts = templates or DEFAULT_SMS_TEMPLATES
    slips = _slips_today(t, d, need_line=True)
    phones = _good_mobiles(t).select(
        "cd_contrato", lenient_cast("ddd", "bigint").alias("ddd"), lenient_cast("numero", "bigint").alias("numero")
    ).filter(F.col("ddd").isNotNull() & F.col("numero").isNotNull()).distinct()
    message = None
    for bank, text in texts.items():
        filled = render_template(text, "{linha}", "linha_digitavel")
        message = F.when(F.col("cd_banco") == bank, filled) if message is None else message.when(
            F.col("cd_banco") == bank, filled)
    rows = slips.join(phones, "cd_contrato", "inner").select(
        "cd_contrato", L.decode("cd_banco", L.SEGMENT_B).alias("segmento"), "ddd", "numero",
        message.alias("mensagem"),
    )
    return rows.filter(F.col("mensagem").isNotNull()).distinct()


def payment_whatsapp(spark: SparkSession, source, as_of=None, template: str = DEFAULT_WHATSAPP_TEMPLATE) -> DataFrame:
    """Every slip link of today's agreements x each good confirmed mobile, in one template."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    slips = _slips_today(t, d, need_line=False)
    phones = _good_mobiles(t).distinct()
    rows = slips.join(phones, "cd_contrato", "inner").select(
        "cd_contrato", L.decode("cd_banco", L.SEGMENT_B).alias("segmento"), "ddd", "numero",
        render_template(template, "{link}", "boleto_link").alias("mensagem"),
    )
    return rows.distinct()


def publish_by_portfolio(df: DataFrame, path: str) -> int:
    """One delimited folder per segment; a segment without rows gets none."""
    return write_by_segment(df, path, "segmento")


__all__ = [
    "whatsapp_batches_late", "whatsapp_batches_early", "campaign_batches", "whatsapp_contact_base",
    "payment_sms", "payment_whatsapp", "publish_whatsapp_batches", "publish_campaign_batches", "publish_by_portfolio",
]
