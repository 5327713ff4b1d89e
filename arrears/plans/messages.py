"""SMS delivery reports: decryption, debtor profile enrichment and audit counts.

Lots are filtered first (a small table that Spark broadcasts under its size
check), so only the surviving messages are decrypted, on the executors. The
debtor profile is one row per digits-only tax id, built from schema A then
schema B column by column, and joined to the messages on that key; a hot lot
never meets a per-lot shuffle because messages are only joined on tax id.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import (
    between_times, days_since, flatten_newlines, name_with_step, parse_decimal_br, tax_id_key, within_days,
)
from arrears.functions.crypto import decrypt_text, hidden_key
from arrears.operators.ranking import asc, top1
from arrears.operators.select import in_or_null
from arrears.settings import message_key, run_date, to_date, to_datetime
from arrears.sources.sinks import write_delimited
from arrears.sources.staging import staged
from arrears.sources.tables import tables

# Encrypted message fields and the names of their plaintexts.
ENCRYPTED = {"contract": "contrato", "cpf_cnpj_receiver": "cpf", "area_code": "ddd", "phone": "telefone", "text": "texto"}

# Businesses whose lots the daily report covers.
REPORT_BUSINESSES = (12, 174, 190, 193, 195, 196, 197)

# Lookups that fill the debtor profile; either may be missing, and the report still has every message.
PROFILE_SOURCES = ("contrato", "cadcontrato")

PROFILE_COLUMNS = ["segmento", "contrato", "id_contrato", "nome", "dias_atraso", "faixa", "principal", "uf",
                   "saldo_att"]


def resolve_key(spark: SparkSession, key=None) -> Column:
    """The message key (argument, session setting, then environment), hidden from plans."""
    return hidden_key(spark, message_key(spark, key))


def decrypt_fields(messages: DataFrame, key: Column) -> DataFrame:
    """Add the decrypted plaintext of every encrypted field (NULL when undecodable)."""
    return messages.select("*", *[decrypt_text(src, key).alias(f"_p_{dst}") for src, dst in ENCRYPTED.items()])


def message_decrypt(spark: SparkSession, source, key=None) -> DataFrame:
    """The decrypted personal fields of every sent message."""
    t = tables(spark, source)
    k = resolve_key(spark, key)
    return t.mensagem.select("id_message", *[decrypt_text(src, k).alias(dst) for src, dst in ENCRYPTED.items()])


def profile_parts(t, as_of: dt.date, persons: DataFrame | None = None) -> DataFrame:
    """Per digits-only tax id, the nine profile fields from schema A (``a_*``) and B (``b_*``).

    ``persons`` holds the tax ids (``cpf``) wanted; without it, everyone's profile is built.
    """
    wanted = (lambda df: df.join(persons, "cpf", "left_semi")) if persons is not None else (lambda df: df)
    a = top1(
        wanted(t.contrato.filter(F.col("id_carteira").between(110, 115)).select(
            tax_id_key("cpf").alias("cpf"), "id_contr", "num_contrato", "nome", "id_carteira", "principal",
            "prim_venc_original", "uf", "saldo_att",
        ).filter(F.col("cpf").isNotNull())),
        ["cpf"], [asc("id_contr")],
    )
    dpd_a = days_since("prim_venc_original", as_of)
    a = a.select(
        "cpf", F.lit(True).alias("em_a"),
        L.decode("id_carteira", L.PORTFOLIO_A).alias("a_segmento"), F.col("num_contrato").alias("a_contrato"),
        F.col("id_contr").alias("a_id_contrato"), F.col("nome").alias("a_nome"), dpd_a.alias("a_dias_atraso"),
        F.when(dpd_a.isNotNull(), L.ladder_a(dpd_a, "id_carteira")).alias("a_faixa"),
        F.col("principal").alias("a_principal"), L.state_name("uf").alias("a_uf"),
        parse_decimal_br("saldo_att").alias("a_saldo_att"),
    )
    b = top1(
        wanted(t.cadcontrato.filter(F.col("cd_banco").isin(73, 74, 75)).select(
            tax_id_key("cpf").alias("cpf"), "cd_contrato", "contrato", "nome", "cd_banco", "dias_atraso",
            "vl_contrato", "uf_operacao",
        ).filter(F.col("cpf").isNotNull())),
        ["cpf"], [asc("cd_contrato")],
    )
    b = b.select(
        "cpf", F.lit(True).alias("em_b"),
        L.decode("cd_banco", L.SEGMENT_B).alias("b_segmento"), F.col("contrato").alias("b_contrato"),
        F.col("cd_contrato").alias("b_id_contrato"), F.col("nome").alias("b_nome"),
        F.col("dias_atraso").alias("b_dias_atraso"), L.ladder_b("dias_atraso", "cd_banco").alias("b_faixa"),
        F.col("vl_contrato").alias("b_principal"), L.state_name("uf_operacao").alias("b_uf"),
        F.lit(None).cast("decimal(18,2)").alias("b_saldo_att"),
    )
    both = a.join(b, "cpf", "full_outer")
    return both.withColumn("em_a", F.coalesce("em_a", F.lit(False))).withColumn(
        "em_b", F.coalesce("em_b", F.lit(False)))


def _coalesced(parts: DataFrame) -> list:
    return [F.coalesce(F.col(f"a_{c}"), F.col(f"b_{c}")).alias(c) for c in PROFILE_COLUMNS]


def debtor_profile_by_cpf(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per tax id, the nine collection-profile fields, from schema A, else schema B, per column."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    parts = profile_parts(t, d)
    return parts.select("cpf", *_coalesced(parts))


def report_lots(lots: DataFrame) -> DataFrame:
    return lots.filter(
        (F.col("id_service_type") == 1) & F.col("id_book_business").isin(list(REPORT_BUSINESSES))
        & in_or_null("id_step", (103, 104, 105))
    )


def _enriched(t, lots: DataFrame, as_of: dt.date, key: Column) -> DataFrame:
    """The lots' messages with plaintexts and the profile of each message's person."""
    lot_cols = lots.select(
        "id_lot", F.col("nome").alias("campanha"), "usuario", "start_date", "business_nome", "business_apelido",
        "service_nome", "preco", "step_nome",
    )
    # Both the persons' profiles and the report need the tax ids, so the lots' messages are decrypted once for both.
    dec = staged(decrypt_fields(t.mensagem.join(lot_cols, "id_lot", "inner"), key).withColumn("_cpf_key", tax_id_key("_p_cpf")), "messages")
    parts = profile_parts(t, as_of, dec.select(F.col("_cpf_key").alias("cpf")).where("cpf is not null").distinct())
    # A message without a tax id gets a key of its own that matches no one, so that these spread over all tasks.
    person = F.coalesce("_cpf_key", F.concat(F.lit("-"), F.col("id_message").cast("string")))
    return dec.withColumn("_person", person).join(parts.withColumnRenamed("cpf", "_person"), "_person", "left").drop("_person")


def _daily_rows(spark: SparkSession, source, as_of, key):
    t = tables(spark, source, optional=PROFILE_SOURCES)
    d = run_date(spark, as_of)
    k = resolve_key(spark, key)
    lots = report_lots(t.lote).filter(within_days("start_date", d, 0, 0))
    return t, _enriched(t, lots, d, k)


def _daily_report(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id_message", "id_lot", F.col("id_foreign_book_business").alias("carteira"),
        F.col("business_nome").alias("sistema"), F.col("service_nome").alias("fornecedor"), "campanha",
        F.col("_p_contrato").alias("contrato_msg"), F.col("_p_cpf").alias("cpf"),
        F.col("last_date_status").alias("data_ultimo_status"),
        F.concat("_p_ddd", "_p_telefone").alias("ddd_telefone"), F.col("_p_texto").alias("mensagem_enviada"),
        F.length("text").cast("int").alias("tamanho_mensagem"), "usuario",
        F.date_format(F.coalesce("start_date", "sent_date"), "dd/MM/yyyy").alias("data_inicio"),
        F.date_format("start_date", "HH:mm:ss").alias("hora_inicio"), F.col("status_nome").alias("status"),
        F.col("preco").alias("custo"), F.col("sent_date").alias("data_envio"), "id_status_message",
        *_coalesced(rows),
    )


def message_report_daily(spark: SparkSession, source, as_of=None, key=None) -> DataFrame:
    """Every message of today's qualifying lots, decrypted and enriched by tax id."""
    _, rows = _daily_rows(spark, source, as_of, key)
    return _daily_report(rows)


def message_report_with_audit(spark: SparkSession, source, as_of=None, key=None):
    """The daily report and its audit counts over one enriched frame, and that frame, which a
    caller writing both may keep (e.g. persisted on disk) so messages are decrypted once."""
    t, rows = _daily_rows(spark, source, as_of, key)
    return _daily_report(rows), _audit(t, rows), rows


def message_report_period(spark: SparkSession, source, start=None, end=None, as_of=None, key=None) -> DataFrame:
    """Messages of qualifying lots started within ``start..end``, with single-line texts and a
    composed system name."""
    t = tables(spark, source, optional=PROFILE_SOURCES)
    d = run_date(spark, as_of)
    k = resolve_key(spark, key)
    t_end = to_datetime(end) if end is not None else dt.datetime.combine(d, dt.time.max)
    t_start = to_datetime(start) if start is not None else dt.datetime.combine(d - dt.timedelta(days=6), dt.time())
    lots = report_lots(t.lote).filter(between_times("start_date", t_start, t_end))
    rows = _enriched(t, lots, d, k)
    system = name_with_step("business_apelido", "step_nome")
    return rows.select(
        "id_message", "id_lot", flatten_newlines(system).alias("sistema"),
        flatten_newlines("service_nome").alias("fornecedor"), F.col("_p_cpf").alias("cpf"),
        F.concat("_p_ddd", "_p_telefone").alias("ddd_telefone"),
        flatten_newlines("_p_texto").alias("mensagem_enviada"), F.col("sent_date").alias("data_envio"),
        flatten_newlines("status_nome").alias("status"), F.col("preco").alias("valor_disparo"),
        *_coalesced(rows),
    )


def message_enrichment_audit(spark: SparkSession, source, as_of=None, key=None) -> DataFrame:
    """Counts behind the daily report's enrichment, one row per metric."""
    t, rows = _daily_rows(spark, source, as_of, key)
    return _audit(t, rows)


def _audit(t, rows: DataFrame) -> DataFrame:
    filled = {f"preenchido_b_{c}": F.count_if(F.col(f"a_{c}").isNull() & F.col(f"b_{c}").isNotNull())
              for c in PROFILE_COLUMNS}
    report = rows.agg(
        F.count(F.lit(1)).alias("mensagens"),
        F.count_if(F.col("_cpf_key").isNull()).alias("cpf_vazio"),
        F.count_if(F.coalesce(F.col("em_a"), F.lit(False))).alias("casados_a"),
        F.count_if(F.coalesce(F.col("em_b") & ~F.col("em_a"), F.lit(False))).alias("casados_so_b"),
        *[v.alias(n) for n, v in filled.items()],
    )
    a = t.contrato.filter(F.col("id_carteira").between(110, 115)).agg(
        F.count(F.lit(1)).alias("a_linhas"), F.count_distinct(tax_id_key("cpf")).alias("a_cpfs"))
    b = t.cadcontrato.filter(F.col("cd_banco").isin(73, 74, 75)).agg(
        F.count(F.lit(1)).alias("b_linhas"), F.count_distinct(tax_id_key("cpf")).alias("b_cpfs"))
    return reduce(lambda x, y: x.unionByName(y), [_stack(f) for f in (report, a, b)])


def _stack(one_row: DataFrame) -> DataFrame:
    names = one_row.columns
    args = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {args}) AS (metrica, valor)")


def message_status_summary(spark: SparkSession, source, start=None, end=None) -> DataFrame:
    """Per lot and delivery status: message count, exact cost and time span."""
    t = tables(spark, source)
    d_end = end or run_date(spark)
    d_start = start or (run_date(spark) - dt.timedelta(days=29))
    lo, hi = to_date(d_start), to_date(d_end)
    sent = t.mensagem.filter(
        (F.col("sent_date") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("sent_date") < F.lit(hi + dt.timedelta(days=1)).cast("timestamp_ntz"))
    )
    counts = sent.groupBy("id_lot", "status_nome").agg(
        F.count(F.lit(1)).alias("mensagens"), F.min("sent_date").alias("primeiro_envio"),
        F.max("last_date_status").alias("ultimo_status"),
    )
    lots = t.lote.select("id_lot", F.col("nome").alias("campanha"), "business_nome", "preco")
    return counts.join(lots, "id_lot", "inner").select(
        "id_lot", "status_nome", "campanha", "business_nome", "mensagens",
        (F.col("preco") * F.col("mensagens")).cast("decimal(38,4)").alias("custo_total"),
        "primeiro_envio", "ultimo_status",
    )


# Delivery status names grouped by outcome; any other status counts as pending.
DELIVERED_STATUSES = ("ENTREGUE", "LIDA")
FAILED_STATUSES = ("FALHA", "EXPIRADA")


def lot_delivery_rates(spark: SparkSession, source, delivered=DELIVERED_STATUSES, failed=FAILED_STATUSES) -> DataFrame:
    """Per lot: messages delivered, failed and pending, delivered within one and two days of
    sending, and the delivery rate, with the lot's campaign, business and step. Messages
    already read count as delivered, but not within a number of days: their delivery time is lost.

    Messages are counted per lot first (a hot lot is combined on the map side),
    then joined to the lot settings.
    """
    t = tables(spark, source)
    status = F.upper(F.trim(F.col("status_nome")))
    # The last status time of a message that was read is when it was read, which says nothing of its delivery.
    timed = status == "ENTREGUE"
    is_delivered = status.isin(list(delivered))
    is_failed = status.isin(list(failed))
    lag = F.timestamp_diff("SECOND", F.col("sent_date"), F.col("last_date_status"))
    counts = t.mensagem.groupBy("id_lot").agg(
        F.count(F.lit(1)).alias("mensagens"),
        F.count_if(is_delivered).alias("entregues"),
        F.count_if(is_failed).alias("falhas"),
        F.count_if(~is_delivered & ~is_failed).alias("pendentes"),
        F.count_if(timed & (lag <= 86400)).alias("entregues_1d"),
        F.count_if(timed & (lag <= 2 * 86400)).alias("entregues_2d"),
    )
    lots = t.lote.select("id_lot", F.col("nome").alias("campanha"), "business_nome", "step_nome")
    rate = (F.col("entregues").cast("decimal(20,0)") / F.col("mensagens")).cast("decimal(9,4)")
    return counts.join(lots, "id_lot", "left").select(
        "id_lot", "campanha", "business_nome", "step_nome", "mensagens", "entregues", "falhas", "pendentes",
        "entregues_1d", "entregues_2d", rate.alias("taxa_entrega"),
    )


def publish_message_report(df: DataFrame, path: str) -> int:
    """Semicolon-delimited report with a byte-order mark and header."""
    return write_delimited(df, path, sep=";", bom=True)
