"""Ingestion: load raw tables with their schema, normalise, quarantine and publish.

Each table has a splitter (``contracts_a``, ``phones_a``, ``contracts_b``,
``instalments_b``, ``contacts_b``, ``messages_clean``) returning the clean
rows and the quarantine: every input row lands in exactly one of them, with a
reason for the quarantined ones. The ``ingest_*`` jobs return the clean table;
``publish_ingest`` writes both.
Deduplication of exact repeats is a distinct over all columns, which hashes
on every column, so a hot contract spreads over many reducers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import date_lit, digits_only, full_phone, parse_decimal_br, squeeze_spaces, trim_ws
from arrears.functions.labels import STATES
from arrears.plans.aging import UNPAID
from arrears.plans.messages import ENCRYPTED, decrypt_fields, resolve_key
from arrears.sources.sinks import write_partitioned_days, write_table
from arrears.sources.tables import tables


def _split(df: DataFrame, reason, keep_cols: list[str], id_cols: list[str]):
    """(clean rows, quarantine with a reason, the tagged rows both come from)."""
    tagged = df.withColumn("_reason", reason)
    clean = tagged.filter(F.col("_reason").isNull()).select(*keep_cols)
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select(*id_cols, F.col("_reason").alias("motivo"))
    return clean, quarantine, tagged


def contracts_a(t) -> tuple[DataFrame, DataFrame]:
    raw = t.contrato
    cpf = digits_only("cpf")
    uf = F.upper(trim_ws("uf"))
    email = F.nullif(F.lower(trim_ws("email")), F.lit(""))
    shaped = raw.select(
        "id_contr", F.upper(trim_ws("num_contrato")).alias("num_contrato"), cpf.alias("cpf"),
        squeeze_spaces("nome").alias("nome"), "id_carteira", "status", "principal", "prim_venc_original",
        "data_importacao", F.when(uf.isin(list(STATES)), uf).alias("uf"),
        parse_decimal_br("saldo_att").alias("saldo"), email.alias("email"), "id_tel",
    )
    reason = F.when(F.length("cpf") != 11, F.lit("cpf sem 11 digitos"))
    return _split(shaped, reason, [c for c in shaped.columns], ["id_contr"])


def ingest_contracts_a(spark: SparkSession, source) -> DataFrame:
    """Clean schema-A contracts: 11-digit tax id, normalised state, balance and e-mail."""
    return contracts_a(tables(spark, source))[0]


def phones_a(t) -> tuple[DataFrame, DataFrame]:
    phones = t.telefone.select(
        "id_tel", digits_only("cpf").alias("cpf"), digits_only("ddd").alias("ddd"),
        digits_only("numero").alias("numero"), "status", "origem", "data_ult_cpc",
    )
    blocks = t.telefone_bloqueado.select(
        digits_only("cpf").alias("b_cpf"), F.col("ddd").alias("b_ddd"), F.col("numero").alias("b_num"))
    blocks = blocks.select("b_cpf", digits_only("b_ddd").alias("b_ddd"), digits_only("b_num").alias("b_num"))
    # Per blocked number, the smallest and greatest blocking tax id: another person blocks
    # it unless both equal the owner's.
    per_number = blocks.groupBy("b_ddd", "b_num").agg(F.min("b_cpf").alias("_lo"), F.max("b_cpf").alias("_hi"))
    reason = (
        F.when(F.length("cpf") != 11, F.lit("cpf invalido"))
        .when(F.length("ddd") != 2, F.lit("ddd invalido"))
        .when(~F.length("numero").isin(8, 9), F.lit("numero invalido"))
    )
    tagged = phones.withColumn("_reason", reason)
    valid = tagged.filter(F.col("_reason").isNull())
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select("id_tel", F.col("_reason").alias("motivo"))
    own = blocks.select("b_cpf", "b_ddd", "b_num").distinct()
    flagged = (
        valid.join(own, (valid["cpf"] == own["b_cpf"]) & (valid["ddd"] == own["b_ddd"]) & (valid["numero"] == own["b_num"]),
                   "left")
        .withColumn("bloqueado", F.col("b_cpf").isNotNull())
        .drop("b_cpf", "b_ddd", "b_num")
    )
    flagged = flagged.join(per_number, (flagged["ddd"] == per_number["b_ddd"]) & (flagged["numero"] == per_number["b_num"]),
                           "left")
    other = F.coalesce((F.col("_lo") != F.col("cpf")) | (F.col("_hi") != F.col("cpf")), F.lit(False))
    clean = flagged.select(
        "id_tel", "cpf", "ddd", "numero", full_phone("ddd", "numero").alias("fone"),
        ((F.length("numero") == 9) & F.left("numero", F.lit(1)).isin("6", "7", "8", "9")).alias("movel"),
        "status", "origem", "data_ult_cpc", "bloqueado", other.alias("bloqueado_outro"),
    )
    return clean, quarantine, tagged


def ingest_phones_a(spark: SparkSession, source) -> DataFrame:
    """Clean schema-A phones, with flags for blocks under the owner and under another person."""
    return phones_a(tables(spark, source))[0]


def contracts_b(t) -> tuple[DataFrame, DataFrame]:
    digits = digits_only("cpf")
    shaped = t.cadcontrato.select(
        "*", digits.alias("_d"),
    )
    susp = F.upper(trim_ws("suspenso"))
    out = shaped.select(
        "cd_contrato", "contrato_unico", "contrato", F.lpad("_d", 11, "0").alias("cpf"),
        squeeze_spaces("nome").alias("nome"), "cd_banco", "ativo", (F.col("ativo") == 1).alias("em_estoque"),
        F.when(susp.isin("S", "N"), susp).alias("suspenso"), F.upper(trim_ws("uf_operacao")).alias("uf_operacao"),
        "vl_contrato", "dt_ult_acionamento", "dt_hora_retomada", "dias_atraso",
        F.nullif(F.upper(trim_ws("desc_modalidade")), F.lit("")).alias("desc_modalidade"), "_d",
    )
    reason = F.when(F.length("_d") == 0, F.lit("cpf vazio")).when(F.length("_d") > 11, F.lit("cpf longo"))
    cols = [c for c in out.columns if c != "_d"]
    return _split(out, reason, cols, ["cd_contrato"])


def ingest_contracts_b(spark: SparkSession, source) -> DataFrame:
    """Clean schema-B contracts: tax ids repaired to 11 digits, flags and text normalised."""
    return contracts_b(tables(spark, source))[0]


def instalments_b(t) -> tuple[DataFrame, DataFrame]:
    rows = t.cadprestacao.distinct()
    paid = F.when(F.col("data_pagamento").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("data_pagamento") != date_lit(UNPAID))
    shaped = rows.select(
        "cd_contrato", "numero_prestacao", "valor_principal", F.upper(trim_ws("codigo_produto")).alias("codigo_produto"),
        "data_vencimento", paid.alias("pago"),
        F.when(paid, F.col("data_pagamento")).alias("data_pago"),
    )
    reason = F.when(F.col("data_vencimento").isNull(), F.lit("sem vencimento"))
    return _split(shaped, reason, shaped.columns, ["cd_contrato", "numero_prestacao"])


def ingest_instalments_b(spark: SparkSession, source) -> DataFrame:
    """Distinct schema-B instalments with an explicit paid flag instead of the sentinel date."""
    return instalments_b(tables(spark, source))[0]


def contacts_b(t) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = t.cadcontato.distinct()
    phones = rows.filter(F.col("canal") == "FONE").select(
        "cd_contrato", digits_only("ddd").alias("ddd"), digits_only("numero").alias("numero"),
        F.coalesce(F.col("cd_tipo_fone") == 3, F.lit(False)).alias("movel"), "ativo", "bom", "confirmado", "dt_ult_cpc", "pontuacao",
    )
    phone_reason = F.when(F.length("ddd") != 2, F.lit("ddd invalido")).when(
        ~F.length("numero").isin(8, 9), F.lit("numero invalido"))
    tagged = phones.withColumn("_reason", phone_reason)
    clean_phones = tagged.filter(F.col("_reason").isNull()).select(
        "cd_contrato", "ddd", "numero", full_phone("ddd", "numero").alias("fone"), "movel", "ativo", "bom",
        "confirmado", "dt_ult_cpc", "pontuacao",
    )
    emails = rows.filter(F.col("canal") == "EMAIL").select(
        "cd_contrato", F.lower(trim_ws("endereco")).alias("email"), "ativo", "bom", "confirmado")
    email_reason = F.when(~F.coalesce(F.col("email").rlike("^[^@]+@[^@]+$"), F.lit(False)), F.lit("email invalido"))
    etagged = emails.withColumn("_reason", email_reason)
    clean_emails = etagged.filter(F.col("_reason").isNull()).drop("_reason")
    other = rows.filter(~F.coalesce(F.col("canal").isin("FONE", "EMAIL"), F.lit(False))).select(
        "cd_contrato", F.lit("canal desconhecido").alias("motivo"))
    quarantine = (
        tagged.filter(F.col("_reason").isNotNull()).select("cd_contrato", F.col("_reason").alias("motivo"))
        .unionByName(etagged.filter(F.col("_reason").isNotNull()).select("cd_contrato", F.col("_reason").alias("motivo")))
        .unionByName(other)
    )
    return clean_phones, clean_emails, quarantine, rows


def ingest_contacts_b(spark: SparkSession, source) -> DataFrame:
    """Clean, distinct schema-B phones (e-mails are published alongside)."""
    return contacts_b(tables(spark, source))[0]


def contact_events(t) -> DataFrame:
    a = t.historico.distinct().select(
        F.lit("A").alias("origem"), F.col("id_contr").alias("id_contrato"), "id_tel", "codigo", "classe",
        F.lit(None).cast("string").alias("evento"), F.col("data").alias("momento"), F.col("dt_carga").alias("carga"),
    )
    b = t.cadacionamento.distinct().select(
        F.lit("B").alias("origem"), F.col("cd_contrato").alias("id_contrato"), F.lit(None).cast("bigint").alias("id_tel"),
        F.col("cd_evento").alias("codigo"), F.lit(None).cast("int").alias("classe"),
        trim_ws("evento_nome").alias("evento"), F.col("data_hora").alias("momento"), F.col("dt_carga").alias("carga"),
    )
    return a.unionByName(b).withColumn("dia", F.to_date("momento"))


def ingest_contact_events(spark: SparkSession, source) -> DataFrame:
    """Distinct contact events of both schemas in one table, filed under their event day."""
    return contact_events(tables(spark, source))


def messages_clean(spark: SparkSession, t, key=None) -> tuple[DataFrame, DataFrame]:
    k = resolve_key(spark, key)
    dec = decrypt_fields(t.mensagem, k)
    failed = F.filter(
        F.array(*[F.when(F.col(src).isNotNull() & F.col(f"_p_{dst}").isNull(), F.lit(src)) for src, dst in ENCRYPTED.items()]),
        lambda x: x.isNotNull(),
    )
    tagged = dec.withColumn("_failed", failed)
    lots = t.lote.select(
        "id_lot", F.col("nome").alias("lote_nome"), "start_date", "business_nome", "service_nome", "id_service_type",
        "preco", "id_step",
    )
    good = tagged.filter(F.size("_failed") == 0).join(lots, "id_lot", "left")
    clean = good.select(
        "id_message", "id_lot", "id_status_message", "status_nome", "sent_date", "last_date_status",
        F.col("_p_contrato").alias("contrato"), F.nullif(digits_only("_p_cpf"), F.lit("")).alias("cpf"),
        F.col("_p_ddd").alias("ddd"), F.col("_p_telefone").alias("telefone"), F.col("_p_texto").alias("texto"),
        "lote_nome", "start_date", "business_nome", "service_nome", "id_service_type", "preco", "id_step",
    )
    quarantine = tagged.filter(F.size("_failed") > 0).select(
        "id_message", F.array_join("_failed", ",").alias("campos"))
    return clean, quarantine, tagged


def ingest_messages(spark: SparkSession, source, key=None) -> DataFrame:
    """Decrypted messages with their lot settings; undecryptable ones are quarantined."""
    return messages_clean(spark, tables(spark, source), key)[0]


def _write_pair(clean: DataFrame, bad: DataFrame, base: DataFrame, clean_path: str, bad_path: str) -> tuple[int, int]:
    """Write a clean table and its quarantine from one computation of their shared rows.

    The shared rows (decrypted, deduplicated or normalised) are kept on
    executor disk for the two writes, then released.
    """
    base.persist(StorageLevel.DISK_ONLY)
    try:
        return write_table(clean, clean_path), write_table(bad, bad_path)
    finally:
        base.unpersist()


def publish_ingest(spark: SparkSession, source, output: str, key=None) -> dict[str, int]:
    """Write every clean table and its quarantine under ``output``; return the rows written."""
    t = tables(spark, source)
    counts = {}
    for name, (clean, bad, base) in {
        "contratos_a": contracts_a(t), "telefones_a": phones_a(t), "contratos_b": contracts_b(t),
        "prestacoes_b": instalments_b(t), "mensagens": messages_clean(spark, t, key),
    }.items():
        counts[name], counts[f"{name}_quarentena"] = _write_pair(
            clean, bad, base, f"{output}/{name}", f"{output}/quarentena/{name}")
    phones, emails, bad, rows = contacts_b(t)
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        counts["telefones_b"] = write_table(phones, f"{output}/telefones_b")
        counts["emails_b"] = write_table(emails, f"{output}/emails_b")
        counts["contatos_b_quarentena"] = write_table(bad, f"{output}/quarentena/contatos_b")
    finally:
        rows.unpersist()
    # Each day's events meet in few files; a large day is still split over several.
    counts["eventos"] = write_partitioned_days(contact_events(t).hint("rebalance", "dia"), f"{output}/eventos")
    return counts
