"""Voice-dialer (IVR) layouts.

Each layout lists contracts with their phones spread over fixed slot columns.
Phones are ranked per owner once (per contract in schema B, per person in
schema A), limited to the slot count per map task before the shuffle, and
pivoted to slots with an array of at most ``n`` entries per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import dpd_between, days_since, full_phone, money_br, parse_decimal_br, tax_id_key
from arrears.operators.joins import exclude_blocked, phones_of
from arrears.operators.ranking import asc, desc, to_slots, top1, top_n, top_n_distinct
from arrears.operators.select import conform_layout
from arrears.plans.contacts import emails_by_person
from arrears.settings import run_date
from arrears.sources.tables import tables


def ivr_locator(spark: SparkSession, source, c1: str = "", c2: str = "", c3: str = "", n: int = 10) -> DataFrame:
    """One row per active contract in portfolios 74 and 75 with up to ten active phones."""
    t = tables(spark, source)
    contracts = t.cadcontrato.filter((F.col("ativo") == 1) & F.col("cd_banco").isin(74, 75)).select(
        "cd_contrato", "contrato", "cpf", "nome", "cd_banco")
    phones = t.cadcontato.filter(
        (F.col("canal") == "FONE") & (F.col("ativo") == 1) & F.col("ddd").isNotNull() & F.col("numero").isNotNull()
    ).select("cd_contrato", full_phone("ddd", "numero").alias("telefone"), "dt_ult_cpc")
    phones = phones.join(contracts.select("cd_contrato"), "cd_contrato", "left_semi")
    ranked = top_n_distinct(phones, ["cd_contrato"], "telefone", [desc(F.max("dt_ult_cpc"))], n)
    names = [f"dddtelefone{i}" for i in range(1, n + 1)]
    slots = to_slots(ranked, ["cd_contrato"], "telefone", n, names)
    return contracts.join(slots, "cd_contrato", "inner").select(
        "cd_contrato", "contrato", "cpf", "nome", "cd_banco", *names,
        F.lit(c1).alias("constante_1"), F.lit(c2).alias("constante_2"), F.lit(c3).alias("constante_3"),
    )


def dialer_phones(contracts: DataFrame, phones: DataFrame, blocklist: DataFrame, n: int) -> DataFrame:
    """Per person of ``contracts``: unblocked phones of at least 11 characters, ranked by
    latest contact then value, cleaned to digits (at least 11), first of repeats, top ``n``.

    Returns (cpf_key, rank, telefone) with gap-free ranks.
    """
    cand = phones.filter(F.length(full_phone("ddd", "numero")) >= 11).select(
        "cpf", "ddd", "numero", "data_ult_cpc")
    cand = phones_of(cand, contracts.select(tax_id_key("cpf").alias("cpf_key")))
    cand = exclude_blocked(cand, blocklist).select(
        tax_id_key("cpf").alias("cpf_key"), full_phone("ddd", "numero").alias("fone"), "data_ult_cpc")
    per_value = cand.groupBy("cpf_key", "fone").agg(F.max("data_ult_cpc").alias("cpc"))
    cleaned = per_value.select(
        "cpf_key", "fone", "cpc", F.regexp_replace("fone", "[^0-9]", "").alias("telefone")
    ).filter(F.length("telefone") >= 11)
    # The first occurrence of a cleaned number keeps the best position of its raw forms.
    first = top1(cleaned, ["cpf_key", "telefone"], [desc("cpc"), asc("fone")])
    return top_n(first, ["cpf_key"], [desc("cpc"), asc("fone")], n).select("cpf_key", "rank", "telefone")


def _with_slots(contracts: DataFrame, ranked: DataFrame, n: int) -> tuple[DataFrame, list[str]]:
    names = [f"telefone_{i:02d}" for i in range(1, n + 1)]
    slots = to_slots(ranked, ["cpf_key"], "telefone", n, names, pad="")
    keyed = contracts.withColumn("cpf_key", tax_id_key("cpf"))
    return keyed.join(slots, "cpf_key", "inner").drop("cpf_key"), names


def ivr_message(spark: SparkSession, source, as_of=None, n: int = 10) -> DataFrame:
    """Portfolios 110 and 115 at 7-90 days past due, up to ten unblocked phones, one row per
    contract number (110 before 115, then the smallest id)."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(
        F.col("id_carteira").isin(110, 115) & (F.col("status") == 0) & dpd_between("prim_venc_original", d, 7, 90)
    ).select("num_contrato", "id_contr", "cpf", "nome", "id_carteira",
             days_since("prim_venc_original", d).alias("dias_atraso"))
    ranked = dialer_phones(contracts, t.telefone, t.telefone_bloqueado, n)
    rows, names = _with_slots(contracts, ranked, n)
    # One row per contract number: portfolio 110 before 115, then the smallest id.
    first = F.when(F.col("id_carteira") == 110, 0).otherwise(1)
    chosen = top1(rows.withColumn("_prioridade", first), ["num_contrato"], [asc("_prioridade"), asc("id_contr")])
    return chosen.select(
        "num_contrato", "id_contr", "cpf", "nome", L.decode("id_carteira", L.PORTFOLIO_A).alias("carteira"),
        "dias_atraso", *names,
    )


def ivr_negotiator(spark: SparkSession, source, as_of=None, c1: str = "", c2: str = "", n: int = 15) -> DataFrame:
    """Portfolio 110 at 1-30 days past due: fifteen unblocked phone slots, the person's e-mail,
    the run date and the formatted balance."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(
        (F.col("id_carteira") == 110) & (F.col("status") == 0) & dpd_between("prim_venc_original", d, 1, 30)
    ).select("id_contr", "num_contrato", "cpf", "nome", days_since("prim_venc_original", d).alias("dias_atraso"),
             "saldo_att")
    ranked = dialer_phones(contracts, t.telefone, t.telefone_bloqueado, n)
    rows, names = _with_slots(contracts, ranked, n)
    # E-mails only for the persons of the eligible contracts (a superset of the rows), so the
    # phone ranking above is planned once.
    persons = contracts.select(tax_id_key("cpf").alias("cpf_key")).distinct()
    emails = emails_by_person(t.contrato).withColumnRenamed("cpf", "cpf_key").join(persons, "cpf_key", "left_semi")
    rows = rows.withColumn("cpf_key", tax_id_key("cpf")).join(emails.select("cpf_key", "email"), "cpf_key", "left")
    wild = {f"coringa_{i}": "" for i in (5, 7, 8, 9, 10)}
    layout = ["id_contr", "num_contrato", "cpf", "nome", "dias_atraso", *names,
              ("coringa_1", F.lit(c1)), ("coringa_2", F.lit(c2)),
              ("coringa_3", F.coalesce(F.col("email"), F.lit(""))),
              ("coringa_4", F.lit(d.strftime("%d/%m/%Y"))), "coringa_5",
              ("coringa_6", F.coalesce(money_br(parse_decimal_br("saldo_att")), F.lit(""))),
              "coringa_7", "coringa_8", "coringa_9", "coringa_10"]
    return conform_layout(rows, layout, constants=wild, fill="")
