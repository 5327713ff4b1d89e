"""Portfolio analytics for collection management.

Reports a collection team reads to steer its operation:

* ``agreement_outcomes``: how agreements made in each month ended (paid off,
  broken, still running), per portfolio, with the money they carry.
* ``aging_roll_rates``: how schema-B contracts moved between aging bands from
  one date to another, with days past due recomputed as of each date from
  the instalments' due and payment dates.
* ``contact_hour_profile``: when contact attempts and right-party contacts
  happen, per portfolio, weekday and hour, to plan dialer windows.
* ``contact_coverage``: how many contracts in stock can be reached, and how,
  per schema and portfolio.
* ``skip_trace_candidates``: debtors of schema A with no usable phone of their
  own, and the phones schema B knows for the same tax id.
* ``collector_productivity``: agreements each employee made per day, their
  value, and how they have ended since.

All are aggregates: events are folded per contract (partial aggregation on
the map side, so a contract holding a large share of the events is reduced
before any shuffle) and only then joined to the contract attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import date_lit, full_phone, tax_id_key, trim_ws, valid_phone, weekday_pt, within_days
from arrears.operators.joins import exclude_blocked
from arrears.operators.select import contactable
from arrears.plans.aging import UNPAID
from arrears.plans.maintenance import CPC_CLASSES
from arrears.settings import run_date, to_date
from arrears.sources.tables import tables

# Agreement status codes grouped by how the agreement ended.
OUTCOME_PAID = (7, 8)
OUTCOME_BROKEN = (4, 5, 6)
OUTCOME_RUNNING = (0,)
OUTCOME_PROPOSED = (1, 3)  # pre-agreements and proposals
OUTCOME_REPLACED = (2,)

NO_OPEN_INSTALMENT = "SEM PARCELA ABERTA"


def outcome(status) -> F.Column:
    """QUITADO (paid off), QUEBRADO (cancelled or invalid), EM ANDAMENTO (running), PROPOSTO (not
    yet agreed), REFEITO (replaced by another), else INDEFINIDO."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isin(*OUTCOME_PAID), "QUITADO")
        .when(s.isin(*OUTCOME_BROKEN), "QUEBRADO")
        .when(s.isin(*OUTCOME_RUNNING), "EM ANDAMENTO")
        .when(s.isin(*OUTCOME_PROPOSED), "PROPOSTO")
        .when(s.isin(*OUTCOME_REPLACED), "REFEITO")
        .otherwise(L.UNDEFINED)
    )


def agreement_outcomes(spark: SparkSession, source) -> DataFrame:
    """Per portfolio, agreement month and outcome: agreements, contracts and total value."""
    t = tables(spark, source)
    return (
        t.acordo.select(
            L.decode("id_carteira", L.PORTFOLIO_A).alias("carteira"), "id_carteira",
            F.trunc(F.to_date("dt_acordo"), "month").alias("mes"), outcome("status").alias("desfecho"),
            "id_contr", "total",
        )
        .groupBy("id_carteira", "carteira", "mes", "desfecho")
        .agg(
            F.count(F.lit(1)).alias("acordos"),
            F.count_distinct("id_contr").alias("contratos"),
            F.sum("total").cast("decimal(38,2)").alias("valor_total"),
        )
    )


def aging_roll_rates(spark: SparkSession, source, start=None, end=None) -> DataFrame:
    """Schema-B contracts (portfolios 73-75) counted by aging band on ``start`` and on ``end``.

    ``end`` defaults to the run date and ``start`` to 30 days before it.
    Contracts with nothing open on a date fall in SEM PARCELA ABERTA.
    """
    t = tables(spark, source)
    d2 = to_date(end) if end is not None else run_date(spark)
    d1 = to_date(start) if start is not None else d2 - dt.timedelta(days=30)
    contracts = t.cadcontrato.filter(F.col("cd_banco").isin(73, 74, 75)).select("cd_contrato", "cd_banco")
    # Both dates' oldest open instalment in one pass: a conditional minimum per date.
    def open_on(day: dt.date) -> F.Column:
        return (F.col("data_pagamento") == date_lit(UNPAID)) | (F.col("data_pagamento") > date_lit(day))

    oldest = t.cadprestacao.filter(F.col("data_vencimento").isNotNull()).groupBy("cd_contrato").agg(
        F.min(F.when(open_on(d1), F.col("data_vencimento"))).alias("_v1"),
        F.min(F.when(open_on(d2), F.col("data_vencimento"))).alias("_v2"),
    ).select("cd_contrato", F.datediff(date_lit(d1), F.col("_v1")).alias("_d1"),
             F.datediff(date_lit(d2), F.col("_v2")).alias("_d2"))
    banded = contracts.join(oldest, "cd_contrato", "left").select(
        "cd_banco",
        F.coalesce(L.ladder_b("_d1", "cd_banco"), F.lit(NO_OPEN_INSTALMENT)).alias("faixa_inicio"),
        F.coalesce(L.ladder_b("_d2", "cd_banco"), F.lit(NO_OPEN_INSTALMENT)).alias("faixa_fim"),
    )
    return banded.groupBy("cd_banco", "faixa_inicio", "faixa_fim").agg(F.count(F.lit(1)).alias("contratos")).select(
        "cd_banco", F.lit(d1).alias("inicio"), F.lit(d2).alias("fim"), "faixa_inicio", "faixa_fim", "contratos")


def contact_hour_profile(spark: SparkSession, source, cpc_classes=CPC_CLASSES) -> DataFrame:
    """Per schema-A portfolio, weekday and hour: distinct contact events, right-party contacts
    (events of ``cpc_classes``) and contracts reached by one."""
    t = tables(spark, source)
    events = t.historico.distinct().select(
        "id_contr", weekday_pt("data").alias("dia_semana"), F.hour("data").alias("hora"),
        F.col("classe").isin(list(cpc_classes)).alias("_cpc"),
    )
    per_contract = events.groupBy("id_contr", "dia_semana", "hora").agg(
        F.count(F.lit(1)).alias("_eventos"), F.count_if(F.coalesce("_cpc", F.lit(False))).alias("_cpc"))
    contracts = t.contrato.select("id_contr", "id_carteira")
    return (
        per_contract.join(contracts, "id_contr", "inner")
        .groupBy("id_carteira", "dia_semana", "hora")
        .agg(
            F.sum("_eventos").alias("eventos"),
            F.sum("_cpc").alias("cpc"),
            F.count_if(F.col("_cpc") > 0).alias("contratos"),
        )
        .select(L.decode("id_carteira", L.PORTFOLIO_A).alias("carteira"), "id_carteira", "dia_semana", "hora",
                "eventos", "cpc", "contratos")
    )


COVERAGE_COLUMNS = ["com_telefone", "com_movel_confirmado", "com_cpc_30d", "com_email"]


def _coverage(contracts: DataFrame, key: str, flags: DataFrame, schema: str, portfolio: str) -> DataFrame:
    """Count contracts per portfolio by the reach flags of their key (person or contract)."""
    joined = contracts.join(flags, key, "left").select(
        portfolio, *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in COVERAGE_COLUMNS])
    no_contact = ~F.col("com_telefone") & ~F.col("com_email")
    return joined.groupBy(portfolio).agg(
        F.count(F.lit(1)).alias("contratos"),
        *[F.count_if(c).alias(c) for c in COVERAGE_COLUMNS],
        F.count_if(no_contact).alias("sem_contato"),
    ).select(F.lit(schema).alias("esquema"), F.col(portfolio).alias("carteira"), "contratos", *COVERAGE_COLUMNS,
             "sem_contato")


def contact_coverage(spark: SparkSession, source, as_of=None, days: int = 30) -> DataFrame:
    """Contracts in stock per schema and portfolio, and how many can be reached.

    Schema A (contracts not returned, phones by person): any phone with both
    parts, a confirmed unblocked mobile, a right-party contact in the last
    ``days`` days, an e-mail. Schema B (active contracts, contacts by
    contract): any phone with both parts, an active good confirmed mobile, a
    right-party contact in the window, an e-mail address. ``sem_contato``
    counts contracts with neither phone nor e-mail. Contacts are folded to one
    row of flags per person or contract before they meet the contracts.
    """
    t = tables(spark, source)
    d = run_date(spark, as_of)
    recent = F.coalesce(within_days("data_ult_cpc", d, -(days - 1), 0), F.lit(False))
    phones_a = t.telefone.select("cpf", "ddd", "numero", "status", "data_ult_cpc")
    mobiles_a = exclude_blocked(
        phones_a.filter((F.col("status") == 0) & valid_phone("ddd", "numero", "mobile")), t.telefone_bloqueado
    ).select(tax_id_key("cpf").alias("cpf_key"), F.lit(True).alias("_m"))
    flags_a = (
        phones_a.select(
            tax_id_key("cpf").alias("cpf_key"), full_phone("ddd", "numero").isNotNull().alias("_t"), recent.alias("_c"),
            F.lit(False).alias("_m"))
        .unionByName(mobiles_a.select("cpf_key", F.lit(False).alias("_t"), F.lit(False).alias("_c"), "_m"))
        .filter(F.col("cpf_key").isNotNull())
        .groupBy("cpf_key")
        .agg(F.bool_or("_t").alias("com_telefone"), F.bool_or("_m").alias("com_movel_confirmado"),
             F.bool_or("_c").alias("com_cpc_30d"))
    )
    contracts_a = t.contrato.filter(F.col("status").isNotNull() & (F.col("status") != 8)).select(
        "id_carteira", tax_id_key("cpf").alias("cpf_key"),
        F.coalesce(trim_ws("email") != "", F.lit(False)).alias("com_email"))
    a = _coverage(contracts_a, "cpf_key", flags_a, "A", "id_carteira")

    contacts = t.cadcontato
    recent_b = F.coalesce(within_days("dt_ult_cpc", d, -(days - 1), 0), F.lit(False))
    good_mobile = contactable(contacts, "FONE", confirmed=(1,), mobile=True).select(
        "cd_contrato", F.lit(True).alias("_m"))
    flags_b = (
        contacts.select(
            "cd_contrato",
            ((F.col("canal") == "FONE") & full_phone("ddd", "numero").isNotNull()).alias("_t"),
            ((F.col("canal") == "FONE") & recent_b).alias("_c"),
            ((F.col("canal") == "EMAIL") & F.coalesce(trim_ws("endereco") != "", F.lit(False))).alias("_e"),
            F.lit(False).alias("_m"))
        .unionByName(good_mobile.select("cd_contrato", F.lit(False).alias("_t"), F.lit(False).alias("_c"),
                                        F.lit(False).alias("_e"), "_m"))
        .groupBy("cd_contrato")
        .agg(F.bool_or("_t").alias("com_telefone"), F.bool_or("_m").alias("com_movel_confirmado"),
             F.bool_or("_c").alias("com_cpc_30d"), F.bool_or("_e").alias("com_email"))
    )
    contracts_b = t.cadcontrato.filter((F.col("ativo") == 1) & F.col("cd_banco").isin(73, 74, 75)).select(
        "cd_contrato", F.col("cd_banco"))
    b = _coverage(contracts_b, "cd_contrato", flags_b, "B", "cd_banco")
    return a.unionByName(b)


def skip_trace_candidates(spark: SparkSession, source) -> DataFrame:
    """Persons with schema-A contracts in stock and no usable schema-A phone, paired with
    each phone schema B holds for the same tax id.

    Usable means both phone parts, status other than invalid (2) and no block
    under the owner. Schema-B phones are active, good contact points of any
    contract of the person. One row per (person, phone) with the person's
    schema-A contracts in stock, the schema-B contracts carrying the phone and
    its latest right-party contact.
    """
    t = tables(spark, source)
    stock = t.contrato.filter(F.col("status").isNotNull() & (F.col("status") != 8)).select(
        tax_id_key("cpf").alias("cpf")).filter(F.col("cpf").isNotNull())
    per_person = stock.groupBy("cpf").agg(F.count(F.lit(1)).alias("contratos_a"))
    usable = exclude_blocked(
        t.telefone.filter(F.col("ddd").isNotNull() & F.col("numero").isNotNull()
                          & F.coalesce(F.col("status") != 2, F.lit(True))),
        t.telefone_bloqueado,
    ).select(tax_id_key("cpf").alias("cpf"))
    unreachable = per_person.join(usable, "cpf", "left_anti")
    owners = t.cadcontrato.select("cd_contrato", tax_id_key("cpf").alias("cpf")).filter(F.col("cpf").isNotNull())
    phones_b = contactable(t.cadcontato, "FONE").select(
        "cd_contrato", full_phone("ddd", "numero").alias("telefone"), "dt_ult_cpc")
    # One join with the unreachable persons; their contract count rides along as a grouping key.
    found = (
        phones_b.join(owners, "cd_contrato", "inner")
        .join(unreachable, "cpf", "inner")
        .groupBy("cpf", "telefone", "contratos_a")
        .agg(F.count_distinct("cd_contrato").alias("contratos_b"), F.max("dt_ult_cpc").alias("ultimo_cpc"))
    )
    return found.select("cpf", "telefone", "contratos_a", "contratos_b", "ultimo_cpc")


def collector_productivity(spark: SparkSession, source) -> DataFrame:
    """Per employee and agreement day: agreements made, their value, and how many have since
    been paid off, broken or are still running. Employee 9999 is the indirect channel."""
    t = tables(spark, source)
    rows = t.acordo.filter(F.col("dt_acordo").isNotNull()).select(
        "id_funcionario", F.to_date("dt_acordo").alias("dia"), "total", outcome("status").alias("_d"))
    return rows.groupBy("id_funcionario", "dia").agg(
        F.count(F.lit(1)).alias("acordos"),
        F.sum("total").cast("decimal(38,2)").alias("valor_total"),
        F.count_if(F.col("_d") == "QUITADO").alias("quitados"),
        F.count_if(F.col("_d") == "QUEBRADO").alias("quebrados"),
        F.count_if(F.col("_d") == "EM ANDAMENTO").alias("em_andamento"),
    ).select("id_funcionario", (F.col("id_funcionario") == 9999).alias("indireto"), "dia", "acordos",
             "valor_total", "quitados", "quebrados", "em_andamento")
