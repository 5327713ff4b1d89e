"""Dialer exclusion feeds and the first-seen ledger.

Accounts with a fresh agreement, payment claim or right-party contact are
taken out of the dialer for the day. Event tables carry hot contracts, so each
existence test is written as filter -> distinct key -> semi join: the distinct
runs as a partial aggregate on the map side and a hot contract collapses to
one row per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import date_lit, exclusion_line, full_phone, tax_id_key, within_days
from arrears.operators.ranking import asc, top1
from arrears.operators.sets import append_sources, union_distinct
from arrears.plans.contacts import keyword_match
from arrears.settings import run_date, scratch_path, to_date
from arrears.sources.ledger import update_first_seen
from arrears.sources.sinks import write_exclusions
from arrears.sources.tables import tables

# Event classes that exclude a schema-A account when dated on the run date.
CLASSES_TODAY = (11, 18, 90, 484, 884, 958, 1238, 1880, 2149)
# Event classes that exclude a schema-A account when dated in the last three days.
CLASSES_RECENT = (11, 18, 484, 958, 1238)
# Schema-B event-name keywords that mean an agreement or a payment claim.
AGREEMENT_KEYWORDS = ("ACORDO", "ALEGA PAGTO")
# Event classes of contacts that exclude a portfolio-140 account for the day.
CONTACTED_CLASSES = (9, 18, 546, 2644)
# Event classes of a wrong or unknown number.
WRONG_NUMBER_CLASSES = (251, 4179)


def persons_reached_on(phones: DataFrame, day: dt.date) -> DataFrame:
    """Distinct digits-only tax ids with a phone whose last right-party contact is on ``day``."""
    return (
        phones.filter(within_days("data_ult_cpc", day, 0, 0))
        .select(tax_id_key("cpf").alias("cpf_key"))
        .filter(F.col("cpf_key").isNotNull())
        .distinct()
    )


def _with_reached_person(contracts: DataFrame, phones: DataFrame, day: dt.date) -> DataFrame:
    """Contracts whose person has a phone reached on ``day``."""
    keyed = contracts.withColumn("cpf_key", tax_id_key("cpf"))
    reached = persons_reached_on(phones, day)
    return keyed.join(reached, "cpf_key", "left_semi").drop("cpf_key")


def agreement_accounts_a(t, d: dt.date) -> DataFrame:
    contracts = t.contrato.filter(
        F.col("id_carteira").between(110, 115) & F.col("status").isNotNull() & (F.col("status") != 8)
    ).select("id_contr", "cpf")
    events = t.historico.filter(
        (within_days("data", d, 0, 0) & F.col("classe").isin(list(CLASSES_TODAY)))
        | (within_days("data", d, -2, 0) & F.col("classe").isin(list(CLASSES_RECENT)))
    ).select("id_contr").distinct()
    hits = _with_reached_person(contracts.join(events, "id_contr", "left_semi"), t.telefone, d)
    return hits.select(F.lit("A").alias("origem"), F.col("id_contr").alias("id"))


def agreement_accounts_b(t, d: dt.date, keywords=AGREEMENT_KEYWORDS) -> DataFrame:
    contracts = t.cadcontrato.filter(F.col("cd_banco").isin(73, 74, 75)).select("cd_contrato")
    named = t.cadacionamento.filter(within_days("data_hora", d, 0, 0) & F.col("evento_nome").isNotNull()).filter(
        keyword_match("evento_nome", list(keywords)).isNotNull()
    ).select("cd_contrato")
    due = t.cadacordo.filter(
        within_days("dt_vencimento", d, -2, 30) & F.col("status").isNotNull() & (F.col("status") != 2)
    ).select("cd_contrato")
    ids = union_distinct(named, due)
    return contracts.join(ids, "cd_contrato", "left_semi").select(
        F.lit("B").alias("origem"), F.col("cd_contrato").alias("id"))


def exclusions_agreements(spark: SparkSession, source, as_of=None, days: int = 0) -> DataFrame:
    """Account exclusion feed from both schemas: fresh agreements and payment claims."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    rows = append_sources(agreement_accounts_a(t, d), agreement_accounts_b(t, d))
    return rows.select("origem", "id", exclusion_line("id", d, "A", "A", days).alias("linha"))


def exclusions_contacted(spark: SparkSession, source, as_of=None, days: int = 0) -> DataFrame:
    """Portfolio-140 accounts reached today with a qualifying contact event."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(
        (F.col("id_carteira") == 140) & F.col("status").isNotNull() & (F.col("status") != 8)
    ).select("id_contr", "cpf")
    events = t.historico.filter(within_days("data", d, 0, 0) & F.col("classe").isin(list(CONTACTED_CLASSES))).select(
        "id_contr").distinct()
    hits = _with_reached_person(contracts.join(events, "id_contr", "left_semi"), t.telefone, d)
    return hits.select("id_contr", exclusion_line("id_contr", d, "A", "A", days).alias("linha"))


def exclusions_wrong_number(spark: SparkSession, source, as_of=None, days: int = 0) -> DataFrame:
    """Phone exclusion feed: numbers reported wrong or unknown in the last three days."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    contracts = t.contrato.filter(
        F.col("id_carteira").isin(110, 111, 113, 114, 115) & F.col("status").isNotNull() & (F.col("status") != 8)
    ).select("id_contr")
    reported = (
        t.historico.filter(within_days("data", d, -2, 0) & F.col("classe").isin(list(WRONG_NUMBER_CLASSES))
                           & F.col("id_tel").isNotNull())
        .select("id_contr", "id_tel")
        .distinct()
    )
    events = reported.join(contracts, "id_contr", "inner").select("id_tel").distinct()
    phones = t.telefone.select("id_tel", full_phone("ddd", "numero").alias("telefone"))
    numbers = events.join(phones, "id_tel", "inner").filter(F.col("telefone").isNotNull()).select("telefone").distinct()
    return numbers.select("telefone", exclusion_line("telefone", d, "A", "V", days).alias("linha"))


def exclusion_feed_lines(spark: SparkSession, source, as_of=None, mode: str = "A", kind: str = "A",
                         days: int = 0) -> DataFrame:
    """Exclusion lines for contracts flagged as blocked."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    return t.contrato.filter(F.col("bloqueio") == "S").select(
        "id_contr", exclusion_line("id_contr", d, mode, kind, days).alias("linha"))


LABELS = {"A": "ID_CONTR", "B": "CD_CONTRATO"}


def first_seen_ledger(spark: SparkSession, source, d1=None, d2=None, days: int = 0) -> DataFrame:
    """The ledger after running the agreement feed for each day from ``d1`` to ``d2``.

    Computed set-wise in one pass over the tables, whatever the number of
    days: every event, contact and agreement is expanded to the run days on
    which it makes the feed list its account, and an id's first day is the
    earliest of those days; its label is schema A's when A listed it that day.
    This equals appending new ids run by run, and rerunning a day changes
    nothing.
    """
    t = tables(spark, source)
    end = to_date(d2) if d2 is not None else run_date(spark)
    start = to_date(d1) if d1 is not None else end - dt.timedelta(days=2)
    if start > end:
        raise ValueError("d1 must not be after d2")
    lo, hi = date_lit(start), date_lit(end)

    def run_days(first_day, span) -> F.Column:
        """The run days ``first_day .. first_day + span`` that fall within d1..d2."""
        every = F.sequence(first_day, F.date_add(first_day, span))
        return F.filter(every, lambda x: (x >= lo) & (x <= hi))

    recent = F.col("classe").isin(list(CLASSES_RECENT))
    counted = F.col("classe").isin(list(CLASSES_TODAY)) | recent
    events_a = (
        t.historico.filter(counted & within_days("data", start, -2, (end - start).days))
        .select("id_contr", F.explode(run_days(F.to_date("data"), F.when(recent, 2).otherwise(0))).alias("dia"))
        .distinct()
    )
    contracts_a = t.contrato.filter(
        F.col("id_carteira").between(110, 115) & F.col("status").isNotNull() & (F.col("status") != 8)
    ).select("id_contr", tax_id_key("cpf").alias("cpf_key"))
    reached = (
        t.telefone.filter(within_days("data_ult_cpc", start, 0, (end - start).days))
        .select(tax_id_key("cpf").alias("cpf_key"), F.to_date("data_ult_cpc").alias("dia"))
        .filter(F.col("cpf_key").isNotNull())
        .distinct()
    )
    listed_a = (
        events_a.join(contracts_a, "id_contr", "inner")
        .join(reached, ["cpf_key", "dia"], "left_semi")
        .select(F.lit("A").alias("origem"), F.col("id_contr").alias("id"), "dia")
    )
    named = t.cadacionamento.filter(
        within_days("data_hora", start, 0, (end - start).days) & F.col("evento_nome").isNotNull()
        & keyword_match("evento_nome", list(AGREEMENT_KEYWORDS)).isNotNull()
    ).select("cd_contrato", F.to_date("data_hora").alias("dia"))
    # An agreement due on v is listed on the run days v-30 .. v+2.
    due = t.cadacordo.filter(
        within_days("dt_vencimento", start, -2, (end - start).days + 30)
        & F.col("status").isNotNull() & (F.col("status") != 2)
    ).select("cd_contrato", F.explode(run_days(F.date_sub(F.to_date("dt_vencimento"), 30), 32)).alias("dia"))
    contracts_b = t.cadcontrato.filter(F.col("cd_banco").isin(73, 74, 75)).select("cd_contrato")
    listed_b = (
        named.unionByName(due).distinct().join(contracts_b, "cd_contrato", "left_semi")
        .select(F.lit("B").alias("origem"), F.col("cd_contrato").alias("id"), "dia")
    )
    first = top1(listed_a.unionByName(listed_b), ["id"], [asc("dia"), asc("origem")])
    label = F.when(F.col("origem") == "A", LABELS["A"]).otherwise(LABELS["B"])
    return first.select("id", label.alias("rotulo"), F.col("dia").alias("primeiro_dia"))


def publish_agreement_feed(spark: SparkSession, source, feed_path: str, ledger_path: str, as_of=None,
                           days: int = 0, run_ts: dt.datetime | None = None) -> tuple[int, DataFrame]:
    """Overwrite the feed (A lines, then B lines) and append never-logged ids to the ledger.

    Both branches are computed and staged before anything is published, so a
    failing source publishes nothing. Returns the feed lines written and the
    ids added to the ledger.
    """
    d = run_date(spark, as_of)
    feed = exclusions_agreements(spark, source, d, days)
    staging = scratch_path(spark, "feed")
    feed.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    # A lines before B lines, each by id: a global sort, written by many tasks in order.
    ordered = staged.orderBy("origem", "id")
    lines = write_exclusions(ordered, feed_path, mode="overwrite")
    batch = staged.select("id", F.when(F.col("origem") == "A", LABELS["A"]).otherwise(LABELS["B"]).alias("rotulo"),
                          "origem")
    when = run_ts or dt.datetime.combine(d, dt.time())
    return lines, update_first_seen(spark, ledger_path, batch, when)
