"""Everything known of a person across both schemas and messaging, by tax id.

The history of a person is put together from contact events, messages, agreements and payments.
Each source drops its repeats under its own id first, where no person is large; the tax id is joined
afterwards. Reports on contact pressure and reach count per person and day before anything else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions.columns import digits_only, full_phone, padded_tax_id, trim_ws
from arrears.functions.crypto import decrypt_text
from arrears.operators.graph import connected_groups, star_links
from arrears.operators.ranking import asc, rank_within
from arrears.plans.messages import resolve_key
from arrears.settings import scratch_path
from arrears.sources.sinks import write_partitioned_days
from arrears.sources.staging import staged
from arrears.sources.tables import tables

EVENT_A, EVENT_B, MESSAGE = "EVENTO_A", "EVENTO_B", "MENSAGEM"
AGREEMENT_A, AGREEMENT_B = "ACORDO_A", "ACORDO_B"
PAYMENT_A, PAYMENT_B = "PAGAMENTO_A", "PAGAMENTO_B"


def _owned(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """``rows`` with the tax id (cpf) of their contract ``_contract``; those of unknown persons are left out."""
    return rows.join(owners.where(F.col("cpf").isNotNull()), "_contract").drop("_contract")


def owners_a(t) -> DataFrame:
    return t.contrato.select(F.col("id_contr").alias("_contract"), padded_tax_id("cpf").alias("cpf"))


def owners_b(t) -> DataFrame:
    return t.cadcontrato.select(F.col("cd_contrato").alias("_contract"), padded_tax_id("cpf").alias("cpf"))


def _rows(df: DataFrame, kind: str, moment, row_id: str, *, contract: str | Column = "_contract", code: Column | None = None) -> DataFrame:
    moment = F.col(moment) if isinstance(moment, str) else moment
    return df.where(moment.isNotNull()).select(
        F.col(contract).alias("_contract"), moment.cast("timestamp_ntz").alias("momento"), F.lit(kind).alias("tipo"),
        F.col(row_id).alias("id"), (code if code is not None else F.lit(None)).cast("int").alias("codigo"),
    )


def contacts(t, key: Column) -> DataFrame:
    """Every contact event of both schemas and every sent message once: cpf, momento, tipo, id, codigo."""
    a = _rows(t.historico, EVENT_A, "data", "id_contr", contract="id_contr", code=F.col("codigo")).distinct()
    b = _rows(t.cadacionamento, EVENT_B, "data_hora", "cd_contrato", contract="cd_contrato", code=F.col("cd_evento")).distinct()
    sent = t.mensagem.withColumn("cpf", padded_tax_id(decrypt_text("cpf_cnpj_receiver", key))).where("cpf is not null")
    sent = sent.where("sent_date is not null").select(
        F.col("sent_date").alias("momento"), F.lit(MESSAGE).alias("tipo"), F.col("id_message").alias("id"),
        F.lit(None).cast("int").alias("codigo"), "cpf")
    return reduce(DataFrame.unionByName, [_owned(a, owners_a(t)), _owned(b, owners_b(t)), sent])


def agreements(t) -> DataFrame:
    """Every agreement of both schemas under its tax id, at the time it was made."""
    a = _rows(t.acordo, AGREEMENT_A, "dt_acordo", "id_acordo", contract="id_contr").distinct()
    made = t.cadacordoparcela.select("cd_acordo", "dt_acordo").distinct().join(t.cadacordo.select("cd_acordo", "cd_contrato"), "cd_acordo")
    b = _rows(made, AGREEMENT_B, "dt_acordo", "cd_acordo", contract="cd_contrato")
    return _owned(a, owners_a(t)).unionByName(_owned(b, owners_b(t)))


def payments(t) -> DataFrame:
    """Every payment day of an agreement (schema A) and every paid instalment (schema B) under its tax id."""
    paid = t.acordo.select("id_acordo", "id_contr", F.explode(F.array_distinct("datas_pagamento")).alias("dia"))
    a = _rows(paid, PAYMENT_A, "dia", "id_acordo", contract="id_contr")
    paid = t.cadacordoparcela.join(t.cadacordo.select("cd_acordo", "cd_contrato"), "cd_acordo")
    b = _rows(paid, PAYMENT_B, "data_pagamento", "id_parcela_acordo", contract="cd_contrato")
    return _owned(a, owners_a(t)).unionByName(_owned(b, owners_b(t)))


def debtor_timeline(spark: SparkSession, source, key=None) -> DataFrame:
    """Each person's contacts, agreements and payments in time order, numbered from 1.

    Rows are numbered over ranges of (person, time), so a person with millions of rows spreads over several tasks.
    """
    t = tables(spark, source)
    rows = reduce(DataFrame.unionByName, [contacts(t, resolve_key(spark, key)), agreements(t), payments(t)])
    order = [asc("momento"), asc("tipo"), asc("id"), asc("codigo")]
    return rank_within(rows, ["cpf"], order, "ordem").select("cpf", "ordem", "momento", "tipo", "id", "codigo")


def contact_pressure(spark: SparkSession, source, key=None, dias: int = 7) -> DataFrame:
    """Per person the contacts of all channels, and the ``dias`` calendar days in a row that had most of them.

    Contacts are counted per person and day first, so the moving sum meets one row per day, however busy a day was.
    ``fim_pico`` is the earliest day on which such a busiest span ends.
    """
    if dias < 1:
        raise ValueError("dias must be 1 or more")
    t = tables(spark, source)
    daily = contacts(t, resolve_key(spark, key)).groupBy("cpf", F.to_date("momento").alias("dia")).agg(F.count("*").alias("n"))
    span = Window.partitionBy("cpf").orderBy(F.unix_date("dia")).rangeBetween(1 - dias, 0)
    daily = daily.withColumn("no_periodo", F.sum("n").over(span))
    busiest = F.min(F.struct((-F.col("no_periodo")).alias("n"), "dia"))
    people = daily.groupBy("cpf").agg(F.sum("n").alias("contatos"), F.count("*").alias("dias_contato"), busiest.alias("_p"))
    return people.select("cpf", "contatos", "dias_contato", (-F.col("_p.n")).alias("pico"), F.col("_p.dia").alias("fim_pico"))


ALL_CHANNELS = "TODOS"
# Size of a sketch as a power of two; the usual error of a count is 0.8 %.
SKETCH_BITS = 14


def reach_summaries(contact_rows: DataFrame) -> DataFrame:
    """One small summary of the persons reached per channel and day (canal, dia, resumo), and one over all channels."""
    people = contact_rows.select(F.col("tipo").alias("canal"), F.to_date("momento").alias("dia"), "cpf")
    daily = people.groupBy("canal", "dia").agg(F.hll_sketch_agg("cpf", SKETCH_BITS).alias("resumo"))
    both = daily.withColumn("canal", F.explode(F.array("canal", F.lit(ALL_CHANNELS))))
    return both.groupBy("canal", "dia").agg(F.hll_union_agg("resumo").alias("resumo"))


def store_reach(spark: SparkSession, source, path: str, key=None, start=None, end=None) -> int:
    """Write the summaries of the days ``start..end`` (all when None) under ``path``; only these days are replaced."""
    rows = contacts(tables(spark, source), resolve_key(spark, key))
    if start is not None:
        rows = rows.where(F.to_date("momento") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.to_date("momento") <= F.lit(end))
    return write_partitioned_days(reach_summaries(rows), path)


def reach_of(summaries: DataFrame, periods=(1, 7, 30)) -> DataFrame:
    """Distinct persons reached in the days up to each day, from stored summaries alone.

    There is one summary per channel and day, so these windows are as small as a calendar.
    """
    by_day = Window.partitionBy("canal").orderBy(F.unix_date("dia"))
    reached = [
        F.hll_sketch_estimate(F.hll_union_agg("resumo").over(by_day.rangeBetween(1 - days, 0))).cast("double").alias(f"pessoas_{days}")
        for days in periods
    ]
    return summaries.select("canal", "dia", *reached)


def contact_reach(spark: SparkSession, source, key=None, path: str | None = None) -> DataFrame:
    """Persons contacted by each channel and by all in the 1, 7 and 30 days up to any day, within a few per cent.

    The daily summaries go to ``path`` (a scratch folder when None), and the report is read from there.
    """
    path = path or scratch_path(spark, "reach")
    store_reach(spark, source, path, key)
    return reach_of(spark.read.schema("canal string, resumo binary, dia date").parquet(path))


def contact_values(t) -> DataFrame:
    """The phones and e-mails of every person in both schemas, each once: cpf, valor."""
    phone = digits_only(full_phone("ddd", "numero"))
    phone = F.when(F.col("ddd").isNotNull() & F.col("numero").isNotNull() & F.length(phone).isin(10, 11), phone)

    def address(column: str) -> Column:
        return F.when(F.col(column).contains("@"), F.lower(trim_ws(column)))

    of_b = t.cadcontato.select(
        F.col("cd_contrato").alias("_contract"),
        F.when(F.col("canal") == "FONE", phone).when(F.col("canal") == "EMAIL", address("endereco")).alias("valor"),
    ).where("valor is not null").distinct()
    found = [
        t.telefone.select(padded_tax_id("cpf").alias("cpf"), phone.alias("valor")),
        t.contrato.select(padded_tax_id("cpf").alias("cpf"), address("email").alias("valor")),
        _owned(of_b, owners_b(t)).select("cpf", "valor"),
    ]
    return reduce(DataFrame.union, found).where("cpf is not null and valor is not null").distinct()


def linked_debtors(spark: SparkSession, source) -> DataFrame:
    """Persons who share a phone or e-mail, directly or through others, under the smallest tax id of their group.

    A person who shares nothing is a group of one. ``contatos_comuns`` counts a person's values that another person
    has too.
    """
    t = tables(spark, source)
    people = reduce(DataFrame.union, [df.select(padded_tax_id("cpf").alias("cpf")) for df in (t.contrato, t.telefone, t.cadcontrato)])
    people = people.where("cpf is not null").distinct()
    values = staged(contact_values(t), "contact-values")
    shared = values.join(values.groupBy("valor").agg(F.count("*").alias("n")).where("n > 1").select("valor"), "valor", "left_semi")
    groups = connected_groups(star_links(shared, "cpf", "valor")).withColumnsRenamed({"member": "cpf", "group": "grupo"})
    people = people.join(groups, "cpf", "left").withColumn("grupo", F.coalesce("grupo", "cpf"))
    sizes = people.groupBy("grupo").agg(F.count("*").alias("pessoas"))
    common = shared.groupBy("cpf").agg(F.count("*").alias("contatos_comuns"))
    return people.join(sizes, "grupo").join(common, "cpf", "left").select(
        "cpf", "grupo", "pessoas", F.coalesce("contatos_comuns", F.lit(0)).cast("long").alias("contatos_comuns"))
