"""What contacts achieve: agreements after a campaign's messages, by lot and by wording, and the money they bring in.

A message is answered by an agreement of its receiver within a few days. Agreements are folded to one row per
person and day on which a message would be answered by them, so that each message meets one row at most,
whatever a lot, a person or a day holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import padded_tax_id, safe_divide
from arrears.functions.crypto import decrypt_text
from arrears.operators.ranking import desc, first_by_order
from arrears.plans import persons
from arrears.plans.messages import resolve_key
from arrears.sources.tables import tables

SMS_SERVICE = 1


def campaign_messages(t, key: Column) -> DataFrame:
    """Messages that SMS lots have sent, with the receiver's decrypted tax id (cpf)."""
    lots = t.lote.where(F.col("id_service_type") == SMS_SERVICE).select("id_lot")
    return t.mensagem.where("sent_date is not null").join(lots, "id_lot", "left_semi").withColumn(
        "cpf", padded_tax_id(decrypt_text("cpf_cnpj_receiver", key)))


def answers(agreements: DataFrame, days: int) -> DataFrame:
    """Per person and day of sending (cpf, dia), which agreements answer a message sent on that day.

    An agreement answers messages of the ``days`` times 24 hours before it, both ends included. One made in between
    answers any message of the day (``sempre_*``). One made on the day itself answers messages up to its time
    (``ate_*``), and one ``days`` days later those from its time on (``desde_*``).
    """
    per_day = agreements.groupBy("cpf", "tipo", F.to_date("momento").alias("feito")).agg(
        F.min("momento").alias("primeiro"), F.max("momento").alias("ultimo"))
    sent = per_day.withColumn("antes", F.explode(F.sequence(F.lit(0), F.lit(days))))
    before = F.col("antes")
    parts = []
    for kind, end in ((persons.AGREEMENT_A, "a"), (persons.AGREEMENT_B, "b")):
        of_kind = F.col("tipo") == kind
        parts += [
            F.max(of_kind & before.between(1, days - 1)).alias(f"sempre_{end}"),
            F.max(F.when(of_kind & (before == 0), F.col("ultimo"))).alias(f"ate_{end}"),
            F.min(F.when(of_kind & (before == days), F.col("primeiro"))).alias(f"desde_{end}"),
        ]
    return sent.groupBy("cpf", F.date_sub("feito", before).alias("dia")).agg(*parts)


def responses(messages: DataFrame, groups: list[str], agreements: DataFrame, days: int) -> DataFrame:
    """Messages, debtors and responding debtors per group of messages.

    ``messages`` has the group columns, cpf and sent_date. A group's messages to one person on one day are folded
    before they meet the agreements, then the days of a person, so a lot with most messages is spread by person.
    """
    if days < 1:
        raise ValueError("dias must be 1 or more")
    daily = messages.groupBy(*groups, "cpf", F.to_date("sent_date").alias("dia")).agg(
        F.count("*").alias("n"), F.min("sent_date").alias("primeira"), F.max("sent_date").alias("ultima"))
    met = daily.join(answers(agreements, days), ["cpf", "dia"], "left")
    later = F.make_dt_interval(F.lit(days))

    def answered(end: str) -> Column:
        return F.max(
            F.coalesce(F.col(f"sempre_{end}"), F.lit(False)) | F.coalesce(F.col("primeira") <= F.col(f"ate_{end}"), F.lit(False))
            | F.coalesce(F.col(f"desde_{end}") <= F.col("ultima") + later, F.lit(False)))

    people = met.groupBy(*groups, "cpf").agg(F.sum("n").alias("n"), answered("a").alias("a"), answered("b").alias("b"))
    known = F.col("cpf").isNotNull()
    counts = people.groupBy(*groups).agg(
        F.sum("n").alias("mensagens"), F.count("cpf").alias("devedores"), F.count_if(known & F.col("a")).alias("respondentes_a"),
        F.count_if(known & F.col("b")).alias("respondentes_b"), F.count_if(known & (F.col("a") | F.col("b"))).alias("respondentes"))
    return counts.withColumn("taxa", F.try_divide(F.col("respondentes").cast("double"), F.col("devedores")))


def campaign_response(spark: SparkSession, source, key=None, dias: int = 7) -> DataFrame:
    """Per SMS lot and portfolio, how many of its receivers made an agreement within ``dias`` days of a message."""
    t = tables(spark, source)
    sent = campaign_messages(t, resolve_key(spark, key)).withColumn("carteira", F.col("id_foreign_book_business"))
    return responses(sent, ["id_lot", "carteira"], persons.agreements(t), dias)


NO_CONTACT = "SEM CONTATO"


def payment_values(t) -> DataFrame:
    """The money of every payment (tipo, id, valor): an agreement's instalment value, or the instalment's own."""
    a = t.acordo.select(F.lit(persons.PAYMENT_A).alias("tipo"), F.col("id_acordo").alias("id"), safe_divide("total", "num_parcelas").alias("valor"))
    b = t.cadacordoparcela.select(F.lit(persons.PAYMENT_B).alias("tipo"), F.col("id_parcela_acordo").alias("id"), F.col("valor").cast("decimal(22,6)").alias("valor"))
    return a.unionByName(b)


def payment_attribution(spark: SparkSession, source, key=None, dias: int = 7) -> DataFrame:
    """Payments by the kind and code of the person's last contact in the ``dias`` calendar days before the payment.

    Only the last contact of a person's day can be credited, so contacts are folded to one row per person and day
    and then to one per person and day of payment; each payment meets one row at most.
    """
    if dias < 1:
        raise ValueError("dias must be 1 or more")
    t = tables(spark, source)
    contacts = persons.contacts(t, resolve_key(spark, key)).withColumn("dia", F.to_date("momento"))
    last = [desc("momento"), desc(F.when(F.col("tipo") == persons.MESSAGE, 3).when(F.col("tipo") == persons.EVENT_B, 2).otherwise(1)),
            desc("id"), desc("codigo")]
    columns = ["momento", "tipo", "id", "codigo"]
    daily = contacts.groupBy("cpf", "dia").agg(first_by_order(contacts, last, columns, "c")).select("cpf", "dia", "c.*")
    reach = daily.withColumn("dia", F.explode(F.sequence(F.date_add("dia", 1), F.date_add("dia", dias))))
    credited = reach.groupBy("cpf", "dia").agg(first_by_order(reach, last, columns, "c"))
    credited = credited.select("cpf", "dia", F.col("c.tipo").alias("contato"), F.col("c.codigo").alias("codigo"))

    paid = persons.payments(t).drop("codigo").join(payment_values(t), ["tipo", "id"]).withColumn("dia", F.to_date("momento"))
    per_person = paid.join(credited, ["cpf", "dia"], "left").groupBy(
        F.coalesce("contato", F.lit(NO_CONTACT)).alias("tipo_contato"), "codigo", "cpf",
    ).agg(F.count("*").alias("n"), F.sum("valor").alias("valor"))
    return per_person.groupBy(F.col("tipo_contato").alias("tipo"), "codigo").agg(
        F.sum("n").alias("pagamentos"), F.count("*").alias("pessoas"),
        F.coalesce(F.sum("valor"), F.lit(0)).cast("decimal(32,6)").alias("valor"))


def words_of(text: Column) -> Column:
    """Runs of letters, marks and digits that hold a letter or digit, in lower case."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    return F.filter(runs, lambda w: w.rlike(r"[\p{L}\p{Nd}]"))


def wording_response(spark: SparkSession, source, key=None, dias: int = 7, raridade: int = 100) -> DataFrame:
    """Per wording of the sent texts, how many receivers made an agreement within ``dias`` days.

    A wording is the text without what is special to a debtor: words with digits, words that hardly any message has
    (one only, or fewer than one in ``raridade``), and the first names in the receiver's contracts become '*'.
    """
    t = tables(spark, source)
    k = resolve_key(spark, key)
    sent = campaign_messages(t, k).withColumn("texto", decrypt_text("text", k))
    sent = sent.select("cpf", "sent_date", words_of(F.col("texto")).alias("palavras"))
    readable = sent.where("palavras is not null")
    common = readable.select(F.explode(F.array_distinct("palavras")).alias("palavra")).groupBy("palavra").agg(F.count("*").alias("n"))
    total = readable.agg(F.count("*")).scalar()
    common = common.where((F.col("n") > 1) & (F.col("n") * raridade >= total) & ~F.col("palavra").rlike(r"\p{Nd}"))
    # At most ``raridade`` times the words of a usual message reach the share, so this list stays short.
    common = common.agg(F.collect_set("palavra")).scalar()

    names = reduce(DataFrame.union, [
        c.select(padded_tax_id("cpf").alias("cpf"), F.try_element_at(words_of(F.col("nome")), F.lit(1)).alias("nome")) for c in (t.contrato, t.cadcontrato)])
    names = names.where("cpf is not null and nome is not null").groupBy("cpf").agg(F.collect_set("nome").alias("nomes"))
    marked = sent.join(names, "cpf", "left").withColumn("comuns", common).withColumn("palavras", F.expr("""
        transform(palavras, w -> if(array_contains(comuns, w) and not coalesce(array_contains(nomes, w), false), w, '*'))"""))
    wording = F.expr("array_join(filter(palavras, (w, i) -> i = 0 or w <> '*' or get(palavras, i - 1) <> '*'), ' ')")
    counts = responses(marked.select("cpf", "sent_date", wording.alias("fraseologia")), ["fraseologia"], persons.agreements(t), dias)
    return counts.select("fraseologia", "mensagens", "devedores", "respondentes", "taxa")
