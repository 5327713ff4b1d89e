"""Debtors whom the day's outgoing lists would contact twice, or despite an exclusion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.plans import campaigns, dialer, exclusions, persons, reminders
from arrears.settings import run_date
from arrears.sources.tables import tables

# Every list that leads to a contact, with the schema of its contracts.
LISTS_A = {
    "due_reminders_a": reminders.due_reminders_a, "due_today": reminders.due_today, "broken_agreements": reminders.broken_agreements,
    "whatsapp_batches_late": campaigns.whatsapp_batches_late, "whatsapp_batches_early": campaigns.whatsapp_batches_early,
    "ivr_message": dialer.ivr_message, "ivr_negotiator": dialer.ivr_negotiator,
}
LISTS_B = {
    "due_reminders_b": reminders.due_reminders_b, "whatsapp_contact_base": campaigns.whatsapp_contact_base,
    "payment_sms": campaigns.payment_sms, "payment_whatsapp": campaigns.payment_whatsapp,
    "ivr_locator": lambda spark, source, as_of: dialer.ivr_locator(spark, source),
}


def _listed(spark: SparkSession, source, as_of, lists: dict, contract: str, owners: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per contract on any list: its person (cpf), the names of its lists, and whether it is excluded."""
    rows = [job(spark, source, as_of).select(F.col(contract).alias("_contract"), F.lit(name).alias("lista")) for name, job in lists.items()]
    rows = reduce(DataFrame.unionAll, rows).groupBy("_contract").agg(F.collect_set("lista").alias("listas"))
    rows = rows.join(excluded.distinct().withColumn("excluido", F.lit(True)), "_contract", "left")
    return rows.join(owners.where("cpf is not null"), "_contract").select("cpf", "listas", F.coalesce("excluido", F.lit(False)).alias("excluido"))


def contact_list_conflicts(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Debtors on two or more of the day's lists, or on one although a contract of theirs on it is excluded for the day.

    Contracts are folded to one row each before persons are, with at most the names of all lists, so a debtor with very
    many contracts stays small.
    """
    t = tables(spark, source)
    d = run_date(spark, as_of)
    agreed = exclusions.exclusions_agreements(spark, t, d).select("origem", F.col("id").alias("_contract"))
    contacted = exclusions.exclusions_contacted(spark, t, d).select(F.col("id_contr").alias("_contract"))
    excluded_a = agreed.where("origem = 'A'").select("_contract").union(contacted)
    excluded_b = agreed.where("origem = 'B'").select("_contract")
    rows = _listed(spark, t, d, LISTS_A, "id_contr", persons.owners_a(t), excluded_a).unionAll(
        _listed(spark, t, d, LISTS_B, "cd_contrato", persons.owners_b(t), excluded_b))
    contracts = rows.groupBy("cpf").agg(F.count("*").alias("contratos"), F.max("excluido").alias("excluido"))
    names = rows.select("cpf", F.explode("listas").alias("lista")).groupBy("cpf").agg(F.sort_array(F.collect_set("lista")).alias("listas"))
    return names.join(contracts, "cpf").where("size(listas) > 1 or excluido").select("cpf", "listas", "contratos", "excluido")
