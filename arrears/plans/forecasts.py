"""Who will agree and who will break: chances learned from what followed earlier days.

Every feature is what was known on a day. The days before the run date teach the model, each with the outcome of the
weeks after it, all of them over by the run date; then the run date's features are scored. So nothing dated later, and
no column that later events overwrite, can change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.columns import date_lit
from arrears.operators.chances import learned_chance, step_of
from arrears.operators.ranking import assign_batches
from arrears.plans.maintenance import CPC_CLASSES
from arrears.settings import run_date
from arrears.sources.staging import staged
from arrears.sources.tables import tables

# Earlier days that teach, one horizon apart.
PAST_DAYS = 3
# An instalment counts as broken when it is unpaid so many days after its due date.
GRACE_DAYS = 12


def _ranked(scored: DataFrame, score: str, row_id: str) -> DataFrame:
    """``scored`` numbered from 1 by falling score, ties by smallest id, over any number of tasks."""
    order = scored.withColumn("_falling", -F.col(score))
    return assign_batches(order, ["_falling", row_id], 1, batch="_batch", position="ordem").drop("_falling", "_batch")


def _by_day(days: list[dt.date], features) -> Column:
    """One struct of features per day, with the day as its number in ``days``."""
    return F.array(*[F.struct(F.lit(i).alias("dia"), *features(day)) for i, day in enumerate(days)])


def agreement_features(t, days: list[dt.date], horizon: int) -> DataFrame:
    """Per contract placed by a day and per day (dia, its number): what was known, and whether an agreement followed.

    Agreements and events are read once and folded per contract for all days together.
    """
    made = F.to_date("dt_acordo")

    def history(day: dt.date) -> list[Column]:
        until = made <= date_lit(day)
        return [
            F.count_if(until).alias("acordos"), F.datediff(date_lit(day), F.max(F.when(until, made))).alias("desde_acordo"),
            F.coalesce(F.max((made > date_lit(day)) & (made <= date_lit(day + dt.timedelta(days=horizon)))), F.lit(False)).alias("fez"),
        ]

    def reached(day: dt.date) -> list[Column]:
        return [F.count_if((F.to_date("data") <= date_lit(day)) & F.col("classe").isin(*CPC_CLASSES)).alias("cpcs")]

    agreements = t.acordo.groupBy("id_contr").agg(_by_day(days, history).alias("a"))
    events = t.historico.groupBy("id_contr").agg(_by_day(days, reached).alias("e"))
    placed = F.to_date("data_importacao")
    rows = t.contrato.select("id_contr", "id_carteira", placed.alias("colocado")).where(F.col("colocado") <= date_lit(days[0]))
    rows = rows.join(agreements, "id_contr", "left").join(events, "id_contr", "left")
    rows = rows.select("*", F.posexplode(F.array(*map(date_lit, days))).alias("dia", "data")).where("colocado <= data")
    known = F.col("a")[F.col("dia")]
    return rows.select(
        "id_contr", "dia", F.coalesce(known["fez"], F.lit(False)).alias("fez"),
        step_of(F.coalesce(known["acordos"], F.lit(0)), [1, 2, 3, 4, 6, 10]).alias("acordos"),
        step_of(known["desde_acordo"], [8, 15, 31, 61, 121]).alias("desde_acordo"),
        step_of(F.coalesce(F.col("e")[F.col("dia")]["cpcs"], F.lit(0)), [1, 2, 3, 5, 10]).alias("cpcs"),
        step_of(F.datediff("data", "colocado"), [31, 91, 181, 366]).alias("idade"),
    )


def agreement_propensity(spark: SparkSession, source, as_of=None, horizonte: int = 30) -> DataFrame:
    """Every placed schema-A contract by its chance of an agreement in the next ``horizonte`` days, best first."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    days = [d - dt.timedelta(days=horizonte * i) for i in range(PAST_DAYS + 1)]
    rows = staged(agreement_features(t, days, horizonte), "agreement-features")
    chance = learned_chance(rows.where("dia > 0"), ["acordos", "desde_acordo", "cpcs", "idade"], "fez")
    return _ranked(rows.where("dia = 0").select("id_contr", chance.alias("propensao")), "propensao", "id_contr")


def instalment_features(t, days: list[dt.date], horizon: int) -> DataFrame:
    """Per open instalment due within ``horizon`` days of a day, what was known on it, and whether it broke."""
    rows = t.cadacordoparcela.where(F.to_date("dt_acordo") <= date_lit(days[0]))

    def siblings(day: dt.date) -> list[Column]:
        paid = F.coalesce(F.col("data_pagamento") <= date_lit(day), F.lit(False))
        known = F.to_date("dt_acordo") <= date_lit(day)
        return [F.count_if(known & paid).alias("pagas"), F.count_if(known & ~paid & (F.col("data_vencimento") <= date_lit(day))).alias("atrasadas")]

    history = rows.groupBy("cd_acordo").agg(_by_day(days, siblings).alias("h"))
    due = F.datediff("data_vencimento", "data")
    rows = rows.select("*", F.posexplode(F.array(*map(date_lit, days))).alias("dia", "data")).where(due.between(1, horizon))
    rows = rows.where((F.to_date("dt_acordo") <= F.col("data")) & ~F.coalesce(F.col("data_pagamento") <= F.col("data"), F.lit(False)))
    known = F.col("h")[F.col("dia")]
    return rows.join(history, "cd_acordo").select(
        "id_parcela_acordo", "cd_acordo", "data_vencimento", "dia",
        F.coalesce(F.datediff("data_pagamento", "data_vencimento") > GRACE_DAYS, F.lit(True)).alias("quebrou"),
        step_of(F.col("numero_parcela"), [2, 3, 4, 5, 7, 10]).alias("parcela"),
        step_of(known["atrasadas"], [1, 2, 3, 4]).alias("atrasadas"), step_of(known["pagas"], [1, 2, 3, 5]).alias("pagas"),
        step_of(F.datediff("data_vencimento", F.to_date("dt_acordo")), [16, 46, 91, 181]).alias("idade"),
    )


def instalment_break_risk(spark: SparkSession, source, as_of=None, horizonte: int = 30) -> DataFrame:
    """Open schema-B agreement instalments due in the next ``horizonte`` days by their chance to break, worst first."""
    t = tables(spark, source)
    d = run_date(spark, as_of)
    # The last teaching day is early enough for all its instalments to be paid or broken by the run date.
    days = [d] + [d - dt.timedelta(days=GRACE_DAYS + horizonte * i) for i in range(1, PAST_DAYS + 1)]
    rows = staged(instalment_features(t, days, horizonte), "instalment-features")
    chance = learned_chance(rows.where("dia > 0"), ["parcela", "atrasadas", "pagas", "idade"], "quebrou")
    scored = rows.where("dia = 0").select("id_parcela_acordo", "cd_acordo", "data_vencimento", chance.alias("risco"))
    return _ranked(scored, "risco", "id_parcela_acordo")
