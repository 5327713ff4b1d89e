"""Money promised by agreements and money recovered: cash schedules, recovery curves and how agreements end by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import date_lit, safe_divide
from arrears.settings import run_date
from arrears.sources.tables import tables

# An agreement whose open instalment is so many days late counts as broken.
GRACE_DAYS = 12
PAID_OFF_STATUSES = (7, 8)
BROKEN_STATUS = 4
RUNNING_STATUS = 0


def _sum(value, where=None, to: str = "decimal(28,2)"):
    """The sum of a column where a condition holds; 0 over nothing."""
    value = F.col(value) if where is None else F.when(where, F.col(value))
    return F.coalesce(F.sum(value), F.lit(0)).cast(to)


def agreement_receivables_b(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Schema-B agreement instalments by portfolio, agreement status and due week: promised, paid, late and still to come."""
    t = tables(spark, source)
    d = date_lit(run_date(spark, as_of))
    made = F.coalesce(F.to_date("dt_acordo") <= d, F.lit(True))
    rows = t.cadacordoparcela.where(made).join(t.cadacordo.select("cd_acordo", "cd_contrato", "status"), "cd_acordo")
    rows = rows.join(t.cadcontrato.select("cd_contrato", "cd_banco"), "cd_contrato")
    paid = F.coalesce(F.col("data_pagamento") <= d, F.lit(False))
    late = ~paid & F.coalesce(F.col("data_vencimento") < d, F.lit(False))
    week = F.date_trunc("week", "data_vencimento").cast("date").alias("semana")
    return rows.groupBy("cd_banco", "status", week).agg(
        F.count("*").alias("parcelas"), _sum("valor").alias("previsto"), _sum("valor", paid).alias("recebido"),
        _sum("valor", late).alias("vencido"), _sum("valor", ~paid & ~late).alias("a_vencer"))


def agreement_cure_by_band(spark: SparkSession, source, as_of=None) -> DataFrame:
    """How schema-A agreements ended, by portfolio and by the aging band the contract was in when it was made."""
    t = tables(spark, source)
    d = date_lit(run_date(spark, as_of))
    rows = t.acordo.where(F.coalesce(F.to_date("dt_acordo") <= d, F.lit(True))).select("id_contr", "dt_acordo", "status", "venc_parc_aberto")
    rows = rows.join(t.contrato.select("id_contr", "id_carteira", "prim_venc_original"), "id_contr")
    age = F.datediff(F.to_date("dt_acordo"), "prim_venc_original")
    late = F.coalesce(d > F.date_add(F.to_date("venc_parc_aberto"), GRACE_DAYS), F.lit(False))
    status = F.col("status")
    end = (
        F.when(status.isin(*PAID_OFF_STATUSES), "liquidados")
        .when((status == BROKEN_STATUS) | ((status == RUNNING_STATUS) & late), "quebrados")
        .when(status == RUNNING_STATUS, "em_andamento").otherwise("outros")
    )
    rows = rows.select("id_carteira", L.ladder_a(age, "id_carteira").alias("faixa"), end.alias("fim"))
    ends = ("liquidados", "quebrados", "em_andamento", "outros")
    return rows.groupBy("id_carteira", "faixa").agg(
        F.count("*").alias("acordos"), *[F.count_if(F.col("fim") == name).alias(name) for name in ends])


def recovery_curves(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Share of the debt recovered by each month since placement, per schema-A portfolio and month of placement.

    Payments are summed per portfolio, placement month and age before the running total, which therefore meets one row
    per month and never a contract.
    """
    t = tables(spark, source)
    d = date_lit(run_date(spark, as_of))
    placed = t.contrato.select("id_contr", "id_carteira", "principal", F.to_date("data_importacao").alias("colocado"))
    placed = placed.where(F.col("colocado") <= d).withColumn("safra", F.trunc("colocado", "month"))

    def month_of(day):
        return F.months_between(F.trunc(day, "month"), "safra").cast("int")

    sizes = placed.groupBy("id_carteira", "safra").agg(F.count("*").alias("contratos"), _sum("principal").alias("principal"))
    months = sizes.withColumn("mes", F.explode(F.sequence(F.lit(0), month_of(d))))

    paid = t.acordo.select("id_contr", safe_divide("total", "num_parcelas").alias("valor"), F.explode("datas_pagamento").alias("pago"))
    paid = paid.where(F.col("pago") <= d).join(placed, "id_contr").where("pago >= colocado")
    paid = paid.groupBy("id_carteira", "safra", month_of("pago").alias("mes")).agg(F.sum("valor").alias("valor"))
    so_far = Window.partitionBy("id_carteira", "safra").orderBy("mes")
    curve = months.join(paid, ["id_carteira", "safra", "mes"], "left").withColumn(
        "recuperado", F.coalesce(F.sum("valor").over(so_far), F.lit(0)).cast("decimal(32,6)"))
    return curve.select(
        "id_carteira", "safra", "mes", "contratos", "principal", "recuperado",
        F.try_divide(F.col("recuperado").cast("double"), F.col("principal").cast("double")).alias("taxa"))
