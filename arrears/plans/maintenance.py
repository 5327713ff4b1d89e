"""Table maintenance: merging contact events into phone last-contact times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.settings import output_dir
from arrears.sources import versions
from arrears.sources.staging import staged
from arrears.sources.tables import tables

# Event classes that count as a right-party contact.
CPC_CLASSES = (9, 11, 18)


def merge_last_cpc(phones: DataFrame, events: DataFrame, cpc_classes=CPC_CLASSES) -> DataFrame:
    """Each phone's last right-party contact: the later of its stored time and its events'.

    Events are folded to one row per phone (a partial aggregate) before the join.
    """
    latest = (
        events.filter(F.col("classe").isin(list(cpc_classes)) & F.col("id_tel").isNotNull())
        .groupBy("id_tel")
        .agg(F.max("data").alias("_ev"))
    )
    merged = phones.join(latest, "id_tel", "left")
    value = F.greatest(F.col("data_ult_cpc"), F.col("_ev"))
    return merged.withColumn("_new", value).withColumn("alterado", ~F.col("_new").eqNullSafe(F.col("data_ult_cpc")))


def phone_last_cpc_upsert(spark: SparkSession, source, cpc_classes=CPC_CLASSES, output: str | None = None) -> DataFrame:
    """Merge contact events into the phone table kept at ``output``/telefone, and report each phone's time and whether
    it changed.

    The table starts as the source's own and is then updated in place: readers (``versions.read_current``) see it before
    or after the merge, and a second merge of the same events publishes nothing.
    """
    t = tables(spark, source)
    path = f"{output_dir(spark, output)}/telefone"
    kept = versions.read_current(spark, path)
    merged = staged(merge_last_cpc(t.telefone if kept is None else kept, t.historico, cpc_classes), "merged-phones")
    if kept is None or not merged.where("alterado").isEmpty():
        versions.publish(merged.withColumn("data_ult_cpc", F.col("_new")).select(*t.telefone.columns), path)
    return merged.select("id_tel", F.col("_new").alias("data_ult_cpc"), "alterado")
