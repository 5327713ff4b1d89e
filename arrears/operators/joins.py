"""Joins of the collection model.

Phones and blocks hang off the person (digits-only tax id) in schema A and off
the contract in schema B. Children are reduced to one row (or a few) per key
*before* they are joined, so a person or contract with many rows never
multiplies the fact side. Join strategy is left to Catalyst and AQE: small
sides are broadcast by Spark's own size check, larger ones sort-merge joined
with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import datetime as dt

from arrears.functions.columns import full_phone, is_unpaid, tax_id_key, within_days
from arrears.operators.ranking import asc, desc, top1


def with_tax_key(df: DataFrame, col: str = "cpf", name: str = "cpf_key") -> DataFrame:
    return df.withColumn(name, tax_id_key(col))


def join_chain(df: DataFrame, steps: list[tuple[DataFrame, object]], how: str = "inner") -> DataFrame:
    """Join ``df`` with each (frame, on) in turn."""
    for frame, on in steps:
        df = df.join(frame, on, how)
    return df


def attach_attribute(df: DataFrame, attrs: DataFrame, key: str, attr_col: str, attr: str,
                     value_col: str, name: str) -> DataFrame:
    """Left-join one key/value attribute; the attribute filter sits on the right side."""
    right = attrs.filter(F.col(attr_col) == attr).select(key, F.col(value_col).alias(name))
    return df.join(right, key, "left")


def exclude_blocked(phones: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Phones with no block under the same digits-only tax id, area code and number."""
    blocks = (
        blocklist.select(tax_id_key("cpf").alias("_bk"), F.col("ddd").alias("_bd"), F.col("numero").alias("_bn"))
        .dropna()
        .distinct()
    )
    cond = (tax_id_key(phones["cpf"]) == blocks["_bk"]) & (phones["ddd"] == blocks["_bd"]) & (
        phones["numero"] == blocks["_bn"]
    )
    return phones.join(blocks, cond, "left_anti")


def match_blocked(phones: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Every (phone, block row) pair with the same area code and number; tax id not compared."""
    b = blocklist.select(
        F.col("cpf").alias("cpf_bloqueio"),
        F.col("ddd").alias("_bd"),
        F.col("numero").alias("_bn"),
        "observacao",
        "inclusao",
        "origem_cadastro",
    )
    return phones.join(b, (phones["ddd"] == b["_bd"]) & (phones["numero"] == b["_bn"]), "inner").drop("_bd", "_bn")


def phones_of(phones: DataFrame, persons: DataFrame) -> DataFrame:
    """The phones whose digits-only tax id is a ``cpf_key`` of ``persons``."""
    keys = persons.select(F.col("cpf_key").alias("_person"))
    return phones.join(keys, tax_id_key(phones["cpf"]) == keys["_person"], "left_semi")


def latest_phone_per_person(phones: DataFrame) -> DataFrame:
    """Per digits-only tax id, the phone with the latest right-party contact (NULL last),
    ties to the smallest id_tel."""
    keyed = phones.select(
        tax_id_key("cpf").alias("cpf_key"), "id_tel", "ddd", "numero", "data_ult_cpc"
    ).filter(F.col("cpf_key").isNotNull())
    best = top1(keyed, ["cpf_key"], [desc("data_ult_cpc"), asc("id_tel")])
    return best.withColumn("telefone", full_phone("ddd", "numero"))


def attach_latest_phone(contracts: DataFrame, phones: DataFrame, cpf_col: str = "cpf") -> DataFrame:
    """Left-join each contract with its person's latest phone (``telefone`` and its parts)."""
    best = latest_phone_per_person(phones)
    keyed = contracts.withColumn("cpf_key", tax_id_key(cpf_col))
    return keyed.join(best, "cpf_key", "left").drop("cpf_key")


def best_mobile_per_person(phones: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per person, the confirmed, unblocked mobile with a right-party contact, latest first.

    A mobile has area code plus number of exactly 11 characters, the number starting with 6-9.
    """
    lead = F.left(F.col("numero"), F.lit(1)).try_cast("int")
    eligible = phones.filter(
        (F.col("status") == 0)
        & F.col("data_ult_cpc").isNotNull()
        & (F.length(full_phone("ddd", "numero")) == 11)
        & F.coalesce(lead.between(6, 9), F.lit(False))
    )
    unblocked = exclude_blocked(eligible, blocklist)
    keyed = unblocked.select(
        tax_id_key("cpf").alias("cpf_key"), "id_tel", "ddd", "numero", "data_ult_cpc"
    ).filter(F.col("cpf_key").isNotNull())
    best = top1(keyed, ["cpf_key"], [desc("data_ult_cpc"), asc("id_tel")])
    return best.withColumn("telefone", full_phone("ddd", "numero"))


def join_best_mobile(contracts: DataFrame, phones: DataFrame, blocklist: DataFrame, cpf_col: str = "cpf") -> DataFrame:
    """Inner-join contracts with their person's best mobile; contracts without one drop out.

    Only the phones of these contracts' persons are checked against the blocklist and ranked.
    """
    keyed = contracts.withColumn("cpf_key", tax_id_key(cpf_col))
    best = best_mobile_per_person(phones_of(phones, keyed), blocklist)
    return keyed.join(best, "cpf_key", "inner").drop("cpf_key")


def latest_with_ties(df: DataFrame, key: str, ts: str, count_name: str | None = None) -> DataFrame:
    """Rows whose ``ts`` equals the key's greatest non-NULL ``ts``; ties all survive.

    One read and one shuffle: a rank within the key, whose rows are spilled to disk when many.
    """
    latest = Window.partitionBy(key).orderBy(F.desc(ts))
    ranked = df.filter(F.col(ts).isNotNull()).withColumn("_rank", F.rank().over(latest)).filter(F.col("_rank") == 1)
    if count_name is not None:
        ranked = ranked.withColumn(count_name, F.count(F.lit(1)).over(Window.partitionBy(key)))
    return ranked.drop("_rank")


def attach_aggregate(df: DataFrame, child: DataFrame, key: str, agg: Column, name: str) -> DataFrame:
    """Left-join one aggregate of the child rows per key."""
    return df.join(child.groupBy(key).agg(agg.alias(name)), key, "left")


def enrich_by_priority(df: DataFrame, key: str, lookups: list[DataFrame], columns: list[str]) -> DataFrame:
    """Left-join each (already one-row-per-key) lookup and fill ``columns`` from the first
    lookup with a non-NULL value, column by column."""
    out = df
    for i, lk in enumerate(lookups):
        out = out.join(lk.select(key, *[F.col(c).alias(f"_{c}_{i}") for c in columns]), key, "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(*[F.col(f"_{c}_{i}") for i in range(len(lookups))]))
    return out.drop(*[f"_{c}_{i}" for c in columns for i in range(len(lookups))])


def attach_due_window(df: DataFrame, instalments: DataFrame, as_of: dt.date, days: int, key: str = "cd_contrato",
                      columns=("numero_prestacao", "data_vencimento", "valor_principal")) -> DataFrame:
    """Left-join each row with its distinct unpaid instalments due within ``as_of`` +/- ``days``.

    A row with several such instalments appears once per instalment; one with
    none keeps NULLs. The band is applied to the instalments before the join.
    """
    band = instalments.filter(
        is_unpaid("data_pagamento") & within_days("data_vencimento", as_of, -days, days, is_timestamp=False)
    ).select(key, *columns).distinct()
    return df.join(band, key, "left")


def attach_best_children(df: DataFrame, key: str, children: list[tuple[DataFrame, list]]) -> DataFrame:
    """Left-join each row with the first child per key of every (child frame, order) pair.

    Each child is reduced to one row per key (top-1, an aggregate) before the
    join, so a key with many children never multiplies the rows.
    """
    out = df
    for frame, order in children:
        out = out.join(top1(frame, [key], order), key, "left")
    return out
