"""Projections and scope filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_layout(df: DataFrame, columns: list, constants: dict | None = None, fill: str | None = None) -> DataFrame:
    """One select producing an export layout in order.

    ``columns`` holds names, (name, source column or expression) pairs, or names
    taken from ``constants``; a name found nowhere is filled with ``fill``.
    """
    constants = constants or {}
    have = set(df.columns)
    out = []
    for item in columns:
        name, src = item if isinstance(item, tuple) else (item, item)
        if name in constants:
            out.append(F.lit(constants[name]).cast("string").alias(name))
        elif isinstance(src, Column):
            out.append(src.alias(name))
        elif src in have:
            out.append(F.col(src).alias(name))
        else:
            out.append(F.lit(fill).cast("string").alias(name))
    return df.select(*out)


def in_scope(df: DataFrame, col: str, include=None, exclude=None) -> DataFrame:
    """Keep rows whose ``col`` is in ``include`` and not in ``exclude``; NULL fails both."""
    cond = F.col(col).isNotNull()
    if include is not None:
        cond = cond & F.col(col).isin(list(include))
    if exclude is not None:
        cond = cond & ~F.col(col).isin(list(exclude))
    return df.filter(cond)


def in_or_null(col, values) -> Column:
    """Listed values, or NULL (a row without an outer-join match)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(values)) | c.isNull()


def contactable(df: DataFrame, channel: str = "FONE", active: bool = True, good: bool = True,
                confirmed=None, mobile: bool = False, complete: bool = True) -> DataFrame:
    """Contact points usable for a campaign.

    ``channel`` FONE or EMAIL; ``active`` and ``good`` require ativo 1 and
    bom 1; ``confirmed`` lists accepted confirmation codes (None accepts any);
    ``mobile`` requires phone type 3; ``complete`` requires both phone parts
    (or an address for e-mail).
    """
    cond = F.col("canal") == channel
    if active:
        cond = cond & (F.col("ativo") == 1)
    if good:
        cond = cond & (F.col("bom") == 1)
    if confirmed is not None:
        cond = cond & F.col("confirmado").isin(list(confirmed))
    if mobile:
        cond = cond & (F.col("cd_tipo_fone") == 3)
    if complete:
        parts = ["ddd", "numero"] if channel == "FONE" else ["endereco"]
        for part in parts:
            cond = cond & F.col(part).isNotNull()
    return df.filter(cond)
