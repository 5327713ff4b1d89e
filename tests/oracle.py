"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "contrato", "acordo", "telefone", "telefone_bloqueado", "historico", "cadcontrato", "cadprestacao",
    "cadcontato", "cadacordo", "cadacordoparcela", "cadacionamento", "mensagem", "lote",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", format(v.normalize() if v != 0 else decimal.Decimal(0), "f"))
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).date().isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(root: str, sql: str, extra: dict | None = None):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    for name, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, allow_empty: bool = False, extra: dict | None = None):
    scols, srows = rows_of(df)
    dcols, drows = duck(root, sql, extra)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    s = Counter(tuple(_norm(v) for v in r) for r in srows)
    d = Counter(tuple(_norm(v) for v in r) for r in drows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"spark {len(srows)} rows, duckdb {len(drows)} rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
        )
    if not allow_empty:
        assert srows, "empty result"
    return len(srows)
