"""Loader for the reference SQL kept beside each job (DuckDB dialect).

Files directly under ``sql/`` run over the source tables alone. Files under
``sql/with_plaintext/`` also need the view ``mensagem_texto`` holding the
decrypted message fields, since the SQL engine has no AES.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent / "sql"
PLAINTEXT = "with_plaintext"


def load(name: str, folder: str | None = None) -> str:
    base = _HERE / folder if folder else _HERE
    return (base / f"{name}.sql").read_text(encoding="utf-8")


def available(folder: str | None = None) -> list[str]:
    base = _HERE / folder if folder else _HERE
    return sorted(p.stem for p in base.glob("*.sql"))
