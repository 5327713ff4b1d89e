"""Code-to-label rules and days-past-due ladders.

Labels are kept verbatim because downstream dialer and report files depend on
them. Every rule is data compiled to a map literal or an ordered ``when``
chain, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schema-A portfolio codes and their labels.
PORTFOLIO_A = {
    110: "AMIGAVEL",
    111: "CONTENCIOSO",
    112: "CARRINHO ABANDONADO",
    113: "PJ AMIGAVEL",
    114: "PJ CONTENCIOSO",
    115: "ULTRA",
    140: "MAGALU - TELECOBRANCA",
}

# Schema-B portfolio (bank) codes and their segment labels.
SEGMENT_B = {73: "E&F AMIGAVEL", 74: "E&F CONTENCIOSO SG", 75: "E&F CONTENCIOSO CG"}

# Schema-A contract status codes.
CONTRACT_STATUS = {0: "EM COBRANCA", 4: "EM ACORDO", 5: "ACORDO EM ATRASO", 8: "DEVOLVIDO"}

# Schema-A agreement status codes.
AGREEMENT_STATUS = {
    0: "Valido",
    1: "Pre-Acordo",
    2: "Refeito",
    3: "Proposta de Acordo",
    4: "Cancelado",
    5: "Invalido",
    6: "Pre-acordo Invalido",
    7: "Liquidado",
    8: "Refeito Liquidado",
}

# Schema-B phone confirmation labels.
PHONE_CONFIRMATION_B = {1: "CONFIRMADO", 0: "NÃO CONFIRMADO"}

# Schema-B phone type codes.
PHONE_TYPE_B = {3: "CELULAR", 1: "FIXO", 2: "COMERCIAL"}

# Brazilian state codes and their unaccented upper-case names.
STATES = {
    "AC": "ACRE", "AL": "ALAGOAS", "AP": "AMAPA", "AM": "AMAZONAS", "BA": "BAHIA",
    "CE": "CEARA", "DF": "DISTRITO FEDERAL", "ES": "ESPIRITO SANTO", "GO": "GOIAS",
    "MA": "MARANHAO", "MT": "MATO GROSSO", "MS": "MATO GROSSO DO SUL",
    "MG": "MINAS GERAIS", "PA": "PARA", "PB": "PARAIBA", "PR": "PARANA",
    "PE": "PERNAMBUCO", "PI": "PIAUI", "RJ": "RIO DE JANEIRO",
    "RN": "RIO GRANDE DO NORTE", "RS": "RIO GRANDE DO SUL", "RO": "RONDONIA",
    "RR": "RORAIMA", "SC": "SANTA CATARINA", "SP": "SAO PAULO", "SE": "SERGIPE",
    "TO": "TOCANTINS",
}

UNDEFINED = "INDEFINIDO"


def decode(col, mapping: dict, default=None, subset=None) -> Column:
    """Look ``col`` up in ``mapping`` (optionally restricted to ``subset`` keys)."""
    items = {k: v for k, v in mapping.items() if subset is None or k in subset}
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(items.items())])
    value = F.try_element_at(lookup, F.col(col) if isinstance(col, str) else col)
    return value if default is None else F.coalesce(value, F.lit(default))


def state_name(col) -> Column:
    """Trimmed, case-insensitive state code to name; anything else INDEFINIDO."""
    code = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return decode(code, STATES, default=UNDEFINED)


def _ladder(dpd: Column, bands, otherwise) -> Column:
    expr = None
    for lo, hi, label in bands:
        cond = dpd >= lo if hi is None else dpd.between(lo, hi)
        if lo is None:
            cond = dpd <= hi
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if otherwise is not None else expr


# Ladder A: schema-A aging bands (inclusive day ranges).
LADDER_A = [
    (7, 30, "BK-1"), (31, 60, "BK-2"), (61, 90, "BK-3"), (91, 120, "A2"),
    (121, 180, "A3"), (181, 360, "A4"), (361, 540, "A5"), (541, 720, "W1"),
    (721, 1080, "W2"), (1081, 1800, "W3"), (1801, 2190, "W4"), (2191, None, "W5"),
]


def ladder_a(dpd, portfolio) -> Column:
    """Aging band of a schema-A contract; portfolio 110 stays at BK-3 from day 61."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    p = F.col(portfolio) if isinstance(portfolio, str) else portfolio
    return F.when((p == 110) & (d >= 61), "BK-3").otherwise(_ladder(d, LADDER_A, UNDEFINED))


def litigation_phase(dpd) -> Column:
    """ATIVO for 91-540 days, WO from 541, else INDEFINIDO."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    return F.when(d.between(91, 540), "ATIVO").when(d >= 541, "WO").otherwise(UNDEFINED)


def campaign_band(dpd, portfolio) -> Column:
    """WhatsApp campaign band of portfolios 90 and 140; else VERIFICAR."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    p = F.col(portfolio) if isinstance(portfolio, str) else portfolio
    return (
        F.when((p == 90) & d.between(361, 720), "1. 361 a 720 Dias")
        .when((p == 90) & d.between(721, 1000), "2. 721 A 1000")
        .when((p == 90) & (d >= 1800), "OVER 1800")
        .when((p == 140) & d.between(6, 30), "1. 6 a 30 Dias")
        .when((p == 140) & (d >= 31), "OVER 30")
        .otherwise("VERIFICAR")
    )


# Ranges shared by the contentious schema-B ladders (portfolios 74 and 75).
_B_RANGES = [(91, 120), (121, 180), (181, 360), (361, 540), (541, 720), (721, 1080), (1081, 2190)]

LADDER_B73 = [(7, 15, "1. 7 A 15"), (16, 30, "2. 16 A 30"), (31, 45, "3. 31 A 45"), (46, 65, "4. 46 A 65")]
LADDER_B75 = [(None, 66, "1. ATE 66"), (67, 90, "2. 66 A 90")] + [
    (lo, hi, f"{i}. {lo} A {hi}") for i, (lo, hi) in enumerate(_B_RANGES, start=3)
] + [(2191, None, "10. MAIOR 2190")]
LADDER_B74 = [(None, 90, "5. SEM FAIXA")] + [
    (lo, hi, f"{i}. {lo} A {hi}") for i, (lo, hi) in enumerate(_B_RANGES, start=1)
] + [(2191, None, "8. 2190")]


def ladder_b(dpd, bank) -> Column:
    """Aging band of a schema-B contract by its portfolio; NULL DPD gives NULL."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    b = F.col(bank) if isinstance(bank, str) else bank
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(b == 73, _ladder(d, LADDER_B73, "5. SEM FAIXA"))
        .when(b == 74, _ladder(d, LADDER_B74, None))
        .when(b == 75, _ladder(d, LADDER_B75, None))
    )


def stock_class(dpd, bank) -> Column:
    """Stock class: 73 by early buckets, 74/75 active up to 540 days or written off."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    b = F.col(bank) if isinstance(bank, str) else bank
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(b == 73, F.when(d.between(7, 30), "1. BK1").when(d.between(31, 65), "2. BK2").otherwise("3. SEM BUCKET"))
        .when(b.isin(74, 75), F.when(d.between(0, 540), "1. ATIVA ATE 540").when(d > 540, "2. WO ACIMA 540"))
    )
