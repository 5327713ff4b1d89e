"""Column expressions against plain-Python statements of the same rules, on edges and generated values."""

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import (
    first_mobile, money_br, parse_decimal_br, parse_phone_list, shift_time, week_of_month, weekday_pt,
)


def _ladder_a(d, portfolio):
    if d is None:
        return L.UNDEFINED
    if portfolio == 110 and d >= 61:
        return "BK-3"
    for lo, hi, label in L.LADDER_A:
        if d >= lo and (hi is None or d <= hi):
            return label
    return L.UNDEFINED


def _ladder_b(d, bank):
    if d is None:
        return None
    bands = {73: L.LADDER_B73, 74: L.LADDER_B74, 75: L.LADDER_B75}.get(bank)
    if bands is None:
        return None
    for lo, hi, label in bands:
        if (lo is None or d >= lo) and (hi is None or d <= hi):
            return label
    return "5. SEM FAIXA" if bank == 73 else None


def test_ladders_at_every_edge(spark):
    edges = sorted({v for lo, hi, _ in L.LADDER_A + L.LADDER_B73 + L.LADDER_B74 + L.LADDER_B75
                    for b in (lo, hi) if b is not None for v in (b - 1, b, b + 1)} | {-5, 0, 5000})
    rows = [(d, p) for d in edges + [None] for p in (73, 74, 75, 76, 90, 110, 111, 140)]
    df = spark.createDataFrame(rows, "d int, p int")
    got = df.select("d", "p", L.ladder_a("d", "p").alias("a"), L.ladder_b("d", "p").alias("b")).collect()
    for r in got:
        assert r["a"] == _ladder_a(r["d"], r["p"]), (r["d"], r["p"])
        assert r["b"] == _ladder_b(r["d"], r["p"]), (r["d"], r["p"])


def test_state_names(spark):
    rows = [(" sp",), ("Rj ",), ("XX",), (None,), ("",), ("to",)]
    got = [r[0] for r in spark.createDataFrame(rows, "uf string").select(L.state_name("uf")).collect()]
    assert got == ["SAO PAULO", "RIO DE JANEIRO", "INDEFINIDO", "INDEFINIDO", "INDEFINIDO", "TOCANTINS"]


def test_calendar_helpers(spark):
    cases = {
        "2024-02-01": ("qui", 1), "2024-02-07": ("qua", 1), "2024-02-08": ("qui", 1), "2024-02-09": ("sex", 2),
        "2024-02-29": ("qui", 4), "2023-02-07": ("ter", 1), "2023-02-08": ("qua", 2), "2023-02-28": ("ter", 4),
        "2024-06-30": ("dom", 4), "2024-07-31": ("qua", 4), "2024-01-01": ("seg", 1), "2024-01-06": ("sab", 1),
    }
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in cases], "d date")
    got = df.select(F.col("d").cast("string"), weekday_pt("d"), week_of_month("d")).collect()
    assert {d: (w, q) for d, w, q in got} == cases


def _add_months(t, months):
    y, m = divmod(t.month - 1 + months, 12)
    year, month = t.year + y, m + 1
    return t.replace(year=year, month=month, day=min(t.day, calendar.monthrange(year, month)[1]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
       st.integers(-40, 40), st.integers(-30, 30), st.integers(-3, 3), st.integers(-14, 14))
def test_shift_time_days_first_then_months(spark, start, days, hours, years, months):
    start = start.replace(microsecond=0)
    df = spark.createDataFrame([(start,)], "t timestamp_ntz")
    got = df.select(shift_time("t", days=days, hours=hours, months=months, years=years)).first()[0]
    step = start + dt.timedelta(days=days, hours=hours)
    assert got == _add_months(step, 12 * years + months)


def test_first_mobile_from_text(spark):
    # Numbers here are made up for the test.
    cases = {
        "11999998888": "11999998888", "1133334444/11988887777/11977776666": "11988887777", " 11999998888 /": "11999998888",
        "119999988889": None, "(11)999998888": None, "": None, "abc/ /": None,
    }
    got = spark.createDataFrame([(t,) for t in [*cases, None]], "t string").select("t", first_mobile("t").alias("m")).collect()
    assert {r["t"]: r["m"] for r in got} == cases | {None: None}


def test_phone_list_from_text(spark):
    # Numbers here are made up for the test.
    cases = {
        "11999998888,(21) 98888-7777": ["11999998888", "21988887777"],
        "11999998888, 11999998888 ,11-99999-8888": ["11999998888"],
        "1133334444,abc,,00": [], "": [], "5511999998888": ["5511999998888"],
        "11911111111,11922222222,11933333333": ["11911111111", "11922222222"],
    }
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_phone_list("t", 2).alias("l")).collect()
    assert {r["t"]: list(r["l"]) for r in got} == cases


def test_money_text(spark):
    rows = [("1234.565",), ("1234,564",), ("-0,005",), ("N/D",), (None,), (" 10 ",), ("9,00",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(money_br(parse_decimal_br("s"))).collect()]
    assert got == ["1234,57", "1234,56", "-0,01", None, None, "10,00", "9,00"]
