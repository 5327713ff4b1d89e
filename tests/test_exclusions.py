"""The first-seen ledger, computed in one pass, equals running the daily feed day by day."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from arrears.operators.ranking import asc, top1
from arrears.plans import exclusions


def _day_by_day(spark, root, start, end):
    runs = []
    day = start
    while day <= end:
        feed = exclusions.exclusions_agreements(spark, root, day).select("origem", "id")
        runs.append(feed.withColumn("dia", F.lit(day)))
        day += dt.timedelta(days=1)
    first = top1(reduce(lambda a, b: a.unionByName(b), runs), ["id"], [asc("dia"), asc("origem")])
    return {(r["id"], "ID_CONTR" if r["origem"] == "A" else "CD_CONTRATO", r["dia"]) for r in first.collect()}


@pytest.mark.parametrize("start, end", [(dt.date(2024, 6, 28), dt.date(2024, 6, 28)),
                                        (dt.date(2024, 6, 18), dt.date(2024, 6, 28))])
def test_ledger_equals_daily_runs(spark, sf001, start, end):
    got = exclusions.first_seen_ledger(spark, sf001, start, end)
    rows = {(r["id"], r["rotulo"], r["primeiro_dia"]) for r in got.collect()}
    assert got.count() == len(rows)
    assert rows == _day_by_day(spark, sf001, start, end)


def test_ledger_on_odd_rows(spark, odd):
    start, end = dt.date(2024, 6, 24), dt.date(2024, 6, 28)
    got = {(r["id"], r["rotulo"], r["primeiro_dia"]) for r in exclusions.first_seen_ledger(spark, odd, start, end).collect()}
    assert got == _day_by_day(spark, odd, start, end)
