"""Learned chances: quality on later outcomes, and scores that later rows cannot change."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from arrears.operators.chances import learned_chance
from arrears.plans import forecasts
from arrears.sources.tables import tables
from tests.conftest import data_root

DAY = "2024-04-30"


def _pairs_in_order(scores: dict, hits: set) -> float:
    """Share of pairs of one hit and one miss in which the hit scores higher, ties counting half."""
    ranked = sorted(scores.values())
    places = {}
    for i, s in enumerate(ranked, 1):
        places.setdefault(s, []).append(i)
    place = {s: sum(p) / len(p) for s, p in places.items()}
    n = len(hits)
    return (sum(place[scores[i]] for i in hits) - n * (n + 1) / 2) / (n * (len(scores) - n))


def _checked(rows, score: str, row_id: str) -> dict:
    assert [r.ordem for r in sorted(rows, key=lambda r: (-r[score], r[row_id]))] == list(range(1, len(rows) + 1))
    assert all(0 <= r[score] <= 1 for r in rows)
    return {r[row_id]: r[score] for r in rows}


def test_propensity_orders_later_agreements(spark):
    folder = str(data_root() / "sf0.1")
    scores = _checked(forecasts.agreement_propensity(spark, folder, DAY).collect(), "propensao", "id_contr")
    contracts = duckdb.sql(f"SELECT id_contr FROM '{folder}/contrato.parquet' WHERE data_importacao < '2024-05-01'").fetchall()
    assert scores.keys() == {r[0] for r in contracts}
    later = duckdb.sql(f"SELECT id_contr FROM '{folder}/acordo.parquet' WHERE dt_acordo >= '2024-05-01' AND dt_acordo < '2024-05-31'").fetchall()
    assert _pairs_in_order(scores, {r[0] for r in later} & scores.keys()) >= 0.57


def test_break_risk_orders_later_breaks(spark):
    folder = str(data_root() / "sf0.1")
    scores = _checked(forecasts.instalment_break_risk(spark, folder, DAY).collect(), "risco", "id_parcela_acordo")
    due = dict(duckdb.sql(f"""SELECT id_parcela_acordo, data_pagamento IS NULL OR data_pagamento > data_vencimento + 12
        FROM '{folder}/cadacordoparcela.parquet' WHERE dt_acordo < '2024-05-01' AND data_vencimento BETWEEN '2024-05-01' AND '2024-05-30'
        AND (data_pagamento IS NULL OR data_pagamento > '2024-04-30')""").fetchall())
    assert scores.keys() == due.keys()
    assert _pairs_in_order(scores, {i for i, broke in due.items() if broke}) >= 0.72


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_rows_change_no_score(spark, odd, folder):
    root = odd if folder == "odd" else str(data_root() / folder)
    day = dt.date.fromisoformat(DAY)

    def known_then():
        """The tables as of the day: later rows gone, later payments open, and columns of later states overwritten."""
        t = tables(spark, root)
        later = F.lit(day)
        t._cache |= {
            "acordo": t.acordo.where(F.to_date("dt_acordo") <= later).withColumn("status", F.lit(7)).withColumn("datas_pagamento", F.lit(None).cast("array<date>")),
            "historico": t.historico.where(F.to_date("data") <= later),
            "contrato": t.contrato.withColumn("status", F.lit(0)),
            "cadacordoparcela": t.cadacordoparcela.where(F.to_date("dt_acordo") <= later)
            .withColumn("data_pagamento", F.when(F.col("data_pagamento") <= later, F.col("data_pagamento"))),
        }
        return t

    for job in (forecasts.agreement_propensity, forecasts.instalment_break_risk):
        whole, cut = (sorted(map(tuple, job(spark, source, DAY).collect()), key=str) for source in (root, known_then()))
        assert whole == cut and whole


def test_chances_follow_the_counts(spark):
    # Made up for the test: hits are frequent with a = 1 and rare with a = 0; b tells nothing.
    rows = [(a, b, i < (80 if a else 10)) for a in (0, 1) for b in (None, 5) for i in range(100)]
    cases = spark.createDataFrame(rows, "a int, b int, hit boolean")
    new = spark.createDataFrame([(0, 5), (1, 5), (1, None), (9, 9)], "a int, b int")
    found = [r[0] for r in new.select(learned_chance(cases, ["a", "b"], "hit")).collect()]
    assert found[:3] == pytest.approx([0.1, 0.8, 0.8], abs=0.03) and 0.1 < found[3] < 0.8
    for same in (cases.where("hit"), cases.limit(0)):
        assert len({r[0] for r in new.select(learned_chance(same, ["a", "b"], "hit")).collect()}) == 1
