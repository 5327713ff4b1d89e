"""Operators against plain Spark formulations on small built rows, hot keys and NULLs included."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arrears.operators.joins import exclude_blocked, latest_with_ties, match_blocked
from arrears.operators.ranking import asc, assign_batches, desc, rank_within, to_slots, top1, top_n, top_n_distinct
from arrears.operators.sets import append_sources, union_by_priority, union_distinct


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # A third of the rows share one hot key; some keys and order values are NULL.
        if i % 3 == 0:
            key = "hot"
        elif i % 97 == 0:
            key = None
        else:
            key = f"k{rnd.randint(0, 200)}"
        ts = None if i % 11 == 0 else base + dt.timedelta(minutes=rnd.randint(0, 50000))
        score = None if i % 13 == 0 else rnd.randint(-5, 5)
        rows.append((i, key, ts, score, f"v{rnd.randint(0, 9999):04d}"))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "id long, k string, ts timestamp_ntz, score int, v string")


def orders(case):
    """Our ordering and the same ordering as plain sort columns."""
    return [
    ([desc("ts"), asc("id")], [F.col("ts").desc_nulls_last(), F.col("id").asc()]),
    ([desc("score"), desc("ts", nulls_last=False), asc("v"), asc("id")],
     [F.col("score").desc_nulls_last(), F.col("ts").desc_nulls_first(), F.col("v").asc_nulls_last(), F.col("id").asc()]),
    ([asc(F.col("ts").isNull()), asc("score"), desc("id")],
     [F.col("ts").isNull().asc(), F.col("score").asc_nulls_last(), F.col("id").desc()]),
    ][case]


@pytest.mark.parametrize("case", range(3))
@pytest.mark.parametrize("parts", [1, 3, 8])
def test_rank_within_equals_window(frame, case, parts):
    ours, plain = orders(case)
    got = rank_within(frame, ["k"], ours, partitions=parts).select("id", "rank")
    want = frame.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*plain)).alias("rank"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rank_within_keeps_columns(frame):
    got = rank_within(frame, ["k"], [asc("id")])
    assert got.columns == frame.columns + ["rank"]
    assert got.count() == frame.count()


@pytest.mark.parametrize("case", range(3))
def test_top1_and_top_n_equal_window(frame, case):
    ours, plain = orders(case)
    w = Window.partitionBy("k").orderBy(*plain)
    ranked = frame.withColumn("r", F.row_number().over(w))
    want1 = sorted(r["id"] for r in ranked.filter("r = 1").collect())
    assert sorted(r["id"] for r in top1(frame, ["k"], ours).collect()) == want1
    want3 = sorted((r["id"], r["r"]) for r in ranked.filter("r <= 3").collect())
    assert sorted((r["id"], r["rank"]) for r in top_n(frame, ["k"], ours, 3).collect()) == want3


def test_top_n_distinct_and_slots(spark):
    rows = [("a", "111", 5), ("a", "111", 9), ("a", "222", 7), ("a", "333", None), ("a", None, 10),
            ("b", "444", None), ("c", "555", 1)]
    df = spark.createDataFrame(rows, "k string, v string, t int")
    ranked = top_n_distinct(df, ["k"], "v", [desc(F.max("t"))], 2)
    slots = {r["k"]: (r["s1"], r["s2"]) for r in to_slots(ranked, ["k"], "v", 2, ["s1", "s2"]).collect()}
    assert slots == {"a": ("111", "222"), "b": ("444", None), "c": ("555", None)}
    padded = to_slots(ranked, ["k"], "v", 2, ["s1", "s2"], pad="").filter("k = 'b'").first()
    assert padded["s2"] == ""


@pytest.mark.parametrize("size", [1, 7, 30, 5000])
def test_assign_batches_numbers_globally(frame, size):
    got = assign_batches(frame.select("id"), ["id"], size, partitions=5).collect()
    by_id = sorted((r["id"], r["posicao"], r["lote"]) for r in got)
    assert [p for _, p, _ in by_id] == list(range(1, len(by_id) + 1))
    assert all(b == (p - 1) // size + 1 for _, p, b in by_id)


def test_latest_with_ties_keeps_ties_and_skips_nulls(spark):
    rows = [(1, 10, dt.datetime(2024, 1, 2)), (2, 10, dt.datetime(2024, 1, 2)), (3, 10, dt.datetime(2024, 1, 1)),
            (4, 20, None), (5, 30, None), (6, 30, dt.datetime(2023, 5, 5))]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz")
    assert sorted(r["id"] for r in latest_with_ties(df, "k", "ts").collect()) == [1, 2, 6]


def test_blocklist_joins(spark):
    # Tax ids and phone numbers here are made up for the test.
    phones = spark.createDataFrame(
        [(1, "123.456.789-01", "11", "999990000"), (2, "12345678901", "11", "988887777"),
         (3, None, "11", "999990000"), (4, "98765432100", "21", "999990000")],
        "id long, cpf string, ddd string, numero string")
    blocks = spark.createDataFrame(
        [("12345678901", "11", "999990000", "x", None, None), ("12345678901", "11", "999990000", "x", None, None),
         ("55555555555", "21", "999990000", "y", None, None)],
        "cpf string, ddd string, numero string, observacao string, inclusao timestamp_ntz, origem_cadastro string")
    kept = sorted(r["id"] for r in exclude_blocked(phones, blocks).collect())
    assert kept == [2, 3, 4]
    matched = sorted(r["id"] for r in match_blocked(phones, blocks).collect())
    assert matched == [1, 1, 3, 3, 4]


def test_set_operators(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id long, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "id long, v string")
    assert union_distinct(a, b).count() == 3
    assert append_sources(a, b).count() == 5
    first = spark.createDataFrame([(1, 5, "a")], "num long, id long, src string")
    second = spark.createDataFrame([(1, 2, "b"), (2, 9, "b"), (2, 3, "b")], "num long, id long, src string")
    got = {r["num"]: (r["id"], r["src"]) for r in union_by_priority([first, second], ["num"], ["id"]).collect()}
    assert got == {1: (5, "a"), 2: (3, "b")}


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from arrears.plans import contacts

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    few = sorted(map(tuple, contacts.ranked_contacts_b(spark, sf0001).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = sorted(map(tuple, contacts.ranked_contacts_b(spark, sf0001).collect()), key=str)
    assert few == many


def test_ranked_concat_equals_window_listing(spark):
    from arrears.operators.ranking import ranked_concat

    rows = [("p", "111", dt.datetime(2024, 1, 3)), ("p", "222", None), ("p", "111", dt.datetime(2024, 1, 1)),
            ("p", "333", dt.datetime(2024, 1, 3)), ("q", "444", None), ("q", None, dt.datetime(2024, 1, 9))]
    df = spark.createDataFrame(rows, "k string, v string, t timestamp_ntz")
    got = {r["k"]: r["lista"] for r in ranked_concat(df, ["k"], "v", [desc(F.max("t"))]).collect()}
    assert got == {"p": "111,333,222", "q": "444"}


def test_small_operators(spark):
    from arrears.functions.columns import active_or_returned, flag, is_unpaid, lenient_cast
    from arrears.operators.joins import attach_best_children, attach_due_window
    from arrears.operators.ranking import max_per_key
    from arrears.operators.select import contactable

    # Phone numbers and addresses here are made up for the test.
    contacts = spark.createDataFrame(
        [(1, "FONE", "11", "999990000", None, 1, 1, 1, 3), (1, "FONE", "11", None, None, 1, 1, 1, 3),
         (1, "FONE", "11", "33334444", None, 1, 1, 0, 1), (1, "EMAIL", None, None, "a@b", 1, 1, 1, None),
         (2, "FONE", "21", "988887777", None, 0, 1, 1, 3)],
        "cd_contrato long, canal string, ddd string, numero string, endereco string, ativo int, bom int, "
        "confirmado int, cd_tipo_fone int")
    assert contactable(contacts, "FONE", confirmed=(1,), mobile=True).count() == 1
    assert contactable(contacts, "FONE", confirmed=(0, 1)).count() == 2
    assert contactable(contacts, "EMAIL").count() == 1
    vals = spark.createDataFrame([(" 11",), ("9999-8888",), (None,), ("x1",)], "v string")
    assert [r[0] for r in vals.select(lenient_cast("v", "bigint")).collect()] == [11, None, None, None]
    conds = spark.createDataFrame([(1,), (0,), (None,)], "c int")
    assert [r[0] for r in conds.select(flag(F.col("c") != 0)).collect()] == ["SIM", "NAO", "NAO"]
    inst = spark.createDataFrame(
        [(1, 1, dt.date(2024, 6, 20), dt.date(1, 1, 1), 10), (1, 2, dt.date(2024, 6, 20), dt.date(1, 1, 1), 10),
         (1, 2, dt.date(2024, 6, 20), dt.date(1, 1, 1), 10), (1, 3, dt.date(2024, 8, 20), dt.date(1, 1, 1), 10),
         (1, 4, dt.date(2024, 6, 21), None, 10), (2, 1, dt.date(2024, 6, 22), dt.date(2024, 6, 1), 10)],
        "cd_contrato long, numero_prestacao int, data_vencimento date, data_pagamento date, valor_principal int")
    assert [r[0] for r in inst.select(is_unpaid("data_pagamento")).collect()] == [True, True, True, True, False, False]
    base = spark.createDataFrame([(1,), (2,)], "cd_contrato long")
    due = attach_due_window(base, inst, dt.date(2024, 6, 28), 16)
    assert sorted((r[0], r[1]) for r in due.select("cd_contrato", "numero_prestacao").collect()) == [
        (1, 1), (1, 2), (2, None)]
    best = attach_best_children(base, "cd_contrato", [(inst.select("cd_contrato", "numero_prestacao"),
                                                       [desc("numero_prestacao")])])
    assert sorted(map(tuple, best.collect())) == [(1, 4), (2, 1)]
    assert sorted(map(tuple, max_per_key(inst, ["cd_contrato"], "data_vencimento").collect())) == [
        (1, dt.date(2024, 8, 20)), (2, dt.date(2024, 6, 22))]
    stock = spark.createDataFrame([(1, None), (0, dt.datetime(2024, 6, 28, 9)), (0, dt.datetime(2024, 6, 27, 9)),
                                   (None, None)], "ativo int, retomada timestamp_ntz")
    got = [r[0] for r in stock.select(active_or_returned("ativo", "retomada", dt.date(2024, 6, 28))).collect()]
    assert got == [True, True, False, False]


def test_report_survives_a_missing_lookup(spark, sf001, scratch):
    import shutil
    from pathlib import Path

    from arrears.plans import messages

    for name in ("mensagem", "lote", "contrato"):
        shutil.copy(Path(sf001) / f"{name}.parquet", Path(scratch) / f"{name}.parquet")
    full = messages.message_report_daily(spark, sf001)
    partial = messages.message_report_daily(spark, scratch)
    assert partial.count() == full.count() > 0
    assert partial.filter(F.col("segmento").startswith("E&F")).count() == 0


def test_sql_sources_and_layouts(spark, sf0001, scratch):
    import shutil
    from pathlib import Path

    from arrears.operators.joins import attach_aggregate, attach_attribute, enrich_by_priority, join_chain
    from arrears.operators.select import conform_layout, in_or_null, in_scope
    from arrears.sources.tables import load_sources, read_table, run_sql

    contratos = read_table(spark, sf0001, "contrato")
    got = run_sql(spark, "SELECT count(*) AS n FROM c WHERE id_carteira = :p", {"c": contratos}, {"p": 110})
    assert got.first()["n"] == contratos.filter("id_carteira = 110").count()

    shutil.copy(Path(sf0001) / "contrato.parquet", Path(scratch) / "contrato.parquet")
    found = load_sources(spark, scratch, ["contrato"], ["cadcontrato"])
    assert found["contrato"].count() == contratos.count()
    assert found["cadcontrato"].count() == 0
    assert "cd_banco" in found["cadcontrato"].columns

    base = spark.createDataFrame([(1, 7), (2, None), (3, 9)], "id int, st int")
    assert sorted(r["id"] for r in in_scope(base, "st", include=[7, 9], exclude=[9]).collect()) == [1]
    assert sorted(r["id"] for r in base.filter(in_or_null("st", [9])).collect()) == [2, 3]
    attrs = spark.createDataFrame([(1, "SALDO", "10,5"), (1, "OUTRO", "x"), (3, "SALDO", "7")],
                                  "id int, nome string, valor string")
    with_attr = attach_attribute(base, attrs, "id", "nome", "SALDO", "valor", "saldo")
    assert sorted((r["id"], r["saldo"]) for r in with_attr.collect()) == [(1, "10,5"), (2, None), (3, "7")]
    kids = spark.createDataFrame([(1, 5), (1, 8), (3, 1)], "id int, v int")
    agg = attach_aggregate(base, kids, "id", F.max("v"), "maior")
    assert sorted((r["id"], r["maior"]) for r in agg.collect()) == [(1, 8), (2, None), (3, 1)]
    chained = join_chain(base, [(kids, "id"), (attrs.filter("nome = 'SALDO'"), "id")], "inner")
    assert chained.count() == 3
    first = spark.createDataFrame([(1, "a", None), (2, None, None)], "id int, x string, y string")
    second = spark.createDataFrame([(1, "b", "y1"), (3, "c", "y3")], "id int, x string, y string")
    filled = enrich_by_priority(base.select("id"), "id", [first, second], ["x", "y"])
    assert sorted(map(tuple, filled.collect()), key=str) == sorted([(1, "a", "y1"), (2, None, None), (3, "c", "y3")],
                                                                    key=str)
    layout = conform_layout(base, ["id", ("estado", F.col("st")), "fixo", "vazio"], constants={"fixo": "K"}, fill="")
    assert layout.columns == ["id", "estado", "fixo", "vazio"]
    assert {(r["fixo"], r["vazio"]) for r in layout.collect()} == {("K", "")}


def test_hot_keys_are_split_or_combined_before_the_shuffle(spark, frame):
    from arrears.operators.ranking import _materialised_positions

    plan = top1(frame, ["k"], [desc("ts"), asc("id")])._jdf.queryExecution().executedPlan().toString()
    # The minimum is taken per map task (partial) before rows move.
    assert plan.index("partial_min") > plan.index("Exchange")
    ordered = frame.repartitionByRange(8, "k", "id").sortWithinPartitions("k", "id")
    tagged = _materialised_positions(ordered)
    hot_parts = tagged.filter(F.col("k") == "hot").select("_pid").distinct().count()
    # A third of the rows share one key; range partitioning spreads them over several tasks.
    assert hot_parts > 1


def test_attach_latest_phone(spark):
    from arrears.operators.joins import attach_latest_phone

    # Tax ids and numbers here are made up for the test.
    contracts = spark.createDataFrame([(1, "111.222.333-44"), (2, "99999999999"), (3, None)], "id long, cpf string")
    phones = spark.createDataFrame(
        [(10, "11122233344", "11", "900000001", dt.datetime(2024, 1, 1)),
         (11, "111 222 333 44", "11", "900000002", dt.datetime(2024, 3, 1)),
         (12, "11122233344", None, "900000003", None)],
        "id_tel long, cpf string, ddd string, numero string, data_ult_cpc timestamp_ntz")
    got = {r["id"]: (r["id_tel"], r["telefone"]) for r in attach_latest_phone(contracts, phones).collect()}
    assert got == {1: (11, "11900000002"), 2: (None, None), 3: (None, None)}
