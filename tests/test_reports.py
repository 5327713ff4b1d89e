"""Reports from SQL text, lists held against each other, and tables kept from day to day."""

import datetime as dt
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from arrears.operators.changes import changed_rows
from arrears.plans import bases, conflicts, exclusions, maintenance, persons, reports
from arrears.sources import sinks, versions
from arrears.sources.tables import tables
from tests.conftest import data_root

DAY = dt.date(2024, 6, 28)


def test_report_file_has_bom_header_and_commas(spark, sf0001, scratch):
    sql = "SELECT :texto AS texto, count(*) AS n FROM telefone t JOIN contrato c ON c.cpf = t.cpf WHERE c.id_carteira > :minimo"
    quoted = "x' OR '1' = '1, --"
    row = reports.sql_report(spark, sf0001, sql, {"texto": quoted, "minimo": 100}, output=scratch).first()
    text = "".join(p.read_text(encoding="utf-8") for p in Path(f"{scratch}/sql_report").glob("part-*"))
    assert text == f'﻿texto,n\n"{quoted}",{row.n}\n' and row.n > 0


@pytest.mark.parametrize("sql", [
    "INSERT INTO contrato SELECT * FROM contrato", "WITH x AS (SELECT 1) INSERT INTO contrato SELECT * FROM x", "DROP TABLE contrato",
    "CREATE TABLE copia AS SELECT * FROM contrato", "SET spark.sql.ansi.enabled = false", "EXECUTE IMMEDIATE 'DROP TABLE contrato'",
    "SELECT * FROM inexistente", "SELECT * FROM parquet.`/etc`", "SELECT * FROM IDENTIFIER('contrato')", "SELECT reflect('java.lang.System', 'exit', 1)",
    "SELECT * FROM contrato WHERE id_contr IN (SELECT id FROM outra)", "SELECT 1 WHERE java_method('java.lang.System', 'nanoTime') > 0",
])
def test_text_that_does_more_than_read_is_refused(spark, sf0001, scratch, sql):
    with pytest.raises(ValueError, match="text|unknown table"):
        reports.sql_report(spark, sf0001, sql, {}, output=scratch)
    assert not list(Path(scratch).iterdir())


def test_missing_value_writes_nothing(spark, sf0001, scratch):
    with pytest.raises(AnalysisException):
        reports.sql_report(spark, sf0001, "SELECT * FROM contrato WHERE id_carteira = :carteira", {}, output=scratch)
    assert not list(Path(scratch).iterdir())


def test_reruns_leave_only_their_own_batches_and_segments(spark, scratch):
    rows = spark.range(12).select("id", (F.col("id") % 4).alias("lote"), F.concat(F.lit("s"), F.col("id") % 3).alias("seg"))
    for df, batches, segments in [(rows, 4, 3), (rows.where("lote < 2 and seg <> 's1'"), 2, 2), (rows.limit(0), 0, 0)]:
        sinks.write_batches(df, f"{scratch}/b")
        sinks.write_by_segment(df, f"{scratch}/s", "seg")
        assert len(list(Path(f"{scratch}/b").glob("lote=*"))) == batches
        assert len(list(Path(f"{scratch}/s").glob("seg=*"))) == segments


def test_failed_rerun_keeps_the_old_output(spark, scratch):
    good = spark.createDataFrame([("1",)], "v string")
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int"))
    for write in (lambda df: sinks.write_delimited(df, f"{scratch}/d"), lambda df: sinks.write_snapshot(df, f"{scratch}/s", DAY)):
        write(good)
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            write(bad)
    assert all("1" in next(Path(p).glob("part-*")).read_text() for p in (f"{scratch}/d", f"{scratch}/s/data_ref={DAY}"))


def test_phone_table_is_merged_in_place(spark, sf0001, scratch):
    path = f"{scratch}/telefone"
    first = {r.id_tel: r for r in maintenance.phone_last_cpc_upsert(spark, sf0001, output=scratch).collect()}
    opened = versions.read_current(spark, path)
    assert any(r.alterado for r in first.values())
    assert {r.id_tel: r.data_ult_cpc for r in opened.collect()} == {i: r.data_ult_cpc for i, r in first.items()}
    assert not any(r.alterado for r in maintenance.phone_last_cpc_upsert(spark, sf0001, output=scratch).collect())
    assert len(list(Path(path).glob("version-*"))) == 1  # nothing changed, so nothing was published

    versions.publish(versions.read_current(spark, path).limit(1), path)
    assert versions.read_current(spark, path).count() == 1 and opened.count() == len(first)


def _applied(old: dict, changes: list, keys: int) -> dict:
    out = dict(old)
    for kind, key, row in changes:
        if kind == "REMOVIDA":
            assert out.pop(key) == row
        else:
            assert (key in out) == (kind == "ALTERADA")
            out[key] = row
    return out


def test_changes_turn_the_old_base_into_the_new_one(spark, scratch):
    folder = str(data_root() / "sf0.01")
    keys = ["cd_contrato", "prestacao_atual", "vencimento_atual", "valor_atual"]

    def by_key(df):
        rest = [c for c in df.columns if c not in [*keys, "mudanca", "colunas"]]
        return {tuple(r[k] for k in keys): tuple(r[c] for c in rest) for r in df.collect()}

    for day in (DAY - dt.timedelta(days=1), DAY, DAY):  # the second and third run find the first one's base
        changes = bases.portfolio_changes(spark, folder, day, output=scratch)
    old, new = (by_key(bases.portfolio_master(spark, folder, day)) for day in (DAY - dt.timedelta(days=1), DAY))
    kinds = {tuple(r[k] for k in keys): (r.mudanca, r.colunas) for r in changes.collect()}
    assert {k for k, _ in kinds.values()} >= {"ALTERADA"} and all((c is None) == (k != "ALTERADA") for k, c in kinds.values())
    assert _applied(old, [(kinds[k][0], k, row) for k, row in by_key(changes).items()], 4) == new
    assert sorted(p.name for p in Path(f"{scratch}/portfolio_changes").iterdir()) == [f"data_ref={DAY - dt.timedelta(days=1)}", f"data_ref={DAY}"]
    assert bases.portfolio_changes(spark, folder, DAY, dias=0, output=scratch).count() == 0


def test_changed_rows_with_nulls(spark):
    schema = "k int, j int, a string, b int"
    old = spark.createDataFrame([(1, None, "x", 1), (2, 2, "x", None), (3, 3, None, 3), (4, 4, "gone", 4)], schema)
    new = spark.createDataFrame([(1, None, "x", 1), (2, 2, "y", 2), (3, 3, None, None), (None, None, "new", 5)], schema)
    found = {tuple(r) for r in changed_rows(old, new, ["k", "j"]).withColumn("colunas", F.array_join("colunas", ",")).collect()}
    assert found == {(2, 2, "ALTERADA", "a,b", "y", 2), (3, 3, "ALTERADA", "b", None, None), (4, 4, "REMOVIDA", None, "gone", 4), (None, None, "INCLUIDA", None, "new", 5)}


def test_list_conflicts_equal_brute_force(spark, odd):
    folder = str(data_root() / "sf0.01")
    t = tables(spark, folder)
    owners = {("A", r[0]): r[1] for r in persons.owners_a(t).collect()} | {("B", r[0]): r[1] for r in persons.owners_b(t).collect()}
    out = {(r.origem, r.id) for r in exclusions.exclusions_agreements(spark, folder, DAY).collect()}
    out |= {("A", r.id_contr) for r in exclusions.exclusions_contacted(spark, folder, DAY).collect()}
    lists, contracts = defaultdict(set), defaultdict(set)
    for schema, jobs, column in (("A", conflicts.LISTS_A, "id_contr"), ("B", conflicts.LISTS_B, "cd_contrato")):
        for name, job in jobs.items():
            for r in job(spark, folder, DAY).select(column).collect():
                person = owners.get((schema, r[0]))
                if person:
                    lists[person].add(name)
                    contracts[person].add((schema, r[0]))
    want = {p: (sorted(names), len(contracts[p]), bool(contracts[p] & out)) for p, names in lists.items() if len(names) > 1 or contracts[p] & out}
    found = conflicts.contact_list_conflicts(spark, folder, DAY).collect()
    assert {r.cpf: tuple(r)[1:] for r in found} == want and len(found) == len(want) > 10
    assert conflicts.contact_list_conflicts(spark, odd, DAY).count() >= 0
