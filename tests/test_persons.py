"""Person-level reports: SQL over decrypted fields, and brute-force versions of groups, peaks and reach."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from arrears.functions.columns import padded_tax_id
from arrears.operators.graph import connected_groups, star_links
from arrears.plans import _sql, messages, persons
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, odd):
    return odd if request.param == "odd" else str(data_root() / request.param)


@pytest.fixture(scope="module")
def plaintext(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plain") / "mensagem_texto")
    messages.message_decrypt(spark, folder).write.parquet(path)
    return {"mensagem_texto": path}


@pytest.fixture(scope="module")
def timeline(spark, folder):
    return [tuple(r) for r in persons.debtor_timeline(spark, folder).collect()]


def test_timeline_matches_sql(spark, folder, plaintext):
    sql = _sql.load("debtor_timeline", _sql.PLAINTEXT)
    assert assert_same(persons.debtor_timeline(spark, folder), folder, sql, extra=plaintext) > 1000


def _contact_days(timeline):
    days = defaultdict(Counter)
    for cpf, _, moment, kind, *_ in timeline:
        if kind in (persons.EVENT_A, persons.EVENT_B, persons.MESSAGE):
            days[cpf][moment.date()] += 1
    return days


@pytest.mark.parametrize("span", [1, 7])
def test_peak_of_contacts_equals_brute_force(spark, folder, timeline, span):
    want = {}
    for cpf, days in _contact_days(timeline).items():
        sums = {end: sum(days[end - dt.timedelta(days=i)] for i in range(span)) for end in list(days)}
        peak = max(sums.values())
        want[cpf] = (sum(days.values()), sum(n > 0 for n in days.values()), peak, min(d for d, n in sums.items() if n == peak))
    found = persons.contact_pressure(spark, folder, dias=span).collect()
    assert {r.cpf: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_reach_is_close_to_exact_counts_and_days_are_replaced(spark, folder, timeline, scratch):
    people = defaultdict(set)
    for cpf, _, moment, kind, *_ in timeline:
        if kind in (persons.EVENT_A, persons.EVENT_B, persons.MESSAGE):
            people[kind, moment.date()].add(cpf)
            people[persons.ALL_CHANNELS, moment.date()].add(cpf)
    path = f"{scratch}/reach"
    found = {(r.canal, r.dia): r for r in persons.contact_reach(spark, folder, path=path).collect()}
    assert set(found) == set(people)
    for (channel, day), row in found.items():
        for days in (1, 7, 30):
            exact = len(set().union(*(people.get((channel, day - dt.timedelta(days=i)), ()) for i in range(days))))
            assert abs(row[f"pessoas_{days}"] - exact) <= 0.05 * exact

    last = max(day for _, day in people)
    persons.store_reach(spark, folder, path, start=last)
    stored = spark.read.schema("canal string, resumo binary, dia date").parquet(path)
    assert {(r.canal, r.dia): tuple(r) for r in persons.reach_of(stored).collect()} == {k: tuple(r) for k, r in found.items()}


def _groups(members):
    """Union-find over (member, value) pairs."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for member, value in members:
        a, b = find(("m", member)), find(("v", value))
        root[max(a, b)] = min(a, b)
    return {x[1]: find(x)[1] for x in list(root) if x[0] == "m"}


def test_linked_debtors_equal_brute_force(spark, folder):
    def rows(sql):
        return duckdb.sql(sql.format(*(f"'{folder}/{t}.parquet'" for t in ("contrato", "telefone", "cadcontrato", "cadcontato")))).fetchall()

    def tax_id(text):
        digits = "".join(c for c in text or "" if c in "0123456789")
        return digits.rjust(11, "0") if digits else None

    people = {tax_id(r[0]) for r in rows("SELECT cpf FROM {0} UNION SELECT cpf FROM {1} UNION SELECT cpf FROM {2}")} - {None}
    raw = rows("""SELECT cpf, ddd, numero, NULL FROM {1} UNION ALL SELECT cpf, NULL, NULL, email FROM {0}
        UNION ALL SELECT k.cpf, ddd, numero, NULL FROM {3} f JOIN {2} k USING (cd_contrato) WHERE canal = 'FONE'
        UNION ALL SELECT k.cpf, NULL, NULL, endereco FROM {3} f JOIN {2} k USING (cd_contrato) WHERE canal = 'EMAIL'""")
    values = set()
    for cpf, area, number, mail in raw:
        digits = "".join(c for c in (area or "") + (number or "") if c in "0123456789")
        if area is not None and number is not None and len(digits) in (10, 11):
            values.add((tax_id(cpf), digits))
        if mail and "@" in mail:
            values.add((tax_id(cpf), mail.strip().lower()))
    values = {v for v in values if v[0]}
    holders = Counter(v for _, v in values)
    common = Counter(p for p, v in values if holders[v] > 1)
    groups = {p: p for p in people} | _groups(values)
    # Union-find keeps the smallest tagged node, so a person stands for the group.
    sizes = Counter(groups.values())
    found = persons.linked_debtors(spark, folder).collect()
    assert {r.cpf: tuple(r)[1:] for r in found} == {p: (g, sizes[g], common[p]) for p, g in groups.items()}
    assert len(found) == len(people) and max(sizes.values()) > 1


def test_groups_follow_long_chains_and_shared_values_give_few_links(spark):
    # Made up for the test: a chain of 40 members, a value that 300 members share, and loose ends.
    chain = [(f"c{i:03}", f"v{i + j}") for i in range(40) for j in (0, 1)]
    crowd = [(f"k{i:03}", "shared") for i in range(300)]
    members = spark.createDataFrame(chain + crowd + crowd[:9] + [("z", "alone")], "m string, v string")
    links = star_links(members, "m", "v")
    assert links.count() == 39 + 299
    found = {r.member: r.group for r in connected_groups(links).collect()}
    assert found == {m: "c000" for m, _ in chain} | {m: "k000" for m, _ in crowd}
    assert connected_groups(links.limit(0)).count() == 0


def test_padded_tax_id(spark):
    df = spark.createDataFrame([("123.456-7",), ("12345678901234",), ("x",), (None,)], "c string")
    assert [r[0] for r in df.select(padded_tax_id("c")).collect()] == ["00001234567", "12345678901234", None, None]
