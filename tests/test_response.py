"""What contacts achieve, against brute-force versions over the decrypted fields."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest

from arrears.plans import messages, persons, response
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, odd):
    return odd if request.param == "odd" else str(data_root() / request.param)


@pytest.fixture(scope="module")
def facts(spark, folder):
    """Sent SMS messages with their plaintexts, every person's timeline, and first names by tax id."""
    plain = {r.id_message: r for r in messages.message_decrypt(spark, folder).collect()}
    sent = duckdb.sql(f"""SELECT id_message, id_lot, id_foreign_book_business, sent_date FROM '{folder}/mensagem.parquet'
        JOIN (SELECT DISTINCT id_lot FROM '{folder}/lote.parquet' WHERE id_service_type = 1) USING (id_lot)
        WHERE sent_date IS NOT NULL""").fetchall()
    timeline = [tuple(r) for r in persons.debtor_timeline(spark, folder).collect()]
    names = defaultdict(set)
    for cpf, name in duckdb.sql(f"SELECT cpf, nome FROM '{folder}/contrato.parquet' UNION SELECT cpf, nome FROM '{folder}/cadcontrato.parquet'").fetchall():
        if _words(name):
            names[_tax_id(cpf)].add(_words(name)[0])
    return plain, sent, timeline, names


def _tax_id(text):
    digits = re.sub("[^0-9]", "", text or "")
    return digits.rjust(11, "0") if digits else None


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _rates(sent, timeline, days):
    """Per group of (group, cpf, sent): messages, debtors, and those who respond in A, B or either."""
    made = defaultdict(list)
    for cpf, _, moment, kind, *_ in timeline:
        if kind.startswith("ACORDO"):
            made[cpf].append((moment, kind[-1]))
    counts, people = Counter(), defaultdict(lambda: defaultdict(set))
    for group, cpf, moment in sent:
        counts[group] += 1
        if cpf:
            people[group][cpf] |= {end for at, end in made[cpf] if moment <= at <= moment + dt.timedelta(days=days)}
    return {
        g: (n, len(people[g]), *(sum(any(e in r for e in ends) for r in people[g].values()) for ends in ("A", "B", "AB")))
        for g, n in counts.items()
    }


@pytest.mark.parametrize("days", [1, 7, 90])
def test_campaign_response_equals_brute_force(spark, folder, facts, days):
    plain, sent, timeline, _ = facts
    want = _rates([((lot, book), _tax_id(plain[i].cpf), at) for i, lot, book, at in sent], timeline, days)
    found = response.campaign_response(spark, folder, dias=days).collect()
    assert {(r.id_lot, r.carteira): tuple(r)[2:7] for r in found} == want and len(found) == len(want)
    assert all(r.taxa == (r.respondentes / r.devedores if r.devedores else None) for r in found)
    assert days < 90 or sum(w[4] for w in want.values()) > 0


def test_agreements_answer_messages_at_both_ends_only(spark):
    # Made up for the test: one message, and agreements on, just within and just outside both ends of its seven days.
    start = dt.datetime(2024, 2, 27, 15, 30)
    for shift, want in [(0, 1), (-1, 0), (7 * 86400, 1), (7 * 86400 + 1, 0), (86400, 1)]:
        sent = spark.createDataFrame([("g", "1", start)], "g string, cpf string, sent_date timestamp_ntz")
        made = spark.createDataFrame([("1", persons.AGREEMENT_B, start + dt.timedelta(seconds=shift))], "cpf string, tipo string, momento timestamp_ntz")
        row = response.responses(sent, ["g"], made, 7).first()
        assert (row.respondentes_a, row.respondentes_b, row.respondentes) == (0, want, want), shift


def test_payment_attribution_equals_brute_force(spark, folder, facts):
    *_, timeline, _ = facts
    values = {("PAGAMENTO_A", i): v for i, v in duckdb.sql(
        f"SELECT id_acordo, (total::DECIMAL(22,6) / nullif(num_parcelas, 0)) FROM '{folder}/acordo.parquet'").fetchall()}
    values |= {("PAGAMENTO_B", i): v for i, v in duckdb.sql(f"SELECT id_parcela_acordo, valor FROM '{folder}/cadacordoparcela.parquet'").fetchall()}
    contacts = defaultdict(list)
    for cpf, order, moment, kind, _, code in timeline:
        if not kind.startswith(("PAGAMENTO", "ACORDO")):
            contacts[cpf].append((order, moment.date(), kind, code))
    counts, people, money = Counter(), defaultdict(set), defaultdict(float)
    for cpf, _, moment, kind, row_id, _ in timeline:
        if kind.startswith("PAGAMENTO"):
            before = [c for c in contacts[cpf] if 1 <= (moment.date() - c[1]).days <= 7]
            group = max(before)[2:] if before else (response.NO_CONTACT, None)
            counts[group] += 1
            people[group].add(cpf)
            money[group] += float(values[kind, row_id] or 0)
    found = response.payment_attribution(spark, folder).collect()
    assert {(r.tipo, r.codigo): (r.pagamentos, r.pessoas) for r in found} == {g: (n, len(people[g])) for g, n in counts.items()}
    for r in found:
        assert isinstance(r.valor, Decimal) and float(r.valor) == pytest.approx(money[r.tipo, r.codigo], abs=0.01)
    assert len(found) > 3


def test_wording_response_equals_brute_force(spark, folder, facts):
    plain, sent, timeline, names = facts
    texts = {i: _words(plain[i].texto) for i, *_ in sent if plain[i].texto is not None}
    holders = Counter(w for words in texts.values() for w in set(words))

    def wording(i):
        if i not in texts:
            return None
        own = names.get(_tax_id(plain[i].cpf), ())
        kept = [w if holders[w] > 1 and 100 * holders[w] >= len(texts) and w not in own and not re.search(r"\d", w) else "*" for w in texts[i]]
        return " ".join(w for j, w in enumerate(kept) if w != "*" or not j or kept[j - 1] != "*")

    want = _rates([(wording(i), _tax_id(plain[i].cpf), at) for i, _, _, at in sent], timeline, 7)
    found = response.wording_response(spark, folder).collect()
    assert {r.fraseologia: tuple(r)[1:4] for r in found} == {g: (w[0], w[1], w[4]) for g, w in want.items()}
    assert len(found) == len(want)
