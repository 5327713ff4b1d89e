"""Plan shape of every job, and properties the campaign and dialer lists must keep."""

import re

import pytest
from pyspark.sql import functions as F

from arrears.functions.columns import digits_only
from arrears.plans import (
    aging, analytics, bases, campaigns, contacts, dialer, exclusions, ingest, maintenance, messages, reminders,
)

JOBS = [
    reminders.due_reminders_a, reminders.due_reminders_b, reminders.due_today, reminders.broken_agreements,
    reminders.daily_production, exclusions.exclusions_agreements, exclusions.exclusions_contacted,
    exclusions.exclusions_wrong_number, exclusions.first_seen_ledger, messages.message_report_daily,
    messages.message_report_period, messages.message_enrichment_audit, messages.lot_delivery_rates,
    bases.abandoned_cart, bases.portfolio_master, bases.running_agreements, bases.blocked_phone_audit,
    campaigns.payment_sms, campaigns.payment_whatsapp, dialer.ivr_locator, dialer.ivr_message, dialer.ivr_negotiator,
    ingest.ingest_phones_a, ingest.ingest_contact_events, ingest.ingest_messages, maintenance.phone_last_cpc_upsert,
    aging.aging_bucket_b, aging.next_instalment_b, contacts.unified_debtor_contacts, contacts.phone_slots_by_cpf,
    contacts.ranked_phone_list, contacts.contracts_without_contact_b, analytics.agreement_outcomes,
    analytics.aging_roll_rates, analytics.contact_hour_profile, analytics.contact_coverage,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_pair_explosion(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op
    # A window without a partition key runs in one task; none may sit over table rows.
    assert not re.search(r"Window \[[^\n]*\], \[\], ", plan)


def _digits(col):
    return digits_only(col)


def _blocked_numbers(spark, root):
    from arrears.sources.tables import tables

    b = tables(spark, root).telefone_bloqueado
    return {(r[0], r[1]) for r in b.select(F.nullif(_digits("cpf"), F.lit("")), F.concat("ddd", "numero")).collect()}


def test_campaign_lists_hold_no_blocked_phone(spark, sf001):
    from arrears.sources.tables import tables

    blocked = _blocked_numbers(spark, sf001)
    for job in (campaigns.whatsapp_batches_late, campaigns.whatsapp_batches_early):
        rows = job(spark, sf001).select(F.nullif(_digits("cpf"), F.lit("")).alias("k"), "telefone").collect()
        assert rows
        assert not {(r["k"], r["telefone"]) for r in rows} & blocked
    t = tables(spark, sf001)
    blocks = {(r[0], r[1], r[2]) for r in t.telefone_bloqueado.select(
        F.nullif(_digits("cpf"), F.lit("")), "ddd", "numero").collect()}
    usable = set()
    for r in t.telefone.select(F.nullif(_digits("cpf"), F.lit("")).alias("k"), "ddd", "numero").collect():
        if r["ddd"] is not None and r["numero"] is not None and (r["k"], r["ddd"], r["numero"]) not in blocks:
            usable.add((r["k"], "".join(ch for ch in r["ddd"] + r["numero"] if ch.isdigit())))
    for job, n in ((dialer.ivr_message, 10), (dialer.ivr_negotiator, 15)):
        slots = [f"telefone_{i:02d}" for i in range(1, n + 1)]
        rows = job(spark, sf001).select(F.nullif(_digits("cpf"), F.lit("")).alias("k"), *slots).collect()
        assert rows
        for r in rows:
            values = [r[s] for s in slots if r[s]]
            assert len(values) == len(set(values)), "a phone repeats in one row"
            # Every listed number comes from a phone of the same person that is not blocked under that person.
            assert all((r["k"], v) in usable for v in values)


def test_slots_never_repeat_and_are_gap_free(spark, sf001):
    out = dialer.ivr_locator(spark, sf001)
    names = [f"dddtelefone{i}" for i in range(1, 11)]
    for r in out.select(*names).collect():
        values = [r[n] for n in names]
        filled = [v for v in values if v is not None]
        assert filled and len(filled) == len(set(filled))
        assert values[: len(filled)] == filled
