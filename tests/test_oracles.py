"""Each job against its reference SQL (DuckDB over the same Parquet tables).

Jobs whose result is empty at sf0.01 for the default run date are also
compared at sf0.1, where every daily job finds work.
"""

import pytest

from arrears.plans import _sql, aging, analytics, bases, campaigns, contacts, dialer, exclusions, ingest, maintenance, messages, recovery, reminders, reports
from arrears.streaming import events
from tests.conftest import data_root
from tests.oracle import assert_same

JOBS = {
    "agreement_receivables_b": recovery.agreement_receivables_b,
    "agreement_cure_by_band": recovery.agreement_cure_by_band,
    "recovery_curves": recovery.recovery_curves,
    "sql_report": reports.sql_report,
    "agreement_outcomes": analytics.agreement_outcomes,
    "aging_roll_rates": analytics.aging_roll_rates,
    "contact_hour_profile": analytics.contact_hour_profile,
    "lot_delivery_rates": messages.lot_delivery_rates,
    "contact_coverage": analytics.contact_coverage,
    "skip_trace_candidates": analytics.skip_trace_candidates,
    "collector_productivity": analytics.collector_productivity,
    "due_reminders_b": reminders.due_reminders_b,
    "due_reminders_a": reminders.due_reminders_a,
    "due_today": reminders.due_today,
    "broken_agreements": reminders.broken_agreements,
    "daily_production": reminders.daily_production,
    "exclusions_agreements": exclusions.exclusions_agreements,
    "exclusions_contacted": exclusions.exclusions_contacted,
    "exclusions_wrong_number": exclusions.exclusions_wrong_number,
    "exclusion_feed_lines": exclusions.exclusion_feed_lines,
    "first_seen_ledger": exclusions.first_seen_ledger,
    "whatsapp_batches_late": campaigns.whatsapp_batches_late,
    "whatsapp_batches_early": campaigns.whatsapp_batches_early,
    "campaign_batches": campaigns.campaign_batches,
    "whatsapp_contact_base": campaigns.whatsapp_contact_base,
    "payment_sms": campaigns.payment_sms,
    "payment_whatsapp": campaigns.payment_whatsapp,
    "abandoned_cart": bases.abandoned_cart,
    "portfolio_master": bases.portfolio_master,
    "running_agreements": bases.running_agreements,
    "blocked_phone_audit": bases.blocked_phone_audit,
    "ivr_locator": dialer.ivr_locator,
    "ivr_message": dialer.ivr_message,
    "ivr_negotiator": dialer.ivr_negotiator,
    "days_past_due_b": aging.days_past_due_b,
    "aging_bucket_a": aging.aging_bucket_a,
    "aging_bucket_b": aging.aging_bucket_b,
    "next_instalment_b": aging.next_instalment_b,
    "instalment_value": aging.instalment_value,
    "last_payment_per_agreement": aging.last_payment_per_agreement,
    "latest_agreement_with_ties": aging.latest_agreement_with_ties,
    "due_date_calendar": aging.due_date_calendar,
    "follow_up_times": aging.follow_up_times,
    "contact_recency_b": aging.contact_recency_b,
    "status_labels_a": aging.status_labels_a,
    "debtor_state_names": aging.debtor_state_names,
    "formatted_balance": aging.formatted_balance,
    "latest_phone_by_cpf": contacts.latest_phone_by_cpf,
    "best_mobile_by_contract": contacts.best_mobile_by_contract,
    "unblocked_phones": contacts.unblocked_phones,
    "blocked_number_matches": contacts.blocked_number_matches,
    "phone_slots_by_cpf": contacts.phone_slots_by_cpf,
    "ranked_phone_list": contacts.ranked_phone_list,
    "ranked_contacts_b": contacts.ranked_contacts_b,
    "best_email_b": contacts.best_email_b,
    "best_email_by_cpf": contacts.best_email_by_cpf,
    "phone_validity": contacts.phone_validity,
    "first_mobile_from_text": contacts.first_mobile_from_text,
    "phone_list_from_text": contacts.phone_list_from_text,
    "unified_debtor_contacts": contacts.unified_debtor_contacts,
    "contracts_without_contact_b": contacts.contracts_without_contact_b,
    "event_keyword_matches": contacts.event_keyword_matches,
    "delimited_export": contacts.delimited_export,
    "debtor_profile_by_cpf": messages.debtor_profile_by_cpf,
    "message_status_summary": messages.message_status_summary,
    "ingest_contracts_a": ingest.ingest_contracts_a,
    "ingest_phones_a": ingest.ingest_phones_a,
    "ingest_contracts_b": ingest.ingest_contracts_b,
    "ingest_instalments_b": ingest.ingest_instalments_b,
    "ingest_contacts_b": ingest.ingest_contacts_b,
    "ingest_contact_events": ingest.ingest_contact_events,
    "phone_last_cpc_upsert": maintenance.phone_last_cpc_upsert,
    "first_seen_ledger_stream": events.first_seen_ledger_stream,
    "exclusions_contacted_stream": events.exclusions_contacted_stream,
}

NAMES = [n for n in JOBS if n in set(_sql.available())]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    sql = _sql.load(name)
    small = str(data_root() / "sf0.01")
    n = assert_same(JOBS[name](spark, small), small, sql, allow_empty=True)
    if n == 0:
        big = str(data_root() / "sf0.1")
        assert_same(JOBS[name](spark, big), big, sql)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_same(JOBS[name](spark, odd), odd, _sql.load(name), allow_empty=True)


def test_every_sql_file_has_a_job():
    assert set(_sql.available()) <= set(JOBS)
