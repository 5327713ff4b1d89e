from arrears.plans import _sql, reminders
from tests.oracle import assert_same


def test_due_reminders_b(spark, sf001):
    assert_same(reminders.due_reminders_b(spark, sf001), sf001, _sql.load("due_reminders_b"))


def test_broken_agreements(spark, sf001):
    assert_same(reminders.broken_agreements(spark, sf001), sf001, _sql.load("broken_agreements"))


def test_daily_production(spark, sf001):
    assert_same(reminders.daily_production(spark, sf001), sf001, _sql.load("daily_production"))
