"""The daily run writes every job's files and reports the rows each job delivered."""

import datetime as dt
from pathlib import Path

from arrears.plans import daily
from arrears.sources.ledger import read_ledger


def test_daily_run_counts_and_rerun(spark, sf0001, scratch):
    day = dt.date(2024, 6, 28)
    out = f"{scratch}/out"
    jobs = ["due_reminders_a", "due_today", "exclusions_agreements", "payment_sms", "portfolio_master",
            "whatsapp_batches_late", "message_report_daily"]
    first = {r["job"]: r["linhas"] for r in daily.daily_batch_run(spark, sf0001, day, out, jobs).collect()}
    assert set(first) == set(jobs)
    for name in jobs:
        job = daily.DAILY_JOBS[name]
        assert first[name] == job(spark, sf0001, day).count(), name
    assert any(Path(out, "portfolio_master").glob("data_ref=2024-06-28/part-*"))
    feed = Path(out, "exclusions_agreements", "20240628")
    lines = [l for p in sorted(feed.glob("part-*")) for l in p.read_text().splitlines()]
    assert len(lines) == first["exclusions_agreements"] > 0
    ledger = read_ledger(spark, f"{out}/ledger")
    assert ledger.count() == ledger.select("id").distinct().count() > 0
    ledger_lines = [r[0] for r in spark.read.text(f"{out}/ledger").collect() if r[0]]
    assert any(Path(out, "message_report_daily", "20240628", "auditoria").glob("part-*"))
    # An empty day-list leaves no folder behind.
    if first["due_today"] == 0:
        assert not Path(out, "due_today", "data_ref=2024-06-28").exists()
    again = {r["job"]: r["linhas"] for r in daily.daily_batch_run(spark, sf0001, day, out, jobs).collect()}
    assert again == first
    # The rerun appends no ledger line: every id was logged on the first run.
    assert sorted(r[0] for r in spark.read.text(f"{out}/ledger").collect() if r[0]) == sorted(ledger_lines)
    rows = spark.read.option("header", "true").option("sep", ";").csv(f"{out}/portfolio_master")
    assert rows.count() == first["portfolio_master"]
