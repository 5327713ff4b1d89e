"""One entry point for every daily collection job of a run date.

Each job's output is computed and written under ``<output>/<job>`` for the
run date; the result reports the rows each job delivered. Every file goes
through Spark's commit protocol, so a failing job leaves no partial output,
and the agreement feed is staged whole before it and the ledger are written.
A failing job fails the run. Rerunning a date replaces that date's outputs
and adds nothing to the ledger.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from arrears.plans import bases, campaigns, dialer, exclusions, messages, reminders
from arrears.settings import output_dir, run_date
from arrears.sources.sinks import write_by_segment, write_delimited, write_exclusions, write_snapshot
from arrears.sources.tables import tables

DAILY_JOBS = {
    "due_reminders_b": reminders.due_reminders_b,
    "due_reminders_a": reminders.due_reminders_a,
    "due_today": reminders.due_today,
    "broken_agreements": reminders.broken_agreements,
    "daily_production": reminders.daily_production,
    "exclusions_agreements": exclusions.exclusions_agreements,
    "exclusions_contacted": exclusions.exclusions_contacted,
    "exclusions_wrong_number": exclusions.exclusions_wrong_number,
    "whatsapp_batches_late": campaigns.whatsapp_batches_late,
    "whatsapp_batches_early": campaigns.whatsapp_batches_early,
    "message_report_daily": messages.message_report_daily,
    "abandoned_cart": bases.abandoned_cart,
    "portfolio_master": bases.portfolio_master,
    "whatsapp_contact_base": campaigns.whatsapp_contact_base,
    "payment_sms": campaigns.payment_sms,
    "payment_whatsapp": campaigns.payment_whatsapp,
    "running_agreements": bases.running_agreements,
    "ivr_locator": dialer.ivr_locator,
    "ivr_message": dialer.ivr_message,
    "ivr_negotiator": dialer.ivr_negotiator,
}

FEEDS = {"exclusions_contacted", "exclusions_wrong_number"}
NO_RUN_DATE = {"ivr_locator"}
# Lists that leave no file at all for a day without rows.
SKIP_EMPTY = {"abandoned_cart", "due_today", "broken_agreements"}


def run_job(spark: SparkSession, name: str, source, as_of, out: str, key=None, templates: dict | None = None) -> int:
    """Compute one job for ``as_of``, write its outputs under ``out/name`` and return its rows."""
    path = f"{out}/{name}"
    day = f"{as_of:%Y%m%d}"
    if name == "exclusions_agreements":
        lines, _ = exclusions.publish_agreement_feed(spark, source, f"{path}/{day}", f"{out}/ledger", as_of)
        return lines
    if name == "message_report_daily":
        report, audit, enriched = messages.message_report_with_audit(spark, source, as_of, key)
        enriched.persist(StorageLevel.DISK_ONLY)
        try:
            rows = write_delimited(report, f"{path}/{day}/relatorio", bom=True)
            write_delimited(audit, f"{path}/{day}/auditoria")
        finally:
            enriched.unpersist()
        return rows
    job = DAILY_JOBS[name]
    text = (templates or {}).get(name)
    if text is not None:
        df = job(spark, source, as_of, text)
    else:
        df = job(spark, source) if name in NO_RUN_DATE else job(spark, source, as_of)
    if name in FEEDS:
        return write_exclusions(df, f"{path}/{day}")
    if name in ("payment_sms", "payment_whatsapp"):
        return write_by_segment(df, f"{path}/{day}", "segmento")
    if name.startswith("whatsapp_batches"):
        return campaigns.publish_whatsapp_batches(df, f"{path}/{day}")
    return write_snapshot(df, path, as_of, style="yyyy-MM-dd", on_empty="skip" if name in SKIP_EMPTY else "write")


def daily_batch_run(spark: SparkSession, source, as_of=None, output: str | None = None, jobs=None,
                    parallel: int = 4, key=None, templates: dict | None = None) -> DataFrame:
    """Run every daily job for ``as_of``, write its outputs, and report rows per job.

    The jobs are independent, so up to ``parallel`` of them are submitted at
    once from a thread pool; the cluster runs their stages side by side. The
    first failing job fails the run. ``key`` decrypts the messages. ``templates``
    holds the campaign texts: ``payment_sms`` a text per portfolio code,
    ``payment_whatsapp`` one text.
    """
    t = tables(spark, source)
    d = run_date(spark, as_of)
    out = output_dir(spark, output)
    names = list(jobs or DAILY_JOBS)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(lambda name: (name, run_job(spark, name, t, d, out, key, templates)), names))
    return spark.createDataFrame(counts, "job string, linhas bigint")
