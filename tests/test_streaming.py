"""Stream jobs survive stops and restarts: same result as one pass, no id twice.

The event table is cut into files that arrive out of order, with a file of
exact repeats and late rows; the stream consumes part of them, stops, and
resumes from its checkpoint when the rest arrive.
"""

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from arrears.plans import _sql, maintenance
from arrears.sources.tables import tables
from arrears.streaming import events
from tests.oracle import assert_same


def _event_files(spark, root, folder, parts=4):
    hist = tables(spark, root).historico
    chunks = hist.withColumn("_p", F.pmod(F.xxhash64("id_contr", "data", "codigo"), F.lit(parts)))
    staged = Path(folder) / "staged"
    for p in range(parts):
        chunks.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(str(staged / f"p{p}"))
    # Repeats of the first part arrive again as a later file.
    chunks.filter(F.col("_p") == 0).drop("_p").coalesce(1).write.parquet(str(staged / "again"))
    files = []
    for name in ["p2", "p0", "again", "p3", "p1"]:
        files.append(next((staged / name).glob("part-*.parquet")))
    return files


def _deliver(files, inbox):
    inbox.mkdir(parents=True, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, inbox / f"historico-{i:03d}-{f.parent.name}.parquet")


def test_first_seen_ledger_resumes(spark, sf0001, scratch):
    files = _event_files(spark, sf0001, scratch)
    inbox = Path(scratch) / "inbox"
    _deliver(files[:2], inbox)
    out, ckpt = f"{scratch}/ledger", f"{scratch}/ckpt"
    events.start_first_seen(events.event_stream(spark, str(inbox), max_files=1), out, ckpt).awaitTermination()
    _deliver(files, inbox)
    events.start_first_seen(events.event_stream(spark, str(inbox), max_files=1), out, ckpt).awaitTermination()
    ledger = events.read_first_seen(spark, out)
    assert ledger.count() == ledger.select("id_contr").distinct().count()
    assert_same(ledger, sf0001, _sql.load("first_seen_ledger_stream"))


def test_contacted_stream_resumes_without_repeats(spark, sf0001, scratch):
    files = _event_files(spark, sf0001, scratch)
    inbox = Path(scratch) / "inbox"
    _deliver(files[:3], inbox)
    feed, ckpt = f"{scratch}/feed", f"{scratch}/ckpt"
    stream = events.event_stream(spark, str(inbox), max_files=1)
    events.start_contacted(spark, stream, sf0001, feed, ckpt).awaitTermination()
    _deliver(files, inbox)
    stream = events.event_stream(spark, str(inbox), max_files=1)
    events.start_contacted(spark, stream, sf0001, feed, ckpt).awaitTermination()
    lines = events.read_feed_lines(spark, feed)
    raw = [p for p in Path(feed).glob("dia=*/part-*")]
    assert raw and all(p.read_text().startswith("A|A|") for p in raw if p.stat().st_size)
    assert lines.count() == lines.select("dia", "id_contr").distinct().count()
    assert_same(lines, sf0001, _sql.load("exclusions_contacted_stream"))


def test_last_contact_merge_is_idempotent(spark, sf0001, scratch):
    assert maintenance.phone_last_cpc_upsert(spark, sf0001, output=scratch).filter("alterado").count() > 0
    assert maintenance.phone_last_cpc_upsert(spark, sf0001, output=scratch).filter("alterado").count() == 0
