"""Streaming jobs equal their batch forms for any split into micro-batches,
with a stop and restart from the checkpoint in between."""

import collections
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import SCHEMA, TABLE
from keyfold.plans import portfolio as PF
from keyfold.plans import tables as TB
from keyfold.sources.topics import FileTopics
from keyfold.streaming import jobs as SJ
from keyfold.streaming import totals as ST

CHUNKS = 4


def split_topics(src: str, dst: str, chunks: int, shuffle: bool = False, upto: int | None = None):
    """Write each topic log as ``chunks`` files; chunk i of every topic covers
    the same time span, so micro-batch i sees the events of that span.  With
    ``shuffle`` rows go to chunks at random (any arrival order)."""
    tables = {t: pq.read_table(os.path.join(src, f"{name}.parquet")).to_pylist() for t, name in TABLE.items()}
    stamps = sorted(r["timestamp"] for rows in tables.values() for r in rows)
    bounds = [stamps[len(stamps) * i // chunks] for i in range(1, chunks)]
    rng = random.Random(7)
    for topic, rows in tables.items():
        folder = os.path.join(dst, f"{TABLE[topic]}.parquet")
        os.makedirs(folder, exist_ok=True)
        parts = [[] for _ in range(chunks)]
        for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
            i = rng.randrange(chunks) if shuffle else sum(r["timestamp"] >= b for b in bounds)
            parts[i].append(r)
        for i, part in enumerate(parts[:upto]):
            path = os.path.join(folder, f"chunk-{i:03d}.parquet")
            if os.path.exists(path):
                continue
            pq.write_table(pa.Table.from_pylist(part, schema=SCHEMA), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dst


def counter(df, cols=None):
    cols = cols or df.columns
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def restarted(spark, small_dir):
    """Fold and slot-table jobs run over the first half of the chunks, then
    restarted from their checkpoints after the rest arrived."""
    dst = tempfile.mkdtemp(prefix="keyfold-stream-")
    root = tempfile.mkdtemp(prefix="keyfold-run-")
    runs = {
        "fold": SJ.StreamRun(f"{root}/fold", max_files_per_trigger=1),
        "slots": SJ.StreamRun(f"{root}/slots", max_files_per_trigger=1),
        "keyless": SJ.StreamRun(f"{root}/keyless", max_files_per_trigger=1),
    }
    for upto in (CHUNKS // 2, CHUNKS):
        split_topics(small_dir, dst, CHUNKS, upto=upto)
        topics = FileTopics(dst)
        SJ.run_batch_fold(spark, topics, runs["fold"], "default", {"changelog", "history", "input"})
        SJ.run_slot_tables(spark, topics, runs["slots"])
        ST.run_totals(spark, topics, runs["keyless"])
    return runs


def test_changelog_and_history_survive_restart(spark, small_dir, restarted):
    run = restarted["fold"]
    chg = SJ.read_appended(spark, run.sink("changelog"), SJ.CHANGELOG_DDL)
    assert counter(chg) == counter(PF.portfolio_changelog(spark, small_dir), chg.columns)
    hist = SJ.read_appended(spark, run.sink("history"), SJ.HISTORY_DDL)
    assert counter(hist) == counter(PF.portfolio_history(spark, small_dir), hist.columns)


def test_input_taps_equal_normalized_changelogs(spark, small_dir, restarted):
    run = restarted["fold"]
    for slot, fn in [("client", TB.client_normalized_changelog),
                     ("company", TB.company_normalized_changelog),
                     ("payment", TB.payment_normalized_changelog)]:
        tap = SJ.read_appended(spark, run.sink(f"input:{slot}"), SJ._input_ddl(SJ.SLOT_SPECS[slot]))
        assert counter(tap) == counter(fn(spark, small_dir), tap.columns), slot


def test_slot_tables_survive_restart(spark, small_dir, restarted):
    run = restarted["slots"]
    port = SJ._table_or_empty(spark, run.sink("portfolio"), SJ.PORTFOLIO, SJ.PORTFOLIO_DDL)
    assert counter(port) == counter(PF.portfolio_snapshot(spark, small_dir), port.columns)
    state = SJ._table_or_empty(spark, run.sink("slot_state"), ["clientId", *SJ.SLOTS], SJ.SLOT_DDL)
    assert counter(state) == counter(PF.slot_state(spark, small_dir), state.columns)


def test_state_job_and_late_records(spark, small_dir):
    """Shuffled arrival: the per-event rows are open, but folding the emitted
    changelog per client still gives the snapshot."""
    dst = split_topics(small_dir, tempfile.mkdtemp(prefix="keyfold-late-"), CHUNKS, shuffle=True)
    run = SJ.StreamRun(tempfile.mkdtemp(prefix="keyfold-run-"), max_files_per_trigger=1)
    SJ.run_batch_fold(spark, FileTopics(dst), run, "default", {"changelog"})
    rows = spark.read.parquet(run.sink("changelog")).collect()
    state = {}
    # Emission order: batch by batch, and by position inside a batch.
    for r in sorted(rows, key=lambda r: (r["batch_id"], r["timestamp"], r["topic"], r["partition"],
                                         r["offset"])):
        if r["kind"] == "-D":
            state.pop(r["clientId"], None)
        else:
            state[r["clientId"]] = tuple(r[c] for c in SJ.PORTFOLIO)
    snap = {r["clientId"]: tuple(r) for r in PF.portfolio_snapshot(spark, small_dir).collect()}
    assert state == snap


def test_keyless_join_over_batches(spark, small_dir, restarted):
    got = ST.read_keyless(spark, restarted["keyless"])
    assert counter(got) == counter(PF.portfolio_keyless_payments(spark, small_dir), got.columns)


def test_snapshot_tables_ignore_arrival_order(spark, small_dir):
    dst = split_topics(small_dir, tempfile.mkdtemp(prefix="keyfold-shuffled-"), CHUNKS, shuffle=True)
    run = SJ.StreamRun(tempfile.mkdtemp(prefix="keyfold-run-"), max_files_per_trigger=1)
    SJ.run_slot_tables(spark, FileTopics(dst), run)
    port = SJ._table_or_empty(spark, run.sink("portfolio"), SJ.PORTFOLIO, SJ.PORTFOLIO_DDL)
    assert counter(port) == counter(PF.portfolio_snapshot(spark, small_dir), port.columns)


def test_replayed_batch_does_not_duplicate(spark, small_dir):
    """Replaying a batch (as after a crash before the commit) rewrites the
    same output folder instead of appending."""
    d = tempfile.mkdtemp(prefix="keyfold-replay-")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    SJ.write_batch(df, d, 0)
    SJ.write_batch(df, d, 0)
    assert spark.read.parquet(d).count() == 1


def test_ingest_and_dedup_across_batches(spark, small_dir):
    """Copies of a record spread over different micro-batches count once."""
    from keyfold.plans import records as R

    dst = split_topics(small_dir, tempfile.mkdtemp(prefix="keyfold-ingest-"), CHUNKS, shuffle=True)
    run = SJ.StreamRun(tempfile.mkdtemp(prefix="keyfold-run-"), max_files_per_trigger=1)
    SJ.run_ingest(spark, FileTopics(dst), run)
    for name, batch_fn in [("clients", R.decode_client_events), ("companies", R.decode_company_events),
                           ("payments", R.decode_payment_events)]:
        kept = spark.read.parquet(run.sink(f"events:{name}")).drop("batch_id")
        assert counter(kept) == counter(batch_fn(spark, small_dir), kept.columns), name
    quarantine = None
    for name in ("clients", "companies", "payments"):
        q = SJ.read_appended(spark, run.sink(f"quarantine:{name}"), SJ.QUARANTINE_DDL)
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    assert counter(quarantine) == counter(R.decode_rejects(spark, small_dir), quarantine.columns)
