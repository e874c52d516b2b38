"""Streams over sparse topics, and restarts under other session settings."""

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import Log, client, company, event, payment, printed
from keyfold.operators.changelog import expand_copies
from keyfold.plans import feeds
from keyfold.plans import portfolio as PF
from keyfold.sources.topics import FileTopics, spread
from keyfold.streaming import jobs as SJ
from keyfold.streaming import totals as ST
from test_streaming import split_topics


def rows(df, columns=None):
    return collections.Counter(tuple(r[c] for c in columns or df.columns) for r in df.collect())


def clients_log(count=12):
    log = Log()
    for i in range(1, count + 1):
        log.add("clients", event("c", after=client(i)))
        log.add("companies", event("c", after=company(i, 100 + i)))
        log.add("payments", event("c", after=payment(i, 10 * i)))
    return log


def test_restart_with_other_shuffle_partitions(spark):
    log = clients_log()
    log.add("payments", event("c", after=payment(3, 999)))
    whole, dst = log.write(), tempfile.mkdtemp(prefix="keyfold-topics-")
    fold, keyless = (SJ.StreamRun(tempfile.mkdtemp(prefix="keyfold-run-"), max_files_per_trigger=1) for _ in range(2))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        # The second chunk updates a client whose state the first one stored.
        for upto, partitions in ((1, 4), (2, 7)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            split_topics(whole, dst, 2, upto=upto)
            SJ.run_batch_fold(spark, FileTopics(dst), fold, "default", {"changelog"})
            ST.run_totals(spark, FileTopics(dst), keyless)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = SJ.read_appended(spark, fold.sink("changelog"), SJ.CHANGELOG_DDL)
    assert rows(got) == rows(PF.portfolio_changelog(spark, whole), got.columns)
    got = ST.read_keyless(spark, keyless)
    assert rows(got) == rows(PF.portfolio_keyless_payments(spark, whole), got.columns)


@pytest.mark.parametrize("job", [SJ.stream_portfolio_snapshot, SJ.stream_payment_snapshot,
                                 SJ.stream_portfolio_changelog, ST.stream_keyless_join])
def test_topics_without_events(spark, job):
    assert job(spark, Log().write()).count() == 0


def test_one_topic_empty_and_rejects_first(spark):
    log = Log()
    log.add("clients", b"not json")
    log.add("companies", b"not json")
    log.add("clients", event("c", after=client(1)))
    log.add("companies", event("c", after=company(1, 5)))
    dst = split_topics(log.write(), tempfile.mkdtemp(prefix="keyfold-topics-"), 2)
    for job, sink in ((SJ.run_batch_fold, "changelog"), (ST.run_totals, "keyless")):
        run = SJ.StreamRun(tempfile.mkdtemp(prefix="keyfold-run-"), max_files_per_trigger=1)
        job(spark, FileTopics(dst), run, *(["default", {"changelog"}] if sink == "changelog" else []))
    assert ST.read_keyless(spark, run).count() == 0


def test_many_copies_of_one_row(spark):
    counted = spark.createDataFrame([("a", 25_001), ("b", 1), ("c", 0)], "x string, copies long")
    assert {r.x: r["count"] for r in expand_copies(counted).groupBy("x").count().collect()} == {"a": 25_001, "b": 1}


def test_console_prints_every_row(spark):
    folder = clients_log(25).write()
    out = feeds.labelled_console_output(spark, folder, show=False)
    lines = printed("keyfold.plans.feeds", "labelled_console_output", folder)
    assert lines == {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert set(lines.values()) == {25}


def test_large_parts_of_a_log_are_spread(spark):
    """All records lie in one part: alone, or among as many empty ones as there are cores."""
    log = spark.range(8000).selectExpr("0 AS partition", "id AS offset")
    one, many = log.coalesce(1), log.repartition(16, "partition")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (spread(one), spread(many, always=True)):
            sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 8000 and len(sizes) == 8 and max(sizes) < 2000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
