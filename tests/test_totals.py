"""Totals kept by differences equal those computed from all records, whatever the order of arrival."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from keyfold.plans import portfolio as PF
from keyfold.plans import tables as TB
from keyfold.sources.topics import FileTopics
from keyfold.streaming import jobs as SJ
from keyfold.streaming import totals as ST
from test_streaming import counter, split_topics


@pytest.fixture(scope="module")
def mixed_run(spark, small_dir):
    """Records arrive in random order in three batches; the job stops after the second one."""
    topics, run = tempfile.mkdtemp(prefix="keyfold-mixed-"), SJ.StreamRun(tempfile.mkdtemp(prefix="keyfold-totals-"), 1)
    for upto in (2, 3):
        split_topics(small_dir, topics, 3, shuffle=True, upto=upto)
        ST.run_totals(spark, FileTopics(topics), run)
    return run


def company_totals(spark, folder):
    clients = TB.client_company_join(spark, folder)
    paid = TB.payment_multiset(spark, folder).groupBy("clientId").agg(
        F.sum("copies").alias("payments"), F.sum(F.col("amount") * F.col("copies")).alias("worth"))
    return clients.join(paid, "clientId", "left").groupBy("companyId").agg(
        F.count("*").alias("clients"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("worth"), F.lit(0)).alias("total_amount"))


def test_company_totals(spark, small_dir, mixed_run):
    got = ST.read_company_totals(spark, mixed_run)
    assert counter(got) == counter(company_totals(spark, small_dir), got.columns)


def test_keyless_join(spark, small_dir, mixed_run):
    got = ST.read_keyless(spark, mixed_run)
    assert counter(got) == counter(PF.portfolio_keyless_payments(spark, small_dir), got.columns)


def test_each_record_is_stored_once(spark, small_dir, mixed_run):
    stored = spark.read.parquet(mixed_run.sink("records"))
    places = counter(stored.select("topic", "partition", "offset"))
    assert max(places.values()) == 1
    assert len(places) == sum(TB.I.raw(spark, small_dir, t).select("partition", "offset").distinct().count()
                              for t in ("clients", "companies", "payments"))


def test_replay_after_a_stop_in_the_swap(spark):
    """The swap of a batch was cut off after a bucket went; its replay must not count from nothing."""
    from keyfold.sources import sinks

    path = os.path.join(tempfile.mkdtemp(prefix="keyfold-swap-"), "table")
    add = ST.plus("before", "n")
    one = spark.createDataFrame([(1, 5), (2, 7)], "k int, n long")
    two = spark.createDataFrame([(1, 10)], "k int, n long")
    sinks.update_values(spark, one, add, "bigint", path, ["k"], 0)
    sinks.update_values(spark, two, add, "bigint", path, ["k"], 1)
    for folder in os.listdir(f"{path}/data"):
        for name in os.listdir(f"{path}/data/{folder}") if folder.startswith("_bucket=") else []:
            if spark.read.parquet(f"{path}/data/{folder}").where("k = 1").count():
                os.remove(f"{path}/data/{folder}/{name}")
                break
    assert {(r.k, r.after) for r in sinks.bucketed_rows(spark, path, 1).collect()} == {(1, 15), (2, 7)}
    for _ in range(2):
        changed = sinks.update_values(spark, two, add, "bigint", path, ["k"], 1).collect()
        assert [tuple(r) for r in changed] == [(1, 5, 15)]
        assert {(r.k, r.after) for r in sinks.bucketed_rows(spark, path).collect()} == {(1, 15), (2, 7)}
