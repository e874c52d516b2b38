"""Feeds and publishing: bootstrap topics from extracts, turn row versions
into update events, and publish changelogs as keyed JSON topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import encode as E
from keyfold.operators import portfolio as P
from keyfold.operators.decode import POSITION
from keyfold.plans.portfolio import SLOTS, merged_log
from keyfold.session import run_dir
from keyfold.sources.sinks import print_lines, write_table
from keyfold.sources.topics import read_table
from keyfold.spec import CLIENTS, PAYMENTS, EntitySpec

DEFAULT_PARTITIONS = 8


def insert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert events for the distinct, complete rows of the client extract."""
    return E.insert_feed(read_table(spark, data_dir, "client_export"), CLIENTS)


def update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert then update events from successive payment versions per client."""
    versions = read_table(spark, data_dir, "payment_versions")
    return E.update_feed(versions, PAYMENTS)


def _publish(events: DataFrame, spec: EntitySpec, topic: str, partitions: int) -> DataFrame:
    key = E.message_key(spec, F.col("after"))
    value = E.envelope_json(F.col("before"), F.col("after"), F.col("op"))
    return events.select(
        F.lit(topic).alias("topic"),
        E.partition_of(key, partitions).alias("partition"),
        key.alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        *[c for c in events.columns if c.startswith("_o")])


def publish_insert_feed(spark: SparkSession, data_dir: str,
                        partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Bootstrap the clients topic from the extract; written to a file sink
    with the topic-record columns."""
    recs = _publish(insert_feed(spark, data_dir), CLIENTS, "clients", partitions)
    return write_table(recs, run_dir(spark, "topic-clients"))


def publish_update_feed(spark: SparkSession, data_dir: str,
                        partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Publish the payment version feed, in version order per client."""
    ev = update_feed(spark, data_dir).withColumn("_o1", F.col("clientId")).withColumn("_o2", F.col("version"))
    recs = E.assign_offsets(_publish(ev, PAYMENTS, "payments", partitions), ["_o1", "_o2"])
    out = recs.select("topic", "partition", "offset", "key", "value")
    return write_table(out, run_dir(spark, "topic-payments"))


def portfolio_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.changelog_envelopes(P.portfolio_steps(merged_log(spark, data_dir), SLOTS))


def publish_portfolio_changelog(spark: SparkSession, data_dir: str,
                                partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Publish the portfolio changelog to the portfolio topic, keyed by client,
    offsets in changelog order within each partition."""
    ev = portfolio_change_events(spark, data_dir)
    key = F.encode(F.to_json(F.struct(F.col("clientId"))), "UTF-8")
    value = E.envelope_json(F.col("before"), F.col("after"), F.col("op"))
    recs = ev.select(
        F.lit("portfolio").alias("topic"),
        E.partition_of(key, partitions).alias("partition"),
        key.alias("key"), F.encode(value, "UTF-8").alias("value"),
        *[F.col(c).alias(f"_o_{c}") for c in POSITION])
    out = E.assign_offsets(recs, [f"_o_{c}" for c in POSITION]).select(
        "topic", "partition", "offset", "key", "value")
    return write_table(out, run_dir(spark, "topic-portfolio"))


def labelled_console_output(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Each input's changelog and the portfolio changelog under a label, as a
    console sink prints them.  With ``show`` every row is printed by the worker
    that holds it.  Each changelog is written as a table, so it is made only once."""
    from keyfold.plans import portfolio as PF
    from keyfold.plans import tables as TB

    parts = {
        "clients": TB.client_normalized_changelog(spark, data_dir),
        "companies": TB.company_normalized_changelog(spark, data_dir),
        "payments": TB.payment_normalized_changelog(spark, data_dir),
        "portfolio": PF.portfolio_changelog(spark, data_dir),
    }
    out = None
    for label, df in parts.items():
        payload = [c for c in df.columns if c not in ("clientId", "kind", "topic", "partition", "offset", "timestamp")]
        lab = df.select(F.lit(label).alias("label"), "kind", "clientId",
                        F.to_json(F.struct(*payload), E.JSON_OPTIONS).alias("row"),
                        "topic", "partition", "offset", "timestamp")
        lab = write_table(lab, run_dir(spark, f"labelled-{label}"))
        if show:
            print_lines(lab.select(F.format_string("%s> %s %s %s", "label", "kind", "clientId", "row")))
        out = lab if out is None else out.unionByName(lab)
    return out
