"""From source extracts to a published portfolio, over topics all the way.

Extracts of the source tables fill two topics, the portfolio job follows them together with
the companies topic and publishes its changes to a topic of its own, and the
portfolio is read back from there as any other job would read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import changelog as C
from keyfold.operators import decode as D
from keyfold.operators import encode as E
from keyfold.plans import feeds
from keyfold.session import run_dir
from keyfold.sources.topics import TOPIC_SCHEMA, FileTopics, RoutedTopics
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS, PORTFOLIO_TABLE
from keyfold.streaming.jobs import PORTFOLIO, StreamRun, run_batch_fold


def fill_topics(spark: SparkSession, data_dir: str, topics) -> None:
    """Publish the client extract and the payment versions to their topics."""
    topics.write(E.assign_offsets(feeds.publish_insert_feed(spark, data_dir), ["key"]), CLIENTS.topic)
    topics.write(feeds.publish_update_feed(spark, data_dir), PAYMENTS.topic)


def follow_topics(spark: SparkSession, sources, out, run: StreamRun, show: bool = True) -> None:
    """Publish every change of the portfolio to a topic of ``out``, and print it with the changes that caused it.

    Goes on from its checkpoint after a stop.  ``run`` sets the limit per batch.
    """
    run_batch_fold(spark, sources, run, "default", {"changelog", "input"}, publish=PORTFOLIO_TABLE.topic, out=out,
                   quarantine=True, show=show)


def published_portfolio(records: DataFrame) -> DataFrame:
    """The portfolio that the records of its topic leave, one row for each client."""
    events = D.kept_events(D.decode_records(records, PORTFOLIO_TABLE), PORTFOLIO_TABLE)
    return C.snapshot(C.touches(events, PORTFOLIO_TABLE), PORTFOLIO_TABLE).select(*PORTFOLIO)


def extracts_to_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load topics from the extracts, run the portfolio job on them, and read back what it published."""
    root = run_dir(spark, "extracts")
    topics = FileTopics(f"{root}/topics", {t: t for t in (CLIENTS.topic, PAYMENTS.topic, PORTFOLIO_TABLE.topic)})
    fill_topics(spark, data_dir, topics)
    sources = RoutedTopics({CLIENTS.topic: topics, PAYMENTS.topic: topics, COMPANIES.topic: FileTopics(data_dir)})
    follow_topics(spark, sources, topics, StreamRun(f"{root}/job"))
    return published_portfolio(spark.read.schema(TOPIC_SCHEMA).parquet(topics.path(PORTFOLIO_TABLE.topic)))
