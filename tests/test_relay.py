"""The way from extracts over topics to the portfolio, and the options given to Kafka."""

import tempfile

from helpers import printed
from keyfold.operators.encode import assign_offsets
from keyfold.plans import tables as TB
from keyfold.sources.topics import TOPIC_SCHEMA, FileTopics, KafkaTopics, RoutedTopics, read_table
from keyfold.streaming import jobs as SJ
from keyfold.streaming import relay
from test_streaming import counter


def expected_portfolio(spark, folder):
    clients = {r.clientId: r for r in read_table(spark, folder, "client_export").collect() if None not in (r.name, r.surname, r.sex)}
    newest = {}
    for r in read_table(spark, folder, "payment_versions").collect():
        if r.clientId not in newest or r.version > newest[r.clientId].version:
            newest[r.clientId] = r
    companies = {r.clientId: r for r in TB.company_snapshot(spark, folder).collect()}
    return {(i, c.name, c.surname, companies[i].companyId, companies[i].companyName, newest[i].amount, newest[i].tmMs)
            for i, c in clients.items() if i in companies and i in newest}


def test_extracts_to_portfolio(spark, small_dir):
    got = [tuple(r) for r in relay.extracts_to_portfolio(spark, small_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_portfolio(spark, small_dir)
    assert set(printed("keyfold.streaming.relay", "extracts_to_portfolio", small_dir)) == {"Client", "Companies", "Payments", "Portfolio"}


def test_limited_batches_and_a_restart(spark, small_dir):
    """With one file a batch the job takes many batches; it stops when the payments aren't there yet."""
    root = tempfile.mkdtemp(prefix="keyfold-relay-")
    topics = FileTopics(f"{root}/topics", {t: t for t in ("clients", "payments", "portfolio")})
    sources = RoutedTopics({"clients": topics, "payments": topics, "companies": FileTopics(small_dir)})
    run = SJ.StreamRun(f"{root}/job", max_files_per_trigger=1)
    relay.fill_topics(spark, small_dir, topics)
    late = RoutedTopics({**sources.places, "payments": FileTopics(f"{root}/later", {"payments": "payments"})})
    late.places["payments"].write(spark.read.parquet(topics.path("payments")).limit(0), "payments")
    relay.follow_topics(spark, late, topics, run, show=False)
    late.places["payments"].write(spark.read.parquet(topics.path("payments")), "payments", 1)
    relay.follow_topics(spark, late, topics, run, show=False)
    records = spark.read.schema(TOPIC_SCHEMA).parquet(topics.path("portfolio"))
    assert {tuple(r) for r in relay.published_portfolio(records).collect()} == expected_portfolio(spark, small_dir)
    rejected = SJ.read_appended(spark, run.sink("quarantine:companies"), SJ.QUARANTINE_DDL)
    expected = TB.I.decoded(spark, small_dir, TB.COMPANIES).where("reason IS NOT NULL")
    assert set(counter(rejected)) == set(counter(expected, rejected.columns))


class Noted:
    """Stands for a reader or writer and notes what is asked of it."""

    def __init__(self):
        self.options_given, self.done = {}, []

    def format(self, name):
        self.done.append(name)
        return self

    def option(self, name, value):
        self.options_given[name] = value
        return self

    def options(self, **given):
        self.options_given |= given
        return self

    def load(self):
        return self

    def save(self):
        self.done.append("saved")

    def select(self, *columns):
        self.done.append(columns)
        return self

    read = readStream = write = property(lambda self: self)


def test_kafka_options():
    topics = KafkaTopics("broker:9092", {"failOnDataLoss": "false"}, {"kafka.acks": "all"}, records_per_batch=1000)
    source = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "clients", "startingOffsets": "earliest",
              "groupIdPrefix": "clients-group", "failOnDataLoss": "false"}
    for limit, records in ((None, 1000), (50, 50)):
        stream = Noted()
        topics.read_stream(stream, "clients", limit)
        assert stream.options_given == source | {"maxOffsetsPerTrigger": records}
        assert stream.done == ["kafka", tuple(TOPIC_SCHEMA.fieldNames())]
    batch = Noted()
    topics.read(batch, "clients")
    assert batch.options_given == source | {"endingOffsets": "latest"}
    sink = Noted()
    topics.write(sink, "portfolio", 3)
    assert sink.done == [("key", "value"), "kafka", "saved"]
    assert sink.options_given == {"kafka.bootstrap.servers": "broker:9092", "topic": "portfolio", "kafka.acks": "all"}


def test_records_are_made_once_for_their_offsets(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    records = spark.range(1000).selectExpr("CAST(id % 3 AS INT) AS partition", "-id AS place")
    found = assign_offsets(records.mapInArrow(count, records.schema), ["place"]).collect()
    assert made.value == 1000
    rows = sorted((r.partition, r.offset, r.place) for r in found)
    assert [(p, at) for p, _offset, at in rows] == sorted((i % 3, -i) for i in range(1000))
