"""Record-level jobs over the topic logs: decoding, quarantine, redelivery and
compaction.  None of them needs event order; each shuffles at most once, on
the record position or the message key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators import decode as D
from keyfold.operators.encode import envelope_json
from keyfold.plans import inputs as I
from keyfold.session import run_dir
from keyfold.sources.sinks import write_table
from keyfold.sources.topics import FileTopics
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS, PORTFOLIO_INPUTS, EntitySpec

TOPICS = [spec.topic for _slot, spec in PORTFOLIO_INPUTS]

# Reference SQL (DuckDB dialect, the three logs registered as views under
# their table names) for the record-level jobs that plain SQL states exactly.
ALL_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM client_log
UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value FROM company_log
UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value FROM payment_log
"""

REDELIVERY_DEDUP_SQL = f"""
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
       any_value(key) AS key, any_value(value) AS value, count(*) AS copies
FROM ({ALL_RECORDS_SQL}) r
GROUP BY topic, "partition", "offset"
"""

TOPIC_COMPACTION_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM ({ALL_RECORDS_SQL}) a WHERE key IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM r
)
SELECT topic, "partition", "offset", "timestamp", key, value
FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""


def ingest(spark: SparkSession, data_dir: str, spec: EntitySpec, out: str) -> tuple[DataFrame, DataFrame]:
    """Decode a topic once and store every record under ``out``, split into
    kept and rejected (the quarantine).  Returns the two parts read back, one
    row per distinct record each."""
    dec = D.decode_records(I.raw(spark, data_dir, spec.topic), spec)
    status = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    dec.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out)
    stored = spark.read.parquet(out)
    kept = stored.filter(F.col("status") == "kept").drop("status")
    rejected = stored.filter(F.col("status") == "rejected").drop("status")
    cols = [*D.POSITION, "op", "kind", *spec.field_names, *[f"old_{k}" for k in spec.key]]
    events = D.kept_events(kept, spec).select(*cols).dropDuplicates(D.RECORD_ID)
    return events, D.rejects(rejected)


def _decode_job(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    events, _quarantine = ingest(spark, data_dir, spec, run_dir(spark, f"ingest-{spec.name}"))
    return events


def decode_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed client change rows; rejected records go to the quarantine."""
    return _decode_job(spark, data_dir, CLIENTS)


def decode_company_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company change rows; rejected records go to the quarantine."""
    return _decode_job(spark, data_dir, COMPANIES)


def decode_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payment change rows; rejected records go to the quarantine."""
    return _decode_job(spark, data_dir, PAYMENTS)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of all three topics: each rejected record once, with the
    first failing check and the raw bytes; written as a table."""
    parts = [D.rejects(I.decoded(spark, data_dir, spec)) for _s, spec in PORTFOLIO_INPUTS]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return write_table(out, run_dir(spark, "quarantine"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic and reason, with their share of the topic."""
    recs = (I.all_decoded(spark, data_dir)
            .select(*D.RECORD_ID, "timestamp", "reason")
            .dropDuplicates(D.RECORD_ID))
    per = recs.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    total = F.sum("records").over(Window.partitionBy("topic"))
    return (per.withColumn("_total", total)
            .filter(F.col("reason").isNotNull())
            .select("topic", "reason", "records",
                    (F.col("records") / F.col("_total")).alias("share"),
                    "first_seen", "last_seen"))


def op_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation codes found per topic, with their kind and whether allowed."""
    return D.op_validation(I.all_decoded(spark, data_dir, any_op=True))


def imageless_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an allowed op but no image at all."""
    return D.imageless_events(I.all_decoded(spark, data_dir))


def key_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that move a row to another clientId, in all three topics."""
    parts = [D.key_change_events(I.events(spark, data_dir, spec), spec)
             for _s, spec in PORTFOLIO_INPUTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _all_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    t = FileTopics(data_dir)
    parts = [t.read(spark, topic) for topic in TOPICS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) with the number of copies;
    written as a table.  Copies are identical rows, so grouping by every
    column keeps the aggregation hash-based."""
    raw = _all_raw(spark, data_dir)
    out = raw.groupBy("topic", "partition", "offset", "timestamp", "key", "value") \
        .agg(F.count(F.lit(1)).alias("copies"))
    return write_table(out, run_dir(spark, "dedup"))


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last record per topic, partition and message key; keys whose last
    record is a tombstone disappear.  Written as a table."""
    raw = _all_raw(spark, data_dir).filter(F.col("key").isNotNull())
    last = raw.groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "timestamp", "value")).alias("_r"))
    out = last.filter(F.col("_r.value").isNotNull()).select(
        "topic", "partition", F.col("_r.offset").alias("offset"),
        F.col("_r.timestamp").alias("timestamp"), "key", F.col("_r.value").alias("value"))
    return write_table(out, run_dir(spark, "compacted"))


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept event re-encoded as its JSON envelope, nulls explicit."""
    parts = []
    for _s, spec in PORTFOLIO_INPUTS:
        ev = I.events(spark, data_dir, spec)
        parts.append(ev.select(*D.RECORD_ID,
                               envelope_json(F.col("before"), F.col("after"), F.col("op")).alias("json"))
                     .dropDuplicates(D.RECORD_ID))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
