"""Jobs that keep one changing table: snapshots, changelogs, multisets and the
questions asked of a single table's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.kinds import INSERT
from keyfold.operators import changelog as C
from keyfold.operators.decode import POSITION, RECORD_ID
from keyfold.operators.portfolio import join_snapshots
from keyfold.operators.scan import running
from keyfold.plans import inputs as I
from keyfold.plans.catalog import load_specs
from keyfold.session import run_dir
from keyfold.sources.sinks import write_keyed_table
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS, PAYMENTS_KEYLESS, EntitySpec


def current_rows(spark: SparkSession, data_dir: str, spec: EntitySpec, **window) -> DataFrame:
    """The snapshot of a keyed table (not written)."""
    return C.snapshot(I.touched(spark, data_dir, spec, **window), spec)


def _stored_snapshot(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    snap = current_rows(spark, data_dir, spec)
    return write_keyed_table(snap, run_dir(spark, f"snapshot-{spec.name}"), spec.key)


def client_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current client row per clientId, stored as a table bucketed by clientId."""
    return _stored_snapshot(spark, data_dir, CLIENTS)


def company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employer per clientId, stored as a table bucketed by clientId."""
    return _stored_snapshot(spark, data_dir, COMPANIES)


def payment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest payment per clientId (replaced, never summed), stored as a table."""
    return _stored_snapshot(spark, data_dir, PAYMENTS)


def company_link_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows under the key that ``company_links`` declares in ``table_specs``."""
    return current_rows(spark, data_dir, load_specs(spark, data_dir)["company_links"])


def _changelog(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    return C.normalized_changelog(I.touched(spark, data_dir, spec), spec)


def client_normalized_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """+I / -U,+U / -D rows for every real change of a client row."""
    return _changelog(spark, data_dir, CLIENTS)


def company_normalized_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """+I / -U,+U / -D rows for every real change of an employer row."""
    return _changelog(spark, data_dir, COMPANIES)


def payment_normalized_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """+I / -U,+U / -D rows for every real change of a client's payment row."""
    return _changelog(spark, data_dir, PAYMENTS)


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events as signed row additions (+1) and retractions (-1)."""
    return C.retract_changelog(I.events(spark, data_dir, PAYMENTS_KEYLESS), PAYMENTS_KEYLESS)


def payment_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live payment rows of the keyless payments table, with their copies."""
    return C.multiset(I.events(spark, data_dir, PAYMENTS_KEYLESS), PAYMENTS_KEYLESS)


def company_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event after which a client's employer is another company."""
    prev = C.with_previous(I.touched(spark, data_dir, COMPANIES), COMPANIES)
    moved = (F.col("_prev").isNotNull() & ~F.col("_prev._del") & ~F.col("_del")
             & (F.col("_prev.companyId") != F.col("companyId")))
    return prev.filter(moved).select(
        "clientId",
        F.col("_prev.companyId").alias("from_companyId"),
        F.col("companyId").alias("to_companyId"),
        F.col("_prev.companyName").alias("from_companyName"),
        F.col("companyName").alias("to_companyName"),
        *RECORD_ID, "timestamp")


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted payments whose payment time is before that of an earlier
    inserted payment of the same client."""
    ins = I.events(spark, data_dir, PAYMENTS).filter(F.col("kind") == INSERT).select(
        *POSITION, "clientId", "amount", "tmMs")
    r = running(ins, ["clientId"], POSITION, {"max_earlier_tmMs": ("max", "tmMs")}, inclusive=False)
    late = r.filter(F.col("tmMs") < F.col("max_earlier_tmMs"))
    return late.select("clientId", "amount", "tmMs", "max_earlier_tmMs",
                       (F.col("max_earlier_tmMs") - F.col("tmMs")).alias("lateness_ms"),
                       *RECORD_ID, "timestamp")


def client_company_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current clients with their current employer."""
    return join_snapshots(
        current_rows(spark, data_dir, CLIENTS).drop("updated_at"),
        current_rows(spark, data_dir, COMPANIES).drop("updated_at"))


def client_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current clients with their latest payment."""
    return join_snapshots(
        current_rows(spark, data_dir, CLIENTS).select("clientId", "name", "surname"),
        current_rows(spark, data_dir, PAYMENTS).select("clientId", "amount", "tmMs"))


# --- incremental merge of a stored snapshot -------------------------------------------

def stored_state(touched: DataFrame, spec: EntitySpec) -> DataFrame:
    """Snapshot rows plus the position of the event that set them (``_pos``),
    which later merges need to order old rows against new events."""
    payload = spec.payload_names
    last = touched.groupBy(*spec.key).agg(
        F.max_by(F.struct("_del", *payload, F.col("timestamp").alias("updated_at"),
                          F.struct(*POSITION).alias("_pos")),
                 F.struct(*POSITION)).alias("_s"))
    return last.filter(~F.col("_s._del")).select(
        *spec.key, *[F.col(f"_s.{p}").alias(p) for p in payload],
        F.col("_s.updated_at"), F.col("_s._pos"))


def merge_segment(stored: DataFrame, segment: DataFrame, spec: EntitySpec) -> DataFrame:
    """Merge newer touches into a stored snapshot: upsert, delete, move.

    Stored rows take part as touches at their own position, so merging the
    same segment again changes nothing."""
    old = stored.select(
        *spec.key, F.col("_pos.timestamp").alias("timestamp"), F.col("_pos.topic").alias("topic"),
        F.col("_pos.partition").alias("partition"), F.col("_pos.offset").alias("offset"),
        F.lit(False).alias("_del"), *spec.payload_names)
    both = old.unionByName(segment.select(*old.columns))
    return stored_state(both, spec)


def snapshot_incremental_merge(spark: SparkSession, data_dir: str,
                               instant: dt.datetime = I.DEFAULT_INSTANT) -> DataFrame:
    """Store the client snapshot of the records before ``instant``, then merge
    the newer records into it (twice: the repeat must change nothing)."""
    base = run_dir(spark, "client-merge")
    older = C.touches(I.events(spark, data_dir, CLIENTS).filter(F.col("timestamp") < F.lit(instant)),
                      CLIENTS)
    stored_state(older, CLIENTS).write.mode("overwrite").parquet(f"{base}/v0")
    newer = C.touches(I.events(spark, data_dir, CLIENTS, since=instant), CLIENTS)
    current = spark.read.parquet(f"{base}/v0")
    for v in (1, 2):
        merge_segment(current, newer, CLIENTS).write.mode("overwrite").parquet(f"{base}/v{v}")
        current = spark.read.parquet(f"{base}/v{v}")
    return current.drop("_pos")


def client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client rows as validity intervals: every row a client held, from the
    event that set it (``valid_from``) to the event that replaced or removed
    it (``valid_to``, null while current).  Built from the normalized
    changelog: each -U / -D closes the version opened by the last +I / +U
    before it, found with the skew-safe running scan."""
    chg = C.normalized_changelog(I.touched(spark, data_dir, CLIENTS), CLIENTS)
    pos = F.struct(*POSITION)
    opens = F.col("kind").isin("+I", "+U")
    ranked = chg.withColumn("_rank", F.when(opens, F.lit(1)).otherwise(F.lit(0))).withColumn(
        "_open", F.when(opens, pos))
    r = running(ranked, ["clientId"], [*POSITION, "_rank"], {"_cur": ("last", "_open")}, inclusive=False)
    closers = r.filter(~opens).select(
        "clientId", F.col("_cur").alias("_version"), F.col("timestamp").alias("valid_to"))
    versions = chg.filter(opens).withColumn("_version", pos)
    out = versions.join(closers, ["clientId", "_version"], "left")
    return out.select(
        "clientId", *CLIENTS.payload_names,
        F.col("timestamp").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *RECORD_ID)
