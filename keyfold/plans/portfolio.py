"""Portfolio jobs: clients joined with their employer and latest payment.

``portfolio_snapshot`` is the flagship: three keyed snapshots joined on
clientId.  The per-event jobs (history, changelog and the two reproductions of
the original jobs' behaviour) share one merged, slot-tagged event log and one
skew-safe running scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.kinds import DELETE
from keyfold.operators import changelog as C
from keyfold.operators import portfolio as P
from keyfold.operators.decode import RECORD_ID
from keyfold.plans import inputs as I
from keyfold.plans.tables import current_rows
from keyfold.session import run_dir
from keyfold.sources.sinks import write_keyed_table, write_table
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS, PORTFOLIO_INPUTS

SLOTS = [slot for slot, _spec in PORTFOLIO_INPUTS]
SLOT_SPECS = {slot: spec for slot, spec in PORTFOLIO_INPUTS}
PORTFOLIO = ["clientId", "name", "surname", "companyId", "companyName", "amount", "tmMs"]


def portfolio_rows(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Inner join on clientId of the three current snapshots (not written)."""
    clients = current_rows(spark, data_dir, CLIENTS, **window).select("clientId", "name", "surname")
    companies = current_rows(spark, data_dir, COMPANIES, **window).select(
        "clientId", "companyId", "companyName")
    payments = current_rows(spark, data_dir, PAYMENTS, **window).select("clientId", "amount", "tmMs")
    joined = P.join_snapshots(P.join_snapshots(clients, companies), payments)
    return joined.select(*PORTFOLIO)


def portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's current portfolio, written as a table keyed by clientId."""
    return write_keyed_table(portfolio_rows(spark, data_dir), run_dir(spark, "portfolio"), ["clientId"])


def portfolio_as_of(spark: SparkSession, data_dir: str,
                    instant: dt.datetime = I.DEFAULT_INSTANT) -> DataFrame:
    """The portfolio as it stood at ``instant`` (records up to then only)."""
    return portfolio_rows(spark, data_dir, until=instant)


def merged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.slot_touches(I.portfolio_touches(spark, data_dir))


def slot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clientId the current client, company and payment rows (or null),
    for every clientId that a kept event names."""
    merged = P.slot_touches(I.portfolio_touches(spark, data_dir, mention_old_keys=True))
    return P.slot_state(merged, SLOT_SPECS)


def key_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs are live per clientId, and whether it has a portfolio."""
    return P.key_completeness(slot_state(spark, data_dir), SLOTS)


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined row after every event that leaves its client complete, written as a table."""
    rows = P.history(P.portfolio_steps(merged_log(spark, data_dir), SLOTS))
    return write_table(rows, run_dir(spark, "portfolio-history"))


def portfolio_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio as an upsert changelog (+I, +U, -D), one row per change, written as a table."""
    rows = P.upsert_changelog(P.portfolio_steps(merged_log(spark, data_dir), SLOTS))
    return write_table(rows, run_dir(spark, "portfolio-changelog"))


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three event streams as one stream of per-client slot updates.

    Each kept event fills the slot of its input with its image (the deleted
    image for a delete); an update that moves the row to another clientId
    adds a -D row with empty slots for the old clientId.
    """
    slot_types = {
        slot: T.StructType([T.StructField(p, spec.dtype(p)) for p in spec.payload_names])
        for slot, spec in PORTFOLIO_INPUTS}
    parts = []
    for slot, spec in PORTFOLIO_INPUTS:
        ev = I.events(spark, data_dir, spec)
        filled = [
            (F.struct(*[F.col(p) for p in spec.payload_names]) if other == slot
             else F.lit(None).cast(slot_types[other])).alias(other)
            for other in SLOTS]
        empty = [F.lit(None).cast(slot_types[other]).alias(other) for other in SLOTS]
        main = F.struct(F.col("clientId").alias("clientId"), F.col("kind").alias("kind"), *filled)
        moved = F.when(C.key_changed(spec), F.struct(
            F.col("old_clientId").alias("clientId"), F.lit(DELETE).alias("kind"), *empty))
        parts.append(ev.select(*RECORD_ID, "timestamp",
                               F.inline(F.filter(F.array(main, moved), lambda x: x.isNotNull()))))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.dropDuplicates([*RECORD_ID, "clientId"]).select(
        "clientId", *RECORD_ID, "timestamp", "kind", *SLOTS)


def portfolio_state_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed-state job's behaviour: before image preferred, operation codes
    ignored (any string accepted, deletes stored like inserts), a row after
    every event once the key's three slots are filled."""
    touched = {}
    for slot, spec in PORTFOLIO_INPUTS:
        ev = I.events(spark, data_dir, spec, image="before_first", any_op=True)
        touched[slot] = (C.touches(ev, spec, split_key_change=False, deletes=False), spec)
    return P.history(P.portfolio_steps(P.slot_touches(touched), SLOTS))


def portfolio_table_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational job's behaviour: snapshot reads (op r) dropped, before
    image preferred, no split of key-changing updates, upsert changelog out."""
    touched = {}
    for slot, spec in PORTFOLIO_INPUTS:
        ev = I.events(spark, data_dir, spec, image="before_first").filter(F.col("op") != "r")
        touched[slot] = (C.touches(ev, spec, split_key_change=False), spec)
    return P.upsert_changelog(P.portfolio_steps(P.slot_touches(touched), SLOTS))


def portfolio_keyless_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and employers joined with every live payment row (keyless
    payments), with the row's number of copies."""
    from keyfold.spec import PAYMENTS_KEYLESS

    clients = current_rows(spark, data_dir, CLIENTS).select("clientId", "name", "surname")
    companies = current_rows(spark, data_dir, COMPANIES).select("clientId", "companyId", "companyName")
    pays = C.multiset(I.events(spark, data_dir, PAYMENTS_KEYLESS), PAYMENTS_KEYLESS)
    return (P.join_snapshots(P.join_snapshots(clients, companies), pays)
            .select(*PORTFOLIO, "copies"))
