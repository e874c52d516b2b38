"""Shared inputs of the jobs: decoded events and touches of each source table.

Every job takes the folder that holds the topic logs and extracts
(``<name>.parquet``) and builds its plan from these helpers, so the decode
rules and the event order are the same everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import changelog as C
from keyfold.operators import decode as D
from keyfold.sources.topics import FileTopics
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS, PORTFOLIO_INPUTS, EntitySpec

# Default instant for point-in-time questions: 2026-03-15T00:00:00 UTC.
DEFAULT_INSTANT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)

SPEC_BY_TOPIC = {s.topic: s for s in (CLIENTS, COMPANIES, PAYMENTS)}


def raw(spark: SparkSession, data_dir: str, topic: str, until: dt.datetime | None = None,
        since: dt.datetime | None = None) -> DataFrame:
    """Topic records, optionally only those up to ``until`` (inclusive) or from
    ``since`` (inclusive); the time filter reaches the Parquet scan."""
    df = FileTopics(data_dir).read(spark, topic)
    if until is not None:
        df = df.filter(F.col("timestamp") <= F.lit(until))
    if since is not None:
        df = df.filter(F.col("timestamp") >= F.lit(since))
    return df


def decoded(spark: SparkSession, data_dir: str, spec: EntitySpec, any_op: bool = False,
            **window) -> DataFrame:
    return D.decode_records(raw(spark, data_dir, spec.topic, **window), spec, any_op=any_op)


def events(spark: SparkSession, data_dir: str, spec: EntitySpec, image: str = "after",
           any_op: bool = False, **window) -> DataFrame:
    """Kept events of one topic, decoded by ``spec`` (copies included)."""
    return D.kept_events(decoded(spark, data_dir, spec, any_op=any_op, **window), spec, image=image)


def touched(spark: SparkSession, data_dir: str, spec: EntitySpec, mention_old_keys: bool = False,
            **window) -> DataFrame:
    return C.touches(events(spark, data_dir, spec, **window), spec, mention_old_keys=mention_old_keys)


def portfolio_touches(spark: SparkSession, data_dir: str, mention_old_keys: bool = False,
                      **window) -> dict:
    return {slot: (touched(spark, data_dir, spec, mention_old_keys, **window), spec)
            for slot, spec in PORTFOLIO_INPUTS}


def all_decoded(spark: SparkSession, data_dir: str, any_op: bool = False) -> DataFrame:
    """Decoded records of the three portfolio topics, one frame."""
    parts = [decoded(spark, data_dir, spec, any_op=any_op) for _slot, spec in PORTFOLIO_INPUTS]
    cols = [*D.POSITION, "value", "reason", "op", "kind"]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
