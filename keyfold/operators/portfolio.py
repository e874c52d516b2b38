"""Joining several changing tables on a shared key.

The three inputs of the portfolio (client, company, payment) are keyed by
``clientId``.  Their touches are tagged by input and merged into one log
(``slot_touches``); each input owns one *slot* holding its latest touch.

* ``slot_state`` / ``key_completeness``: one aggregation over the merged log.
* ``portfolio_steps``: for every event, the slots just before and just after
  it, from one skew-safe running scan (``scan.running``).
* ``history`` emits the joined row after every event that leaves its key
  complete; ``upsert_changelog`` emits +I / +U / -D when the joined row
  changes.

A slot is replaced whole by the next touch of its input, so a field set to
null never falls back to an older value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.kinds import DELETE, INSERT, UPDATE_AFTER
from keyfold.operators.decode import POSITION, RECORD_ID
from keyfold.operators.scan import running
from keyfold.spec import PORTFOLIO_COLUMNS, PORTFOLIO_SOURCE, EntitySpec

KEY = "clientId"


def slot_touches(touched: dict[str, tuple[DataFrame, EntitySpec]]) -> DataFrame:
    """Merge per-input touches into one log with one struct column per slot.

    ``touched`` maps a slot name to the input's touches (``changelog.touches``)
    and spec.  Each output row fills only its own slot, with ``_del`` and the
    payload fields.
    """
    names = list(touched)
    parts = []
    for name, (df, spec) in touched.items():
        cols = [F.col(KEY), *[F.col(c) for c in POSITION]]
        for other, (_odf, ospec) in touched.items():
            fields = ["_del", *ospec.payload_names]
            if other == name:
                # A row that only names the key (``_del`` null) fills no slot.
                cols.append(F.when(F.col("_del").isNotNull(), F.struct(*fields)).alias(other))
            else:
                null_struct = F.struct(
                    F.lit(None).cast("boolean").alias("_del"),
                    *[F.lit(None).cast(ospec.dtype(p)).alias(p) for p in ospec.payload_names])
                cols.append(F.when(F.lit(False), null_struct).alias(other))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(KEY, *POSITION, *names)


def _live(slot: Column) -> Column:
    return slot.isNotNull() & ~F.coalesce(slot["_del"], F.lit(False))


def slot_state(merged: DataFrame, slots: dict[str, EntitySpec]) -> DataFrame:
    """Per key, each slot's current row (null when absent or deleted).

    Every key named by any touch gets a row, also when all its slots are
    empty.  One aggregation with map-side partial aggregation.
    """
    pos = F.struct(*POSITION)
    agg = merged.groupBy(KEY).agg(*[
        F.max_by(F.col(s), F.when(F.col(s).isNotNull(), pos)).alias(s) for s in slots])
    return slot_state_rows(agg, slots)


def slot_state_rows(latest: DataFrame, slots: dict[str, EntitySpec]) -> DataFrame:
    """Turn each slot's latest touch into its current row (null if deleted)."""
    return latest.select(KEY, *[
        F.when(_live(F.col(s)), F.struct(*[F.col(f"{s}.{p}").alias(p) for p in spec.payload_names]))
        .alias(s) for s, spec in slots.items()])


def portfolio_of_state(state: DataFrame) -> DataFrame:
    """The joined row of each key of a slot state, with ``_live`` telling
    whether the key is complete (an incomplete key must leave the table)."""
    complete = F.lit(True)
    slots = [c for c in state.columns if c != KEY]
    for s in slots:
        complete = complete & F.col(s).isNotNull()
    values = [F.col(KEY)]
    for name, dtype in PORTFOLIO_COLUMNS[1:]:
        slot, fld = PORTFOLIO_SOURCE[name]
        values.append(F.col(slot)[fld].cast(dtype).alias(name))
    return state.select(*values, complete.alias("_live"))


def key_completeness(state: DataFrame, slots: list[str]) -> DataFrame:
    has = [F.col(s).isNotNull().alias(f"has_{s}") for s in slots]
    complete = F.lit(True)
    for s in slots:
        complete = complete & F.col(s).isNotNull()
    return state.select(KEY, *has, complete.alias("complete"))


def portfolio_row(slot_cols: dict[str, Column]) -> Column:
    """The joined row when every slot is live, else null."""
    complete = F.lit(True)
    for c in slot_cols.values():
        complete = complete & _live(c)
    values = [F.col(KEY).alias(KEY)]
    for name, dtype in PORTFOLIO_COLUMNS[1:]:
        slot, fld = PORTFOLIO_SOURCE[name]
        values.append(slot_cols[slot][fld].cast(dtype).alias(name))
    return F.when(complete, F.struct(*values))


def portfolio_steps(merged: DataFrame, slots: list[str]) -> DataFrame:
    """Every touch with the joined row just before (``_before``) and just after
    (``_after``) it; copies of a record are dropped."""
    folds = {f"_pre_{s}": ("last", s) for s in slots}
    r = running(merged, [KEY], POSITION, folds, inclusive=False)
    before = {s: F.col(f"_pre_{s}") for s in slots}
    after = {s: F.coalesce(F.col(s), F.col(f"_pre_{s}")) for s in slots}
    return r.select(KEY, *POSITION,
                    portfolio_row(before).alias("_before"),
                    portfolio_row(after).alias("_after"))


OUT_NAMES = [n for n, _t in PORTFOLIO_COLUMNS]


def history(steps: DataFrame) -> DataFrame:
    """One row per event and key that is complete right after the event."""
    return steps.filter(F.col("_after").isNotNull()).select(
        *[F.col(f"_after.{n}").alias(n) for n in OUT_NAMES], *RECORD_ID, "timestamp")


def upsert_changelog(steps: DataFrame) -> DataFrame:
    """+I when the joined row appears, +U when any column changes, -D (with the
    last emitted values) when it disappears; nothing otherwise."""
    b, a = F.col("_before"), F.col("_after")
    same = F.lit(True)
    for n in OUT_NAMES:
        same = same & b[n].eqNullSafe(a[n])
    kind = (F.when(b.isNull() & a.isNotNull(), F.lit(INSERT))
            .when(b.isNotNull() & a.isNotNull() & ~same, F.lit(UPDATE_AFTER))
            .when(b.isNotNull() & a.isNull(), F.lit(DELETE)))
    row = F.when(a.isNotNull(), a).otherwise(b)
    out = steps.select(row.alias("_row"), kind.alias("kind"), *RECORD_ID, "timestamp")
    return out.filter(F.col("kind").isNotNull()).select(
        *[F.col(f"_row.{n}").alias(n) for n in OUT_NAMES], "kind", *RECORD_ID, "timestamp")


def join_snapshots(left: DataFrame, right: DataFrame, on: str = KEY) -> DataFrame:
    """Inner equi-join of two keyed snapshots; both are hash-partitioned on the
    key by their own aggregation, so the join adds no shuffle."""
    return left.join(right, on=on, how="inner")


def changelog_envelopes(steps: DataFrame) -> DataFrame:
    """The upsert changelog as change events: +I gives (null, row, c), +U gives
    (previous emitted row, row, u), -D gives (row, null, d)."""
    b, a = F.col("_before"), F.col("_after")
    same = F.lit(True)
    for n in OUT_NAMES:
        same = same & b[n].eqNullSafe(a[n])
    op = (F.when(b.isNull() & a.isNotNull(), F.lit("c"))
          .when(b.isNotNull() & a.isNotNull() & ~same, F.lit("u"))
          .when(b.isNotNull() & a.isNull(), F.lit("d")))
    out = steps.select(KEY, *POSITION, op.alias("op"),
                       F.when(op == "c", F.lit(None)).otherwise(b).alias("before"),
                       F.when(op == "d", F.lit(None)).otherwise(a).alias("after"))
    return out.filter(F.col("op").isNotNull())
