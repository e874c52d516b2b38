"""Keyed tables from change events: snapshots, changelogs and multisets.

Events are applied per primary key in event order, the record position
``(timestamp, topic, partition, offset)``.  An insert or update sets the
key's row to the event's image, a delete removes the key whatever its image
holds, and an update that moves a row to a new key first removes the old key.
A *touch* is one such effect on one key; a key-changing update gives two.

* ``snapshot``: the last touch per key wins; one aggregation with map-side
  partial aggregation, so a hot key costs one row per map task.
* ``normalized_changelog``: +I / -U,+U / -D rows for every real change,
  built from the row each key held before the event (see ``scan.running``).
* ``retract_changelog`` / ``multiset``: a keyless table as signed row copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.kinds import DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE
from keyfold.operators.decode import POSITION, RECORD_ID
from keyfold.operators.scan import running
from keyfold.spec import EntitySpec


def _null_of(spec: EntitySpec, name: str) -> Column:
    return F.lit(None).cast(spec.dtype(name))


def comparable(value: Column, dtype: T.DataType) -> Column:
    """``value`` with its maps as sorted entries, as Spark can't compare maps."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.transform(F.map_entries(value), lambda e: F.struct(
            e["key"].alias("key"), comparable(e["value"], dtype.valueType).alias("value"))))
    if "map<" not in dtype.simpleString():
        return value
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda v: comparable(v, dtype.elementType))
    return F.when(value.isNotNull(), F.struct(*(comparable(value[f.name], f.dataType).alias(f.name) for f in dtype.fields)))


def key_changed(spec: EntitySpec) -> Column:
    """True for an update whose before image names another key."""
    diff = None
    for k in spec.key:
        d = F.col(f"old_{k}").isNotNull() & (F.col(f"old_{k}") != F.col(k))
        diff = d if diff is None else diff | d
    return (F.col("kind") == UPDATE_AFTER) & diff


def _old_differs(spec: EntitySpec) -> str:
    return " OR ".join(f"(`old_{k}` IS NOT NULL AND `old_{k}` <> `{k}`)" for k in spec.key)


def key_changed_sql(spec: EntitySpec) -> str:
    """SQL: an update whose before image names another key."""
    return f"(kind = '{UPDATE_AFTER}' AND ({_old_differs(spec)}))"


def touches(events: DataFrame, spec: EntitySpec, split_key_change: bool = True,
            deletes: bool = True, mention_old_keys: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (event, key) effect: key columns, ``_del`` and the payload.

    ``events`` are kept events (see ``decode.kept_events``).  With
    ``split_key_change`` an update that changes the key also removes the old
    key at the same position.  With ``deletes=False`` every event sets its
    key's row, whatever its operation.  With ``mention_old_keys`` an event
    whose before image names another key without moving the row (not an
    update) adds a row for that key with ``_del`` null: it names the key but
    changes nothing.  Event columns named in ``keep`` stay on each row.
    """
    payload = spec.payload_names

    def row(keys: str, deleted: str, values: str) -> str:
        return f"named_struct({keys}, '_del', {deleted}{values})"

    own_keys = ", ".join(f"'{k}', `{k}`" for k in spec.key)
    old_keys = ", ".join(f"'{k}', `old_{k}`" for k in spec.key)
    own_values = "".join(f", '{p}', `{p}`" for p in payload)
    null_values = "".join(f", '{p}', CAST(NULL AS {spec.dtype(p).simpleString()})" for p in payload)
    is_del = f"(kind = '{DELETE}')" if deletes else "false"
    rows = [row(own_keys, f"coalesce({is_del}, false)", own_values)]
    if split_key_change and spec.key:
        rows.append(f"CASE WHEN {key_changed_sql(spec)} THEN {row(old_keys, 'true', null_values)} END")
    if mention_old_keys and spec.key:
        rows.append(f"CASE WHEN ({_old_differs(spec)}) AND NOT coalesce({key_changed_sql(spec)}, false) "
                    f"THEN {row(old_keys, 'CAST(NULL AS BOOLEAN)', null_values)} END")
    kept = "".join(f"`{c}`, " for c in keep)
    sql = (f"SELECT `timestamp`, topic, `partition`, `offset`, {kept}"
           f"inline(filter(array({', '.join(rows)}), x -> x IS NOT NULL)) FROM {{events}}")
    return events.sparkSession.sql(sql, events=events)


def snapshot(touched: DataFrame, spec: EntitySpec) -> DataFrame:
    """Current row per key: key columns, payload and ``updated_at``."""
    payload = spec.payload_names
    keys = ", ".join(f"`{k}`" for k in spec.key)
    value = ("named_struct('_del', _del" + "".join(f", '{p}', `{p}`" for p in payload)
             + ", 'updated_at', `timestamp`)")
    pos = "named_struct('timestamp', `timestamp`, 'topic', topic, 'partition', `partition`, 'offset', `offset`)"
    fields = "".join(f", _s.`{p}` AS `{p}`" for p in payload)
    sql = (f"SELECT {keys}{fields}, _s.updated_at AS updated_at FROM ("
           f"SELECT {keys}, max_by({value}, {pos}) AS _s FROM {{touched}} GROUP BY {keys}) "
           f"WHERE NOT _s._del")
    return touched.sparkSession.sql(sql, touched=touched)


def with_previous(touched: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add ``_prev``: the key's last touch before this one (null for the first).

    Redelivered copies of a record are dropped.
    """
    payload = spec.payload_names
    state = touched.withColumn("_state", F.struct("_del", *payload))
    return running(
        state, list(spec.key), POSITION, {"_prev": ("last", "_state")}, inclusive=False)


def normalized_changelog(touched: DataFrame, spec: EntitySpec) -> DataFrame:
    """Changelog of a keyed table: +I, -U then +U, -D for every real change.

    Updates that leave the row as it was, deletes of absent keys and copies of
    a record give nothing.  Rows carry the position of the causing event.
    """
    payload = spec.payload_names
    prev = with_previous(touched, spec)
    had = F.col("_prev").isNotNull() & ~F.col("_prev._del")
    has = ~F.col("_del")
    same = F.lit(True)
    for p in payload:
        same = same & comparable(F.col(p), spec.dtype(p)).eqNullSafe(comparable(F.col(f"_prev.{p}"), spec.dtype(p)))

    def row(kind: str, src: str | None) -> Column:
        vals = [F.col(f"_prev.{p}") if src == "prev" else F.col(p) for p in payload]
        return F.struct(F.lit(kind).alias("kind"), *[v.alias(p) for v, p in zip(vals, payload)])

    rows = F.array(
        F.when(~had & has, row(INSERT, "cur")),
        F.when(had & has & ~same, row(UPDATE_BEFORE, "prev")),
        F.when(had & has & ~same, row(UPDATE_AFTER, "cur")),
        F.when(had & ~has, row(DELETE, "prev")),
    )
    out = prev.select(*spec.key, *POSITION, F.inline(F.filter(rows, lambda x: x.isNotNull())))
    return out.select(*spec.key, "kind", *payload, *RECORD_ID, "timestamp")


def retract_changelog(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Signed row changes of a keyless table: +1 per added image, -1 per removed.

    ``c``/``r`` add the after image, ``d`` removes the before image and ``u``
    does both; a null image gives no row.  Copies of a record count once.
    """
    rows = retract_changelog_rows(events, spec)
    return rows.dropDuplicates([*RECORD_ID, "weight"])


def multiset(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Live rows of a keyless table with their number of copies.

    The count of a row is additions minus removals over the whole log, so
    order does not matter.  Redelivered copies are dropped on the record
    position first (map-side partial aggregation collapses even a record
    delivered very many times), then the count per row is a partially
    aggregated sum, so a row repeated very often costs one row per map task.
    """
    fields = spec.field_names
    signed = retract_changelog_rows(events, spec)
    counted = (signed.dropDuplicates([*RECORD_ID, "weight"])
               .groupBy(*fields).agg(F.sum("weight").alias("copies")))
    return counted.filter(F.col("copies") > 0).select(*fields, F.col("copies").cast("long"))


def retract_changelog_rows(events: DataFrame, spec: EntitySpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Signed rows before the removal of copies (see ``retract_changelog``), with event columns to ``keep``."""
    fields = spec.field_names
    op = F.col("op")
    minus = F.when(op.isin("u", "d") & F.col("before").isNotNull(),
                   F.struct(*[F.col("before")[f].alias(f) for f in fields], F.lit(-1).alias("weight")))
    plus = F.when(op.isin("c", "r", "u") & F.col("after").isNotNull(),
                  F.struct(*[F.col("after")[f].alias(f) for f in fields], F.lit(1).alias("weight")))
    return events.select(*RECORD_ID, "timestamp", *keep,
                         F.inline(F.filter(F.array(minus, plus), lambda x: x.isNotNull())))


#: Copies made of one row at a time, so that no long array is built.
COPY_BLOCK = 10_000


def expand_copies(counted: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times (a multiset as plain rows)."""
    cols = [c for c in counted.columns if c != copies]
    left = F.col(copies).cast("long") - F.col("_block") * COPY_BLOCK
    blocks = counted.where(F.col(copies) > 0).select("*", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / COPY_BLOCK))).alias("_block"))
    return blocks.select(*cols, F.explode(F.sequence(
        F.lit(1).cast("long"), F.least(left, F.lit(COPY_BLOCK)))).alias("_n")).drop("_n")
