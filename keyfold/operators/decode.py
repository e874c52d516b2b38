"""Decode topic records into typed change events, and quarantine the rest.

A record is kept when its value is UTF-8 text holding exactly one JSON object
with an allowed ``op`` and well-typed ``before`` / ``after`` images.  The
first failing check names the reject reason, in this order:

``null_value``, ``bad_encoding``, ``bad_json``, ``bad_op``, ``bad_image``,
``no_image``, ``bad_field``.

Decoding is a narrow (per-record) projection: no shuffle, no Python.  Copies
of a record (same topic, partition, offset) decode identically; the per-record
outputs drop them with one shuffle on the record position, while per-key
operators drop them inside their own key shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions import json_strict as J
from keyfold.functions.kinds import kind_of, kind_sql
from keyfold.spec import EntitySpec

# Reject reasons, in order of precedence.
REASONS = ("null_value", "bad_encoding", "bad_json", "bad_op", "bad_image", "no_image", "bad_field")

RECORD_ID = ["topic", "partition", "offset"]
POSITION = ["timestamp", "topic", "partition", "offset"]


ENVELOPE_TYPE = "struct<op: variant, before: variant, after: variant>"

_KEEP = "`timestamp`, topic, `partition`, `offset`, value"


def _q(name: str) -> str:
    return f"`{name}`"


def decode_sql(spec: EntitySpec, any_op: bool = False, source: str = "{raw}") -> str:
    """The decode as one SQL query over ``source`` (a topic log).

    The record is parsed once into a VARIANT; casts to structs of VARIANT
    fields pick the envelope members and the image fields in one step each.
    The checks run in small projection stages so that each lookup is
    computed once and the generated code stays compact.
    """
    names = spec.field_names
    image_type = J.struct_of_variants(names)
    text = "CAST(value AS STRING)"

    types, numbers, values, b_ok, a_ok = [], [], [], [], []
    for side, img in (("b", "_bi"), ("a", "_ai")):
        oks = []
        for f in spec.fields:
            m, t = f"{img}.{_q(f.name)}", _q(f"_{side}_t_{f.name}")
            types.append(f"{J.json_type(m)} AS {t}")
            whole = wide = None
            if isinstance(f.dtype, J.INTEGER_TYPES):
                whole, wide = _q(f"_{side}_w_{f.name}"), _q(f"_{side}_n_{f.name}")
                numbers.append(f"{J.whole_number(m, t)} AS {whole}")
                numbers.append(f"{J.wide_number(m, t)} AS {wide}")
            value, ok = J.checked_value(m, t, f.dtype, whole, wide)
            if f.required and isinstance(f.dtype, T.StringType):
                # The type tells that a string is there; extracting it again would be costly.
                ok = f"({t} <=> 'STRING')"
            elif f.required:
                ok = f"({ok} AND ({value}) IS NOT NULL)"
            values.append(f"{value} AS {_q(f'_{side}_{f.name}')}")
            oks.append(ok)
        (b_ok if side == "b" else a_ok).append(" AND ".join(oks))

    op_ok = "op IS NOT NULL" if any_op else "op IN ('c', 'u', 'd', 'r')"
    reason = f"""CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN NOT _utf8 THEN 'bad_encoding'
        WHEN NOT _one_object THEN 'bad_json'
        WHEN NOT coalesce({op_ok}, false) THEN 'bad_op'
        WHEN NOT (_b_shape AND _a_shape) THEN 'bad_image'
        WHEN NOT (_b_present OR _a_present) THEN 'no_image'
        WHEN NOT ((NOT _b_present OR _b_ok) AND (NOT _a_present OR _a_ok)) THEN 'bad_field'
    END"""

    def image(side: str) -> str:
        fields = ", ".join(f"'{n}', {_q(f'_{side}_{n}')}" for n in names)
        return f"CASE WHEN _{side}_present THEN named_struct({fields}) END"

    return f"""
WITH s1 AS (
  SELECT {_KEEP}, is_valid_utf8({text}) AS _utf8, {J.wrap_record(text)} AS _w,
         {J.closes_early(text)} AS _early
  FROM {source}
), s2 AS (
  SELECT {_KEEP}, _utf8, ({J.is_single_value('_w')} AND NOT _early) AS _single,
         try_variant_get(_w, '$[0]', '{ENVELOPE_TYPE}') AS _e
  FROM s1
), s3 AS (
  SELECT {_KEEP}, _utf8, (_single AND _e IS NOT NULL) AS _one_object,
         _e.op AS _opv, {J.json_type('_e.op')} AS _opt,
         {J.is_null_or_absent('_e.before')} AS _b_none,
         {J.is_null_or_absent('_e.after')} AS _a_none,
         try_variant_get(_e.before, '$', '{image_type}') AS _bi,
         try_variant_get(_e.after, '$', '{image_type}') AS _ai
  FROM s2
), s4 AS (
  SELECT *, {", ".join(types)} FROM s3
), s5 AS (
  SELECT *{"".join(", " + n for n in numbers)} FROM s4
), s6 AS (
  SELECT {_KEEP}, _utf8, _one_object,
         CASE WHEN _opt = 'STRING' THEN try_variant_get(_opv, '$', 'string') END AS op,
         _bi IS NOT NULL AS _b_present, _ai IS NOT NULL AS _a_present,
         (_b_none OR _bi IS NOT NULL) AS _b_shape, (_a_none OR _ai IS NOT NULL) AS _a_shape,
         {b_ok[0]} AS _b_ok, {a_ok[0]} AS _a_ok,
         {", ".join(values)}
  FROM s5
)
SELECT inline(array(named_struct(
  'timestamp', `timestamp`, 'topic', topic, 'partition', `partition`, 'offset', `offset`,
  'value', value,
  'reason', {reason},
  'op', op,
  'kind', {kind_sql('op')},
  'before', {image('b')},
  'after', {image('a')})))
FROM s6
"""


def decode_records(raw: DataFrame, spec: EntitySpec, any_op: bool = False) -> DataFrame:
    """Classify every record of a topic log.

    Returns the record position, ``value``, ``reason`` (null when the
    record is kept), ``op`` as found (null unless a JSON string), ``kind`` and
    the typed ``before`` / ``after`` images (null when absent or JSON null).

    With ``any_op`` any JSON string is accepted as ``op`` (its kind is then
    null for unknown codes); only a missing or non-string ``op`` is rejected.

    The query is built as SQL text and analysed once.  Its result leaves
    through a one-row ``inline``: a Generate node that later filters (on
    ``reason``, ``kind``...) cannot be pushed through, so the checks are not
    copied into every downstream predicate.
    """
    return raw.sparkSession.sql(decode_sql(spec, any_op), raw=raw)


def object_images(raw: DataFrame) -> DataFrame:
    """Images as sent, of each record whose value is one JSON object: its place, ``before`` and ``after`` as VARIANT."""
    text = "CAST(value AS STRING)"
    return raw.sparkSession.sql(f"""
SELECT topic, `partition`, `offset`, `timestamp`, _e.before, _e.after FROM (
  SELECT *, try_variant_get(_w, '$[0]', 'struct<before: variant, after: variant>') AS _e FROM (
    SELECT *, {J.wrap_record(text)} AS _w FROM {{raw}} WHERE is_valid_utf8({text}) AND NOT {J.closes_early(text)})
  WHERE {J.is_single_value('_w')})
WHERE _e IS NOT NULL""", raw=raw)


def kept_events(decoded: DataFrame, spec: EntitySpec, image: str = "after") -> DataFrame:
    """Kept events as flat typed rows, one per record (copies included).

    ``image="after"``: the after image for inserts and updates, the before
    image for deletes, falling back to the other one when null.
    ``image="before_first"``: the before image whenever present.

    Columns: position, ``op``, ``kind``, the image fields, ``old_<key>`` (the
    before image's key columns) and the two typed images.
    """
    if image == "after":
        img = "(CASE WHEN kind = '-D' THEN coalesce(before, after) ELSE coalesce(after, before) END)"
    elif image == "before_first":
        img = "coalesce(before, after)"
    else:
        raise ValueError(f"unknown image choice {image!r}")
    fields = ", ".join(f"{img}.`{n}` AS `{n}`" for n in spec.field_names)
    old = "".join(f", before.`{k}` AS `old_{k}`" for k in spec.key)
    sql = (f"SELECT `timestamp`, topic, `partition`, `offset`, op, kind, {fields}{old}, before, after "
           f"FROM {{decoded}} WHERE reason IS NULL")
    return decoded.sparkSession.sql(sql, decoded=decoded)


def decoded_events(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """The typed change rows of a topic: one row per kept record."""
    cols = [*POSITION, "op", "kind", *spec.field_names, *[f"old_{k}" for k in spec.key]]
    return (kept_events(decode_records(raw, spec), spec)
            .select(*cols)
            .dropDuplicates(RECORD_ID))


def rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: the distinct records that are not kept, with the reason."""
    return (decoded.filter(F.col("reason").isNotNull())
            .select(*RECORD_ID, "timestamp", "reason", "value")
            .dropDuplicates(RECORD_ID))


def op_codes(decoded: DataFrame) -> DataFrame:
    """Distinct records that hold one JSON object, with their raw ``op``.

    ``decoded`` must come from ``decode_records(..., any_op=True)`` so that
    ``op`` carries every JSON string as found.
    """
    objects = decoded.filter(~F.coalesce(
        F.col("reason").isin("null_value", "bad_encoding", "bad_json"), F.lit(False)))
    return objects.select(*RECORD_ID, "op").dropDuplicates(RECORD_ID)


def op_validation(decoded_any_op: DataFrame) -> DataFrame:
    """Count records per topic and operation code, flagging unknown codes."""
    counts = op_codes(decoded_any_op).groupBy("topic", "op").agg(F.count(F.lit(1)).alias("records"))
    kind = kind_of(F.col("op"))
    return counts.select(
        "topic", "op", kind.alias("kind"), kind.isNotNull().alias("allowed"), "records")


def imageless_events(decoded: DataFrame) -> DataFrame:
    """Records with an allowed op but neither image; they change no state."""
    return (decoded.filter(F.col("reason") == "no_image")
            .select(*POSITION, "op")
            .dropDuplicates(RECORD_ID))


def key_change_events(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Kept updates whose before and after images name different keys."""
    changed = None
    for k in spec.key:
        d = ~F.col("before")[k].eqNullSafe(F.col("after")[k])
        changed = d if changed is None else changed | d
    out = events.filter(
        (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull() & changed)
    return out.select(
        *RECORD_ID, "timestamp",
        *[F.col("before")[k].alias(f"old_{k}") for k in spec.key],
        *[F.col("after")[k].alias(f"new_{k}") for k in spec.key],
    ).dropDuplicates(RECORD_ID)
