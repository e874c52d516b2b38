"""Encode change events as JSON topic records, and build event feeds.

* ``insert_feed``: rows of a table extract as insert events, to bootstrap a
  topic from a database export.
* ``update_feed``: successive versions of each key's row as an insert then
  updates (before = previous version, after = this one).
* ``envelope_json``: ``{"before": .., "after": .., "op": ..}`` with every
  image field written, nulls explicit.
* ``message_key`` / ``partition_of``: every event of one key goes to one
  partition and keeps its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.scan import running
from keyfold.session import run_dir
from keyfold.sources.sinks import write_table
from keyfold.spec import EntitySpec

#: Nulls are written, and timestamps with all their digits.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def image_struct(spec: EntitySpec, source: Column | None = None) -> Column:
    """A typed image struct of ``spec``; from columns of the same names, or
    from the fields of ``source``."""
    if source is None:
        return F.struct(*[F.col(f.name).cast(f.dtype).alias(f.name) for f in spec.fields])
    return F.struct(*[source[f.name].cast(f.dtype).alias(f.name) for f in spec.fields])


def null_image(spec: EntitySpec) -> Column:
    return F.lit(None).cast(spec.row_type)


def insert_feed(extract: DataFrame, spec: EntitySpec) -> DataFrame:
    """One insert event per distinct extract row with all required fields."""
    rows = extract.select(*spec.field_names).dropDuplicates()
    for f in spec.fields:
        if f.required:
            rows = rows.filter(F.col(f.name).isNotNull())
    return rows.select(
        *[F.col(k) for k in spec.key],
        null_image(spec).alias("before"),
        image_struct(spec).alias("after"),
        F.lit("c").alias("op"),
    )


def update_feed(versions: DataFrame, spec: EntitySpec, version: str = "version") -> DataFrame:
    """Insert for each key's first version, update (previous -> this) after.

    The previous version comes from a running scan, so a
    key with very many versions is spread over several tasks.
    """
    rows = versions.select(*spec.key, version, image_struct(spec).alias("_img"))
    prev = running(rows, list(spec.key), [version], {"_prev": ("last", "_img")}, inclusive=False)
    return prev.select(
        *spec.key, version,
        F.col("_prev").alias("before"),
        F.col("_img").alias("after"),
        F.when(F.col("_prev").isNull(), F.lit("c")).otherwise(F.lit("u")).alias("op"),
    )


def envelope_json(before: Column, after: Column, op: Column) -> Column:
    """The change event as a JSON object string, nulls written explicitly."""
    return F.to_json(F.struct(before.alias("before"), after.alias("after"), op.alias("op")),
                     JSON_OPTIONS)


def message_key(spec: EntitySpec, source: Column | None = None) -> Column:
    """Message key bytes: the key fields as a JSON object, e.g. {"clientId":42}."""
    fields = [(source[k] if source is not None else F.col(k)).alias(k) for k in spec.key]
    return F.encode(F.to_json(F.struct(*fields)), "UTF-8")


def partition_of(key_bytes: Column, partitions: int) -> Column:
    """Topic partition of a message key: a stable hash of its bytes."""
    return F.pmod(F.xxhash64(key_bytes), F.lit(partitions)).cast("int")


def assign_offsets(records: DataFrame, order: list[str]) -> DataFrame:
    """Give each record an offset that increases with ``order`` inside its
    partition: a distributed range sort, then ids that grow across the sorted
    partitions (offsets may have gaps, as topic offsets may).

    The sort reads its input twice, first to find the ranges.  The records are stored
    before, so that they are made only once."""
    spark = records.sparkSession
    ordered = write_table(records, run_dir(spark, "unordered-records")).orderBy("partition", *order)
    return ordered.withColumn("offset", F.monotonically_increasing_id())
