"""Checks and lookups across tables: completeness of topics, changes and columns, resynchronisation, values as of a payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions import json_strict as J
from keyfold.operators import changelog as C
from keyfold.operators import decode as D
from keyfold.operators import portfolio as P
from keyfold.operators.decode import POSITION, RECORD_ID
from keyfold.operators.scan import running
from keyfold.plans import inputs as I
from keyfold.plans.catalog import load_specs
from keyfold.plans.tables import current_rows
from keyfold.sources.topics import read_table
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS_KEYLESS, EntitySpec

#: Partitions that every source topic is expected to have.
TOPIC_PARTITIONS = 8
#: Offsets looked through by one task when gaps are searched.
OFFSET_BLOCK = 1_000_000
#: Largest distance from the epoch, in milliseconds, that fits in 64-bit microseconds.
LAST_MS = (2**63 - 1) // 1000


def topic_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition its first and last record, missing offsets and lag.

    A silent partition of a known topic has a row with zero records.  Gaps are found
    within blocks of offsets first, then between neighbouring blocks, so a partition
    with most of the records is spread over many tasks.
    """
    parts = [I.raw(spark, data_dir, t).select(*RECORD_ID, "timestamp") for t in I.SPEC_BY_TOPIC]
    records = parts[0].unionByName(parts[1]).unionByName(parts[2])
    once = records.groupBy(*RECORD_ID).agg(F.min("timestamp").alias("timestamp")).withColumn(
        "block", F.floor(F.col("offset") / OFFSET_BLOCK))
    place = ["topic", "partition"]
    in_block = Window.partitionBy(*place, "block").orderBy("offset")
    blocks = once.withColumn("gap", F.col("offset") - F.lag("offset").over(in_block) - 1).groupBy(*place, "block").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.count_if(F.col("gap") > 0).alias("gaps"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("largest_gap"))
    between = F.col("first_offset") - F.lag("last_offset").over(Window.partitionBy(*place).orderBy("block")) - 1
    found = blocks.withColumn("gap", F.coalesce(between, F.lit(0))).groupBy(*place).agg(
        F.sum("records").alias("records"), F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"), F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"), (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
        F.greatest(F.max("largest_gap"), F.max("gap")).alias("largest_gap"))
    expected = spark.range(TOPIC_PARTITIONS).select(
        F.explode(F.array(*[F.lit(t) for t in I.SPEC_BY_TOPIC])).alias("topic"), F.col("id").cast("int").alias("partition"))
    newest = F.max("last_timestamp").over(Window.partitionBy("topic"))
    count = [F.coalesce(c, F.lit(0)).cast("long") for c in (
        F.col("records"), F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"),
        F.col("gaps"), F.col("largest_gap"))]
    return expected.join(found, place, "full").select(
        *place, count[0].alias("records"), "first_timestamp", "last_timestamp", "first_offset", "last_offset",
        count[1].alias("missing_offsets"), count[2].alias("gaps"), count[3].alias("largest_gap"),
        F.floor((F.unix_micros(newest) - F.unix_micros("last_timestamp")) / 1000).alias("lag_ms"))


def client_resync_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events that turn the exported copy of the clients table into the current one."""
    fields = CLIENTS.field_names
    stale = read_table(spark, data_dir, "client_export").select(
        *[F.col(f).cast(CLIENTS.dtype(f)) for f in fields]).distinct()
    before = stale.select("clientId", F.struct(*fields).alias("before"))
    after = current_rows(spark, data_dir, CLIENTS).select("clientId", F.struct(*fields).alias("after"))
    op = F.when(F.col("before").isNull(), "c").when(F.col("after").isNull(), "d").otherwise("u")
    return (before.join(after, "clientId", "full").where(~F.col("before").eqNullSafe(F.col("after")))
            .select("clientId", "before", "after", op.alias("op")))


def payments_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live payment with its client's name and employer as they were when it was made.

    Payments take part in the clients' ordered event log as rows that ask for the latest
    client and company before them.  A payment older than its client has nulls there.
    """
    log = P.slot_touches({"client": (I.touched(spark, data_dir, CLIENTS), CLIENTS),
                          "company": (I.touched(spark, data_dir, COMPANIES), COMPANIES)})
    events = log.withColumn("at", F.unix_micros("timestamp")).drop("timestamp").withColumn("asks", F.lit(False))
    paid = C.multiset(I.events(spark, data_dir, PAYMENTS_KEYLESS), PAYMENTS_KEYLESS)
    # Payments sort behind all events of their own instant.
    asks = paid.withColumn("at", F.greatest(F.least("tmMs", F.lit(LAST_MS)), F.lit(-LAST_MS)) * 1000).withColumn(
        "asks", F.lit(True))
    rows = events.unionByName(asks, allowMissingColumns=True)
    order = ["at", "asks", "topic", "partition", "offset", "tmMs", "amount"]
    found = running(rows, ["clientId"], order, {"was_client": ("last", "client"), "was_company": ("last", "company")},
                    inclusive=False).where("asks")
    return found.select("clientId", "amount", "tmMs", "copies", *[
        F.when(~F.col(slot)["_del"], F.col(slot)[field]).alias(field)
        for slot, field in (("was_client", "name"), ("was_client", "surname"),
                            ("was_company", "companyId"), ("was_company", "companyName"))])


#: Ways in which an event does not follow from the row that its key held.
GAPS = ("missing_row", "different_row", "existing_row")


def keyed_gaps(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Events of a keyed table that do not follow from the row their key held before.

    A change to another key looks up both; the first problem in the order below counts.
    """
    rows = C.with_previous(C.touches(events, spec, keep=("op", "before")), spec)
    held = F.col("_prev").isNotNull() & ~F.col("_prev._del")
    named = F.coalesce(F.col("op").isin("u", "d") & F.col("before.clientId").eqNullSafe(F.col("clientId")), F.lit(False))
    same = F.lit(True)
    for field in spec.payload_names:
        same = same & F.col("before")[field].eqNullSafe(F.col("_prev")[field])
    moved_here = (F.col("op") == "u") & (F.col("before.clientId") != F.col("clientId"))
    found = (F.when(named & ~held, 0).when(named & ~same, 1)
             .when(held & ((F.col("op") == "c") | moved_here), 2))
    problems = rows.select(*RECORD_ID, "timestamp", "op", "clientId", found.alias("found")).where("found IS NOT NULL")
    first = problems.groupBy(*RECORD_ID, "timestamp", "op").agg(F.min(F.struct("found", "clientId")).alias("first"))
    return first.select(*RECORD_ID, "timestamp", "op", "first.clientId",
                        F.get(F.array(*map(F.lit, GAPS)), F.col("first.found")).alias("problem"))


def keyless_gaps(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Events of a keyless table that remove a row of which no copy was left."""
    rows = C.retract_changelog_rows(events, spec, keep=("op",))
    # The removed row of an event sorts before the added one.
    counted = running(rows, spec.field_names, [*POSITION, "weight"], {"copies": ("sum", "weight")}, inclusive=False)
    return counted.where("weight < 0 AND coalesce(copies, 0) <= 0").select(
        *RECORD_ID, "timestamp", "op", "clientId", F.lit(GAPS[0]).alias("problem"))


def change_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events that do not follow from the events before them, a trace of lost or reordered changes."""
    keyed = [keyed_gaps(I.events(spark, data_dir, spec), spec) for spec in (CLIENTS, COMPANIES)]
    return keyed[0].unionByName(keyed[1]).unionByName(
        keyless_gaps(I.events(spark, data_dir, PAYMENTS_KEYLESS), PAYMENTS_KEYLESS))


def field_findings(image: str, declared: list[str]) -> str:
    """SQL: the fields of a VARIANT image with their JSON types, and the declared ones that it lacks."""
    kind = J.json_type("entry.value")
    types = (f"CASE {kind} WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' "
             f"ELSE CASE WHEN startswith({kind}, 'OBJECT') THEN 'object' WHEN startswith({kind}, 'ARRAY') THEN 'array' "
             "ELSE 'number' END END")
    fields = f"try_variant_get({image}, '$', 'map<string, variant>')"
    names = ", ".join("'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in declared)
    return (f"coalesce(concat(transform(map_entries({fields}), entry -> named_struct('field', entry.key, 'json_type', {types})), "
            f"transform(array_except(array({names}), map_keys({fields})), name -> named_struct('field', name, 'json_type', 'absent'))), "
            "array())")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types found in the change events of each topic, against the declared columns."""
    columns: dict[str, set[str]] = {topic: set() for topic in I.SPEC_BY_TOPIC}
    for spec in load_specs(spark, data_dir).values():
        columns.setdefault(spec.topic, set()).update(spec.field_names)
    parts = []
    for topic in I.SPEC_BY_TOPIC:
        declared = sorted(columns[topic])
        images = D.object_images(I.raw(spark, data_dir, topic).dropDuplicates(RECORD_ID))
        both = ", ".join(field_findings(image, declared) for image in ("before", "after"))
        found = images.selectExpr("topic", "`timestamp`", f"inline(array_distinct(concat({both})))")
        parts.append(found.groupBy("topic", "field", "json_type").agg(
            F.col("field").isin(declared).alias("declared"), F.count("*").alias("records"),
            F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
