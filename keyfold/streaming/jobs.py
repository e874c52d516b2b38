"""Structured Streaming jobs over the change topics.

Every job reads the topics from the earliest offset, keeps its progress and
state in a checkpoint folder and writes sinks that are idempotent per batch
id, so it can be stopped after any micro-batch and restarted without losing
or repeating rows:

* append sinks write each batch to ``<sink>/batch_id=<id>`` with overwrite,
  so a replayed batch replaces its own output;
* keyed table sinks rewrite only the hash buckets a batch touches
  (``sources.sinks.upsert_keyed_table``).

Current-state jobs (snapshots, slot state) use a streaming ``max_by``
aggregation keyed by clientId: positions decide, so any arrival order gives
the same table.  Per-event jobs use the micro-batch fold of ``streaming.microbatch``.

Each ``stream_*`` function runs its job until the topics are drained
(``availableNow``) and returns the sink read back as a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators import changelog as C
from keyfold.operators import decode as D
from keyfold.operators import encode as E
from keyfold.operators import portfolio as P
from keyfold.operators.offsets import SEEN_DDL, unseen
from keyfold.session import run_dir
from keyfold.sources.sinks import print_lines, read_keyed_table, upsert_keyed_table
from keyfold.sources.topics import TOPIC_SCHEMA, FileTopics, spread
from keyfold.spec import CLIENTS, PORTFOLIO_COLUMNS, PORTFOLIO_INPUTS, EntitySpec

SLOTS = [s for s, _spec in PORTFOLIO_INPUTS]
SLOT_SPECS = dict(PORTFOLIO_INPUTS)
PORTFOLIO = [n for n, _t in PORTFOLIO_COLUMNS]
PORTFOLIO_DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in PORTFOLIO_COLUMNS)

# Presets: how events become slot updates.  "default" applies deletes and
# splits key changes; the two others reproduce the original jobs.
PRESETS = {
    "default": dict(image="after", any_op=False, split=True, deletes=True, skip_reads=False),
    "table_job": dict(image="before_first", any_op=False, split=False, deletes=True, skip_reads=True),
    "state_job": dict(image="before_first", any_op=True, split=False, deletes=False, skip_reads=False),
}


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and sinks."""

    root: str
    max_files_per_trigger: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.root}/sinks/{name.replace(':', '_')}"


def _touches(df: DataFrame, spec: EntitySpec, preset: str, mention_old_keys: bool = False) -> DataFrame:
    p = PRESETS[preset]
    ev = D.kept_events(D.decode_records(df, spec, any_op=p["any_op"]), spec, image=p["image"])
    if p["skip_reads"]:
        ev = ev.filter(F.col("op") != "r")
    return C.touches(ev, spec, split_key_change=p["split"], deletes=p["deletes"],
                     mention_old_keys=mention_old_keys)


def stream_touches(spark: SparkSession, topics, run: StreamRun, preset: str = "default",
                   slots: list[str] | None = None, mention_old_keys: bool = False) -> dict:
    out = {}
    for slot in slots or SLOTS:
        spec = SLOT_SPECS[slot]
        raw = topics.read_stream(spark, spec.topic, run.max_files_per_trigger)
        out[slot] = (_touches(raw, spec, preset, mention_old_keys), spec)
    return out


def wait_for(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append sink write that a replay of the same batch overwrites."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_appended(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    jvm_fs = spark._jvm.org.apache.hadoop.fs
    p = jvm_fs.Path(path)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema_ddl)
    cols = [c.strip().split(" ")[0] for c in schema_ddl.split(",")]
    return spark.read.parquet(path).select(*cols)


# --- per-event jobs: the ordered fold -------------------------------------------------

CHANGELOG_DDL = (PORTFOLIO_DDL + ", kind string, topic string, partition int, offset bigint, "
                 "timestamp timestamp")
HISTORY_DDL = PORTFOLIO_DDL + ", topic string, partition int, offset bigint, timestamp timestamp"


def _input_ddl(spec: EntitySpec) -> str:
    payload = ", ".join(f"{n} {spec.dtype(n).simpleString()}" for n in spec.payload_names)
    return f"clientId int, kind string, {payload}, topic string, partition int, offset bigint, timestamp timestamp"


#: Labels under which the changes of each sink are printed.
LABELS = {"input:client": "Client", "input:company": "Companies", "input:payment": "Payments", "changelog": "Portfolio"}


def print_rows(changes: DataFrame, label: str) -> None:
    """Print each change under a label, where it lies."""
    values = [c for c in changes.columns if c not in ("kind", *D.POSITION)]
    print_lines(changes.select(F.format_string("%s> %s %s", F.lit(label), "kind", F.to_json(F.struct(*values), E.JSON_OPTIONS))))


def run_batch_fold(spark: SparkSession, topics, run: StreamRun, preset: str, outputs: set[str],
                   slots: list[str] | None = None, publish: str | None = None,
                   partitions: int = 8, out=None, quarantine: bool = False, show: bool = False) -> None:
    """Run the per-event jobs with the JVM micro-batch fold
    (``streaming.microbatch``): the batch running scan over the stored state
    of the touched keys plus the batch's events.

    The portfolio changes can also be published to the topic ``publish`` of ``out`` (a
    topic source; by default a sink of the run).  With ``quarantine`` the records that
    do not decode are kept in a sink, and with ``show`` every change is printed under
    its label."""
    from keyfold.streaming import microbatch as MB

    slots = slots or SLOTS
    specs = {s: SLOT_SPECS[s] for s in slots}
    raw = raw_union(spark, topics, run, [specs[s].topic for s in slots])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, always=True).persist()
        touched = {s: (_touches(batch.filter(F.col("topic") == specs[s].topic), specs[s], preset), specs[s])
                   for s in slots}
        if quarantine:
            for s in slots:
                records = batch.filter(F.col("topic") == specs[s].topic)
                rejected = D.rejects(D.decode_records(records, specs[s], any_op=PRESETS[preset]["any_op"]))
                write_batch(rejected, run.sink(f"quarantine:{specs[s].topic}"), batch_id)
        steps, new_state = MB.fold_batch(spark, P.slot_touches(touched), specs, run.sink("state"), batch_id)
        if "changelog" in outputs or "history" in outputs:
            joined = MB.portfolio_steps(steps, slots)
            if "changelog" in outputs:
                write_batch(P.upsert_changelog(joined), run.sink("changelog"), batch_id)
                if publish:
                    records = publish_envelopes(P.changelog_envelopes(joined), publish, batch_id, partitions)
                    if out is None:
                        write_batch(records, run.sink("published"), batch_id)
                    else:
                        out.write(records, publish, batch_id)
            if "history" in outputs:
                write_batch(P.history(joined), run.sink("history"), batch_id)
        if "input" in outputs:
            for s in slots:
                write_batch(MB.slot_changelog(steps, s, specs[s]), run.sink(f"input:{s}"), batch_id)
        MB.write_state(spark, new_state, run.sink("state"), batch_id)
        if show:
            for name, label in LABELS.items():
                if name.split(":")[0] in outputs:
                    print_rows(spark.read.parquet(f"{run.sink(name)}/batch_id={batch_id}"), label)
        batch.unpersist()

    q = (raw.writeStream.foreachBatch(sink).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    wait_for(q)


def publish_envelopes(env: DataFrame, topic: str, batch_id: int, partitions: int) -> DataFrame:
    """Change events of one batch as keyed JSON records.  Offsets grow with
    the batch id and, inside a batch, with the event position."""
    key = F.encode(F.to_json(F.struct(F.col("clientId"))), "UTF-8")
    recs = env.select(
        F.lit(topic).alias("topic"), E.partition_of(key, partitions).alias("partition"),
        key.alias("key"), F.encode(E.envelope_json(F.col("before"), F.col("after"), F.col("op")), "UTF-8").alias("value"),
        *[F.col(c).alias(f"_o_{c}") for c in D.POSITION])
    w = Window.partitionBy("partition").orderBy(*[f"_o_{c}" for c in D.POSITION])
    return recs.select(
        "topic", "partition",
        (F.lit(batch_id).cast("long") * F.lit(1 << 32) + F.row_number().over(w)).alias("offset"),
        "key", "value")


def _fold_job(spark: SparkSession, data_dir: str, name: str, preset: str, outputs: set[str],
              slots: list[str] | None = None, publish: str | None = None) -> StreamRun:
    run = StreamRun(run_dir(spark, name))
    run_batch_fold(spark, FileTopics(data_dir), run, preset, outputs, slots, publish)
    return run


def stream_portfolio_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio upsert changelog, maintained continuously."""
    run = _fold_job(spark, data_dir, "stream-changelog", "default", {"changelog"})
    return read_appended(spark, run.sink("changelog"), CHANGELOG_DDL)


def stream_portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One joined row per event that leaves its client complete, continuously."""
    run = _fold_job(spark, data_dir, "stream-history", "default", {"history"})
    return read_appended(spark, run.sink("history"), HISTORY_DDL)


def stream_state_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed-state job's behaviour on streams: slots never cleared."""
    run = _fold_job(spark, data_dir, "stream-state-job", "state_job", {"history"})
    return read_appended(spark, run.sink("history"), HISTORY_DDL)


def stream_table_job_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational job's behaviour on streams: upsert changelog."""
    run = _fold_job(spark, data_dir, "stream-table-job", "table_job", {"changelog"})
    return read_appended(spark, run.sink("changelog"), CHANGELOG_DDL)


def stream_client_normalized_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """+I / -U,+U / -D rows of the client table, continuously."""
    run = _fold_job(spark, data_dir, "stream-client-changelog", "default", {"input"}, slots=["client"])
    return read_appended(spark, run.sink("input:client"), _input_ddl(CLIENTS))


def stream_input_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio changelog, with each input's own changelog written to a
    tap sink from the same read of the sources."""
    run = _fold_job(spark, data_dir, "stream-taps", "default", {"changelog", "input"})
    return read_appended(spark, run.sink("changelog"), CHANGELOG_DDL)


def stream_publish_portfolio_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio changelog published as keyed JSON change events."""
    run = _fold_job(spark, data_dir, "stream-publish", "default", {"changelog"}, publish="portfolio")
    return read_appended(spark, run.sink("published"),
                         "topic string, partition int, offset bigint, key binary, value binary")


# --- current-state jobs: streaming aggregation + keyed table sink ----------------------

def _slot_aggregate(merged: DataFrame, slots: list[str]) -> DataFrame:
    pos = F.struct(*D.POSITION)
    return merged.groupBy("clientId").agg(*[
        F.max_by(F.col(s), F.when(F.col(s).isNotNull(), pos)).alias(s) for s in slots])


def run_slot_tables(spark: SparkSession, topics, run: StreamRun) -> None:
    """Maintain the slot-state table and the portfolio table."""
    merged = P.slot_touches(stream_touches(spark, topics, run, mention_old_keys=True))
    agg = _slot_aggregate(merged, SLOTS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        state = P.slot_state_rows(batch, SLOT_SPECS)
        upsert_keyed_table(spark, state.withColumn("_live", F.lit(True)), run.sink("slot_state"),
                           ["clientId"], ["clientId", *SLOTS], batch_id)
        port = P.portfolio_of_state(state)
        upsert_keyed_table(spark, port, run.sink("portfolio"), ["clientId"], PORTFOLIO, batch_id)
        batch.unpersist()

    q = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    wait_for(q)


def _table_or_empty(spark, path, columns, ddl) -> DataFrame:
    df = read_keyed_table(spark, path, columns)
    return df if df is not None else spark.createDataFrame([], ddl)


SLOT_DDL = ("clientId int, client struct<name:string,surname:string,patronymic:string,sex:string>, "
            "company struct<companyId:int,companyName:string>, payment struct<amount:int,tmMs:bigint>")


def stream_portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current portfolio table, kept up to date from the three streams."""
    run = StreamRun(run_dir(spark, "stream-portfolio"))
    run_slot_tables(spark, FileTopics(data_dir), run)
    return _table_or_empty(spark, run.sink("portfolio"), PORTFOLIO, PORTFOLIO_DDL)


def stream_slot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-client three-slot state, exposed as a table."""
    run = StreamRun(run_dir(spark, "stream-slots"))
    run_slot_tables(spark, FileTopics(data_dir), run)
    return _table_or_empty(spark, run.sink("slot_state"), ["clientId", *SLOTS], SLOT_DDL)


def stream_payment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest payment per client, upserted and deleted in a keyed table."""
    run = StreamRun(run_dir(spark, "stream-payments"))
    touched = stream_touches(spark, FileTopics(data_dir), run, slots=["payment"])["payment"][0]
    agg = touched.groupBy("clientId").agg(F.max_by(
        F.struct("_del", "amount", "tmMs", F.col("timestamp").alias("updated_at")),
        F.struct(*D.POSITION)).alias("_s"))
    cols = ["clientId", "amount", "tmMs", "updated_at"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("clientId", "_s.amount", "_s.tmMs", "_s.updated_at",
                            (~F.col("_s._del")).alias("_live"))
        upsert_keyed_table(spark, rows, run.sink("payment_snapshot"), ["clientId"], cols, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    wait_for(q)
    return _table_or_empty(spark, run.sink("payment_snapshot"), cols,
                           "clientId int, amount int, tmMs bigint, updated_at timestamp")


def stream_portfolio_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the portfolio job (its table and its changelog), stop, and restart
    it from its checkpoints: committed batches are not processed again, so
    the table and the changelog are those of one uninterrupted run."""
    root = run_dir(spark, "stream-restart")
    tables, changes = StreamRun(f"{root}/tables"), StreamRun(f"{root}/changelog")
    topics = FileTopics(data_dir)
    for _attempt in range(2):
        run_slot_tables(spark, topics, tables)
        run_batch_fold(spark, topics, changes, "default", {"changelog"})
    return _table_or_empty(spark, tables.sink("portfolio"), PORTFOLIO, PORTFOLIO_DDL)


# --- record-level jobs ------------------------------------------------------------------

def raw_union(spark: SparkSession, topics, run: StreamRun, names: list[str] | None = None) -> DataFrame:
    names = names or [spec.topic for _s, spec in PORTFOLIO_INPUTS]
    parts = [topics.read_stream(spark, t, run.max_files_per_trigger) for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_deliveries(batch: DataFrame, run: StreamRun, batch_id: int) -> DataFrame:
    """The records of a batch that neither it nor an earlier batch had before.

    The ranges of offsets read so far are written for each batch in turn to one of two
    folders, so those that the batch started from stay in place for a replay.
    """
    spark = batch.sparkSession
    before, after = (f"{run.root}/seen/{(batch_id + k) % 2}" for k in (1, 0))
    seen = spark.read.schema(SEEN_DDL).parquet(before) if batch_id else spark.createDataFrame([], SEEN_DDL)
    fresh, ranges = unseen(batch, seen)
    ranges.write.mode("overwrite").parquet(after)
    return fresh


DEDUP_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def run_dedup(spark: SparkSession, topics, run: StreamRun, names: list[str] | None = None) -> None:
    """Append every record of the topics ``names`` (all by default) to the sink at its first delivery only."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_deliveries(batch, run, batch_id).select(*TOPIC_SCHEMA.fieldNames()), run.sink("dedup"), batch_id)

    wait_for(raw_union(spark, topics, run, names).writeStream.foreachBatch(sink).option("checkpointLocation", run.checkpoint)
           .trigger(availableNow=True).start())


def run_ingest(spark: SparkSession, topics, run: StreamRun) -> None:
    """Append each topic's kept events to its typed table and the rejected
    records to the quarantine; copies are skipped across batches."""
    raw = raw_union(spark, topics, run)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(spread(batch), run, batch_id).persist()
        for _s, spec in PORTFOLIO_INPUTS:
            dec = D.decode_records(batch.filter(F.col("topic") == spec.topic), spec)
            cols = [*D.POSITION, "op", "kind", *spec.field_names, *[f"old_{k}" for k in spec.key]]
            write_batch(D.kept_events(dec, spec).select(*cols), run.sink(f"events:{spec.topic}"), batch_id)
            write_batch(dec.filter(F.col("reason").isNotNull())
                        .select(*D.RECORD_ID, "timestamp", "reason", "value"),
                        run.sink(f"quarantine:{spec.topic}"), batch_id)
        batch.unpersist()

    q = (raw.writeStream.foreachBatch(sink).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    wait_for(q)


QUARANTINE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, reason string, value binary"


def stream_decode_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics into typed tables and a quarantine; report per topic
    the records kept and rejected."""
    run = StreamRun(run_dir(spark, "stream-ingest"))
    run_ingest(spark, FileTopics(data_dir), run)
    parts = []
    for _s, spec in PORTFOLIO_INPUTS:
        kept = read_appended(spark, run.sink(f"events:{spec.topic}"), "topic string, partition int, offset bigint")
        rej = read_appended(spark, run.sink(f"quarantine:{spec.topic}"), QUARANTINE_DDL)
        parts.append(kept.agg(F.count(F.lit(1)).alias("kept")).crossJoin(
            rej.agg(F.count(F.lit(1)).alias("rejected"))).select(F.lit(spec.topic).alias("topic"), "kept", "rejected"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine, filled continuously as the topics are read."""
    run = StreamRun(run_dir(spark, "stream-quarantine"))
    run_ingest(spark, FileTopics(data_dir), run)
    parts = [read_appended(spark, run.sink(f"quarantine:{spec.topic}"), QUARANTINE_DDL)
             for _s, spec in PORTFOLIO_INPUTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records without redelivered copies, across batches and restarts."""
    run = StreamRun(run_dir(spark, "stream-dedup"))
    run_dedup(spark, FileTopics(data_dir), run)
    return read_appended(spark, run.sink("dedup"), DEDUP_DDL)
