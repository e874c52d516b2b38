"""Totals over joined changing tables, kept current by signed differences.

Clients and their employers are keyed tables, payments a keyless one.  A batch turns its
events into differences and adds them to what is stored, so it reads none of the
earlier events:

1. the number of copies of each payment row changes by the rows added and removed;
2. each client's employer, number of payments and total amount change by that and by
   the newest event of each of its two tables;
3. each company loses what its clients brought before the batch and gains what
   they bring after it.

Numbers of copies may be negative for a while, when a removal arrives before its
addition; only positive ones count.  So any order of arrival leads to the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import changelog as C
from keyfold.operators import decode as D
from keyfold.session import run_dir
from keyfold.sources.sinks import bucketed_rows, update_values
from keyfold.sources.topics import TOPIC_SCHEMA, FileTopics, spread
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS_KEYLESS, PORTFOLIO_COLUMNS, EntitySpec
from keyfold.streaming.jobs import StreamRun, first_deliveries, raw_union, wait_for, write_batch

PAYMENT = PAYMENTS_KEYLESS.field_names
AT = "at: struct<timestamp: timestamp, topic: string, partition: int, offset: bigint>, _del: boolean"
#: The newest row of a client in each keyed table.
CLIENT_SLOT = f"struct<{AT}, name: string, surname: string>"
COMPANY_SLOT = f"struct<{AT}, companyId: int, companyName: string>"
CLIENT_TYPE = f"struct<client: {CLIENT_SLOT}, company: {COMPANY_SLOT}, payments: bigint, amount: bigint>"
COMPANY_TYPE = "struct<clients: bigint, payments: bigint, amount: bigint>"


def newest(records: DataFrame, spec: EntitySpec, slot: str, slot_type: str, fields: list[str]) -> DataFrame:
    """``clientId`` and the row that the records leave it with, as ``slot``."""
    touched = C.touches(D.kept_events(D.decode_records(records, spec), spec), spec)
    row = F.struct(F.struct(*D.POSITION).alias("at"), "_del", *fields).cast(slot_type)
    return touched.groupBy("clientId").agg(F.max(row).alias(slot))


def payment_changes(records: DataFrame) -> DataFrame:
    """Payment rows and the number of copies that the records add or remove."""
    events = D.kept_events(D.decode_records(records, PAYMENTS_KEYLESS), PAYMENTS_KEYLESS)
    return C.retract_changelog_rows(events, PAYMENTS_KEYLESS).groupBy(*PAYMENT).agg(F.sum("weight").alias("change"))


def plus(stored: str, change: str) -> Column:
    """Sum of two numbers, either of which may be missing."""
    zero = F.lit(0).cast("long")
    return F.coalesce(stored, zero) + F.coalesce(change, zero)


def client_changes(payments: DataFrame, clients: DataFrame, companies: DataFrame) -> DataFrame:
    """What a batch changes for each client; ``payments`` has the copies ``before`` and ``after`` it."""
    live = [F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("before", "after")]
    paid = payments.select("clientId", "amount", (live[1] - live[0]).alias("more")).where("more <> 0").groupBy("clientId").agg(
        F.sum("more").alias("more"), F.sum(F.col("more") * F.col("amount")).alias("worth"))
    return clients.join(companies, "clientId", "full").join(paid, "clientId", "full")


def company_changes(clients: DataFrame) -> DataFrame:
    """What each company loses and gains by clients whose rows went from ``before`` to ``after``."""

    def share(row: str, sign: int) -> Column:
        employed = F.expr(f"NOT {row}.client._del AND NOT {row}.company._del")
        return F.when(employed, F.struct(
            F.col(f"{row}.company.companyId").alias("companyId"), F.lit(sign).cast("long").alias("clients"),
            (F.col(f"{row}.payments") * sign).alias("payments"), (F.col(f"{row}.amount") * sign).alias("amount")))

    return (clients.select(F.inline(F.array_compact(F.array(share("before", -1), share("after", 1))))).groupBy("companyId")
            .agg(*(F.sum(c).alias(c) for c in ("clients", "payments", "amount")))
            .where("clients <> 0 OR payments <> 0 OR amount <> 0"))


def run_totals(spark: SparkSession, topics, run: StreamRun) -> None:
    """Keep the live payment rows, the clients and the company totals current.

    Every record is stored at its first delivery; these logs are only written.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_deliveries(batch, run, batch_id), run.sink("records"), batch_id)
        # The batch's own file is read back, so that nothing is computed twice.
        new = spread(spark.read.schema(TOPIC_SCHEMA).parquet(f"{run.sink('records')}/batch_id={batch_id}"))
        of = {spec.topic: new.where(F.col("topic") == spec.topic) for spec in (CLIENTS, COMPANIES, PAYMENTS_KEYLESS)}
        payments = update_values(spark, payment_changes(of["payments"]), plus("before", "change"), "bigint",
                                 run.sink("payments"), PAYMENT, batch_id)
        changes = client_changes(payments, newest(of["clients"], CLIENTS, "client", CLIENT_SLOT, ["name", "surname"]),
                                 newest(of["companies"], COMPANIES, "company", COMPANY_SLOT, ["companyId", "companyName"]))
        # A slot starts with its position, so the greatest one is the newest.
        after = F.struct(F.greatest("before.client", "client").alias("client"),
                         F.greatest("before.company", "company").alias("company"),
                         plus("before.payments", "more").alias("payments"), plus("before.amount", "worth").alias("amount"))
        clients = update_values(spark, changes, after, CLIENT_TYPE, run.sink("clients"), ["clientId"], batch_id)
        after = F.struct(*(plus(f"before.{c}", c).alias(c) for c in ("clients", "payments", "amount")))
        update_values(spark, company_changes(clients), after, COMPANY_TYPE, run.sink("companies"), ["companyId"], batch_id)

    wait_for(raw_union(spark, topics, run).writeStream.foreachBatch(sink).option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())


def read_keyless(spark: SparkSession, run: StreamRun) -> DataFrame:
    """One row for each client with an employer and each of its live payment rows, with the row's copies."""
    clients = stored_values(spark, run.sink("clients"), f"clientId int, after {CLIENT_TYPE}").where(
        "NOT after.client._del AND NOT after.company._del")
    payments = stored_values(spark, run.sink("payments"), "clientId int, amount int, tmMs bigint, after bigint").where("after > 0")
    rows = clients.select("clientId", "after.client.name", "after.client.surname", "after.company.companyId",
                          "after.company.companyName").join(payments.withColumnRenamed("after", "copies"), "clientId")
    return rows.select(*(name for name, _type in PORTFOLIO_COLUMNS), "copies")


def read_company_totals(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``companyId``, ``clients``, ``payments`` and ``total_amount`` of each company that has a client."""
    found = stored_values(spark, run.sink("companies"), f"companyId int, after {COMPANY_TYPE}").where("after.clients > 0")
    return found.select("companyId", "after.clients", "after.payments", F.col("after.amount").alias("total_amount"))


def stored_values(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = bucketed_rows(spark, path)
    empty = spark.createDataFrame([], schema)
    return empty if rows is None else rows.select(*empty.columns)


def stream_keyless_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients, their employers and all their live payments, kept current from the three streams."""
    run = StreamRun(run_dir(spark, "stream-keyless"))
    run_totals(spark, FileTopics(data_dir), run)
    return read_keyless(spark, run)


def stream_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's clients, payments and total amount, kept current from the three streams."""
    run = StreamRun(run_dir(spark, "stream-company-totals"))
    run_totals(spark, FileTopics(data_dir), run)
    return read_company_totals(spark, run)
