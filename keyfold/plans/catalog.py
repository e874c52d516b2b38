"""Declared change-event tables, answered with Spark SQL.

A table spec (name, topic, DDL column list with NOT NULL marks, primary key,
value format, consumer group, start position) declares a table whose content
is derived from its topic: a keyed snapshot, or for an empty key a multiset
of rows.  ``declare`` builds that content and registers it as a temporary
view, so plain SQL can scan and join declared tables.

The spec table is read with ``collect``: it holds one row per declared table,
a handful of declarations, never event data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import changelog as C
from keyfold.operators import decode as D
from keyfold.session import run_dir
from keyfold.sources.sinks import write_keyed_table
from keyfold.sources.topics import FileTopics, read_table
from keyfold.spec import EntitySpec

SUPPORTED_FORMATS = ("debezium-json",)

# The portfolio over the three declared keyed tables.
PORTFOLIO_SQL = """
SELECT c.clientId, c.name, c.surname, k.companyId, k.companyName, p.amount, p.tmMs
FROM clients c
JOIN companies k ON k.clientId = c.clientId
JOIN payments p ON p.clientId = c.clientId
"""

# The same join with payments read as the keyless table: one row per live copy.
KEYLESS_PORTFOLIO_SQL = """
SELECT c.clientId, c.name, c.surname, k.companyId, k.companyName, p.amount, p.tmMs
FROM clients c
JOIN companies k ON k.clientId = c.clientId
JOIN payments_keyless p ON p.clientId = c.clientId
"""


def load_specs(spark: SparkSession, data_dir: str, table: str = "table_specs") -> dict[str, EntitySpec]:
    """Read the declarations: spec name -> EntitySpec."""
    specs = {}
    for r in read_table(spark, data_dir, table).collect():
        specs[r["spec_name"]] = EntitySpec.from_ddl(
            r["spec_name"], r["topic"], r["columns_ddl"], list(r["primary_key"] or []),
            group_id=r["group_id"], start_from=r["start_from"], value_format=r["value_format"])
    return specs


def content(spark: SparkSession, topics, spec: EntitySpec) -> DataFrame:
    """Current content of a declared table, columns in spec order."""
    if spec.value_format not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported value format {spec.value_format!r}")
    if spec.start_from != "earliest":
        raise ValueError("a declared table is derived from its whole topic (start_from=earliest)")
    events = D.kept_events(D.decode_records(topics.read(spark, spec.topic), spec), spec)
    if spec.keyless:
        return C.expand_copies(C.multiset(events, spec)).select(*spec.field_names)
    snap = C.snapshot(C.touches(events, spec), spec)
    return snap.select(*spec.field_names)


def declare(spark: SparkSession, topics, spec: EntitySpec) -> DataFrame:
    """Build a declared table and register it as a view named after the spec."""
    df = content(spark, topics, spec)
    df.createOrReplaceTempView(spec.name)
    return df


def _declare_all(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    specs = load_specs(spark, data_dir)
    topics = FileTopics(data_dir)
    for n in names:
        declare(spark, topics, specs[n])


def declared_tables_portfolio_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare clients, companies and payments from their specs; join in SQL."""
    _declare_all(spark, data_dir, ["clients", "companies", "payments"])
    return spark.sql(PORTFOLIO_SQL)


def declared_keyed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT * FROM companies`` over the declared keyed table."""
    _declare_all(spark, data_dir, ["companies"])
    return spark.sql("SELECT * FROM companies")


def declared_keyless_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT * FROM payments_keyless``: every live payment row per copy."""
    _declare_all(spark, data_dir, ["payments_keyless"])
    return spark.sql("SELECT * FROM payments_keyless")


def declared_keyless_join_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and companies joined in SQL with the keyless payments table."""
    _declare_all(spark, data_dir, ["clients", "companies", "payments_keyless"])
    return spark.sql(KEYLESS_PORTFOLIO_SQL)


def spec_driven_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every declared table from its spec alone, write each as its own
    table and report its number of live rows."""
    specs = load_specs(spark, data_dir)
    topics = FileTopics(data_dir)
    parts = []
    for name, spec in specs.items():
        stored = write_keyed_table(content(spark, topics, spec), run_dir(spark, f"declared-{name}"),
                                   spec.key)
        parts.append(stored.agg(F.count(F.lit(1)).alias("live_rows"))
                     .select(F.lit(name).alias("spec_name"), "live_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
