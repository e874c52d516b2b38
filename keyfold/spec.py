"""Entity specs: the typed shape of one change-event table.

A spec names a table, the topic its change events arrive on, its image
fields with their types and NOT NULL marks, and its primary key.  Every
operator in the package is driven by a spec, so a new entity is plugged in
by writing a spec (or a DDL column list), never by writing new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from keyfold.functions.json_strict import supported



@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    required: bool


@dataclass(frozen=True)
class EntitySpec:
    name: str
    topic: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    group_id: str = ""
    start_from: str = "earliest"
    value_format: str = "debezium-json"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def payload_names(self) -> list[str]:
        """Image fields that are not part of the key."""
        return [f.name for f in self.fields if f.name not in self.key]

    @property
    def keyless(self) -> bool:
        return len(self.key) == 0

    @property
    def row_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, True) for f in self.fields])

    def dtype(self, name: str) -> T.DataType:
        for f in self.fields:
            if f.name == name:
                return f.dtype
        raise KeyError(name)

    @classmethod
    def from_ddl(
        cls,
        name: str,
        topic: str,
        columns_ddl: str,
        key: list[str] | tuple[str, ...],
        **kw,
    ) -> "EntitySpec":
        """Build a spec from a Spark DDL column list such as
        ``"clientId INT NOT NULL, name STRING"``; NOT NULL marks required fields."""
        schema = T.StructType.fromDDL(columns_ddl)
        fields = []
        for sf in schema.fields:
            if not supported(sf.dataType):
                raise ValueError(f"unsupported column type {sf.dataType} for {sf.name}")
            fields.append(Field(sf.name, sf.dataType, not sf.nullable))
        missing = [k for k in key if k not in schema.fieldNames()]
        if missing:
            raise ValueError(f"primary key columns {missing} are not declared")
        return cls(name, topic, tuple(fields), tuple(key), **kw)


def _f(name: str, dtype: T.DataType, required: bool = True) -> Field:
    return Field(name, dtype, required)


# The three source tables of the portfolio: clients, their employer, their payments.
CLIENTS = EntitySpec(
    "clients",
    "clients",
    (
        _f("clientId", T.IntegerType()),
        _f("name", T.StringType()),
        _f("surname", T.StringType()),
        _f("patronymic", T.StringType(), required=False),
        _f("sex", T.StringType()),
    ),
    ("clientId",),
    group_id="clients-group",
)

COMPANIES = EntitySpec(
    "companies",
    "companies",
    (
        _f("clientId", T.IntegerType()),
        _f("companyId", T.IntegerType()),
        _f("companyName", T.StringType()),
    ),
    ("clientId",),
    group_id="companies-group",
)

PAYMENTS = EntitySpec(
    "payments",
    "payments",
    (
        _f("clientId", T.IntegerType()),
        _f("amount", T.IntegerType()),
        _f("tmMs", T.LongType()),
    ),
    ("clientId",),
    group_id="payments-group",
)

# Payments read as a keyless table (a multiset of rows).
PAYMENTS_KEYLESS = EntitySpec(
    "payments_keyless", "payments", PAYMENTS.fields, (), group_id="payments-group"
)

# Slot name of each portfolio input, in the order the portfolio joins them.
PORTFOLIO_INPUTS = (("client", CLIENTS), ("company", COMPANIES), ("payment", PAYMENTS))

# The published portfolio row: client names, employer and latest payment.
PORTFOLIO_COLUMNS = (
    ("clientId", T.IntegerType()),
    ("name", T.StringType()),
    ("surname", T.StringType()),
    ("companyId", T.IntegerType()),
    ("companyName", T.StringType()),
    ("amount", T.IntegerType()),
    ("tmMs", T.LongType()),
)

# The published portfolio as a table of its own, for jobs that read its topic.
PORTFOLIO_TABLE = EntitySpec(
    "portfolio", "portfolio", tuple(_f(n, t, required=n == "clientId") for n, t in PORTFOLIO_COLUMNS), ("clientId",),
    group_id="portfolio-group")

# Where each portfolio column comes from: slot and field.
PORTFOLIO_SOURCE = {
    "name": ("client", "name"),
    "surname": ("client", "surname"),
    "companyId": ("company", "companyId"),
    "companyName": ("company", "companyName"),
    "amount": ("payment", "amount"),
    "tmMs": ("payment", "tmMs"),
}
