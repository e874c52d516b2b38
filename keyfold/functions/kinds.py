"""Operation codes and changelog kinds.

A change event carries a Debezium operation code; a changelog row carries a
kind.  ``c`` (insert) and ``r`` (snapshot read) add a row, ``u`` replaces it
and ``d`` removes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation codes of the change-event envelope and the kind each one maps to.
OP_TO_KIND = {"c": "+I", "r": "+I", "u": "+U", "d": "-D"}
ALLOWED_OPS = tuple(OP_TO_KIND)

INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"


def kind_of(op: Column) -> Column:
    """Changelog kind of an operation code; null for an unknown code."""
    out = None
    for code, kind in OP_TO_KIND.items():
        out = (F.when(op == code, F.lit(kind)) if out is None
               else out.when(op == code, F.lit(kind)))
    return out


def op_of(kind: Column) -> Column:
    """Operation code that publishes a changelog kind."""
    return (F.when(kind == INSERT, F.lit("c"))
            .when(kind == UPDATE_AFTER, F.lit("u"))
            .when(kind == DELETE, F.lit("d")))


def kind_sql(op: str) -> str:
    """SQL form of ``kind_of``."""
    cases = " ".join(f"WHEN '{code}' THEN '{kind}'" for code, kind in OP_TO_KIND.items())
    return f"CASE {op} {cases} END"
