"""Strict JSON checks as Spark SQL expressions.

Spark's ``from_json`` is lenient: it accepts trailing text, coerces numbers
into string fields and returns partial rows.  Change events must be rejected
instead, so the envelope is parsed into a VARIANT and every member is checked
for its JSON type explicitly.  Everything here stays inside the JVM (no Python
UDF), so it runs in whole-stage code generation.

``try_parse_json`` stops after the first JSON value and ignores what follows
it.  To see trailing text, the record is wrapped as ``[<record>, SENTINEL]``:
the record is exactly one JSON value only when the wrapper parses into a
two-element array whose second element is the sentinel.

The helpers return SQL expression text: the decoder assembles one query from
them, which Spark analyses once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Second element of the wrapper array.
SENTINEL = "~keyfold:end-of-record~"

INT_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}

# JSON text of a number, or of a numeric string, with a fraction other than zero.  The
# cast to a decimal could round such a fraction away.  Numbers with an exponent are
# compared as doubles, which keep small fractions.
FRACTION = '^"?[^eE"]*[.][0-9]*[1-9][0-9]*[ ]*"?$'

INTEGER_TYPES = (T.IntegerType, T.LongType, T.ShortType)


def wrap_record(text: str) -> str:
    """Parse ``[text, SENTINEL]`` into a VARIANT; null when it is not JSON."""
    return f"""try_parse_json(concat('[', {text}, ',"{SENTINEL}"]'))"""


def closes_early(text: str) -> str:
    """True when the record holds the sentinel itself, to end the array before its own end.

    Such a record doesn't parse as the member of an object: no text after a first value
    fits both wrappers.  ``char`` stands for the braces, which the query template reserves.
    """
    return (f"""coalesce(contains({text}, '{SENTINEL}')"""
            f""" AND try_parse_json(concat(char(123), '"r":', {text}, char(125))) IS NULL, false)""")


def is_single_value(wrapped: str) -> str:
    """True when the wrapped record held exactly one JSON value."""
    return (f"coalesce({wrapped} IS NOT NULL"
            f" AND try_variant_get({wrapped}, '$[1]', 'string') = '{SENTINEL}'"
            f" AND try_variant_get({wrapped}, '$[2]') IS NULL, false)")


def json_type(v: str) -> str:
    """Type name of a VARIANT value: OBJECT<..>, ARRAY<..>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN or VOID (JSON null); NULL when absent."""
    return f"schema_of_variant({v})"


def is_null_or_absent(v: str) -> str:
    return f"({v} IS NULL OR coalesce(is_variant_null({v}), false))"


def struct_of_variants(names: list[str]) -> str:
    """A struct type of VARIANT fields: casting an object to it picks every
    field at once (names case-sensitive, extra fields ignored) and yields
    NULL when the value is not a JSON object."""
    return "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"


def numeric_type(t: str) -> str:
    return f"({t} IN ('STRING', 'BIGINT', 'DOUBLE') OR startswith({t}, 'DECIMAL'))"


def whole_number(m: str, t: str) -> str:
    """A JSON integer as bigint.  Its JSON text casts straight to bigint,
    which is cheaper than extracting small variant integers."""
    return f"CASE WHEN {t} = 'BIGINT' THEN try_cast(to_json({m}) AS BIGINT) END"


def wide_number(m: str, t: str) -> str:
    """The other numeric forms (``"123"``, ``7.0``, ``1e2``) as a wide decimal; null for a fraction."""
    return (f"CASE WHEN ({t} IN ('STRING', 'DOUBLE') OR startswith({t}, 'DECIMAL')) "
            f"AND NOT to_json({m}) RLIKE '{FRACTION}' "
            f"AND (NOT to_json({m}) RLIKE '[eE]' OR try_variant_get({m}, '$', 'double') % 1 = 0) "
            f"THEN try_variant_get({m}, '$', 'decimal(38,9)') END")


def checked_value(m: str, t: str, dtype: T.DataType, whole: str | None = None,
                  wide: str | None = None) -> tuple[str, str]:
    """Return ``(value, ok)`` SQL for a VARIANT member ``m`` of JSON type ``t``.

    ``value`` is the member as ``dtype`` and ``ok`` is true when the member is
    absent or null, or of an accepted JSON type and in range:

    * strings take JSON strings only;
    * integers take a JSON number, or a numeric string, whose value is
      integral and fits the type (``whole`` / ``wide`` are the precomputed
      ``whole_number`` / ``wide_number`` of the member);
    * booleans take JSON booleans; doubles take numbers or numeric strings;
    * decimals take numbers or numeric strings that they hold without rounding;
    * dates and timestamps take strings that name one;
    * arrays, structs and maps take arrays and objects whose members are accepted.
    """
    nullish = f"({t} IS NULL OR {t} = 'VOID')"
    if isinstance(dtype, T.StringType):
        good = f"({t} = 'STRING')"
        value = f"CASE WHEN {good} THEN try_variant_get({m}, '$', 'string') END"
    elif isinstance(dtype, INTEGER_TYPES):
        lo, hi = INT_RANGES[dtype.simpleString()]
        sql_type = dtype.simpleString()
        whole = whole or whole_number(m, t)
        wide = wide or wide_number(m, t)
        fast = f"({whole} IS NOT NULL AND {whole} BETWEEN {lo} AND {hi})"
        slow = (f"({numeric_type(t)} AND {wide} IS NOT NULL AND {wide} = floor({wide})"
                f" AND {wide} BETWEEN {lo} AND {hi})")
        good = f"(CASE WHEN {t} = 'BIGINT' THEN {fast} ELSE {slow} END)"
        value = (f"CASE WHEN {t} = 'BIGINT' THEN CASE WHEN {fast} THEN CAST({whole} AS {sql_type}) END "
                 f"WHEN {slow} THEN CAST({wide} AS {sql_type}) END")
    elif isinstance(dtype, T.BooleanType):
        good = f"({t} = 'BOOLEAN')"
        value = f"CASE WHEN {good} THEN try_variant_get({m}, '$', 'boolean') END"
    elif isinstance(dtype, T.DoubleType):
        dv = f"try_variant_get({m}, '$', 'double')"
        good = f"({numeric_type(t)} AND {dv} IS NOT NULL)"
        value = f"CASE WHEN {good} THEN {dv} END"
    elif isinstance(dtype, T.DecimalType):
        number = f"try_variant_get({m}, '$', '{dtype.simpleString()}')"
        good = f"({numeric_type(t)} AND CAST({number} AS DOUBLE) = try_variant_get({m}, '$', 'double'))"
        value = f"CASE WHEN {good} THEN {number} END"
    elif isinstance(dtype, (T.DateType, T.TimestampType)):
        value = f"CASE WHEN {t} = 'STRING' THEN try_cast(try_variant_get({m}, '$', 'string') AS {dtype.simpleString()}) END"
        good = f"(({value}) IS NOT NULL)"
    else:
        value, good = members(m, dtype)
    ok = f"({nullish} OR coalesce({good}, false))"
    return value, ok


def inner_name(m: str) -> str:
    """Name of a lambda variable inside an expression on ``m``: one ``m`` longer than the variable that ``m`` starts with."""
    return "m" * (len(m) - len(m.lstrip("m")) + 1)


def read_member(v: str, dtype: T.DataType) -> str:
    """A VARIANT with what its checks need again and again: its type and, for integers, its whole number."""
    whole = f", {whole_number(v, json_type(v))} AS w" if isinstance(dtype, INTEGER_TYPES) else ""
    return f"struct({v} AS v, {json_type(v)} AS t{whole})"


def members(m: str, dtype: T.DataType) -> tuple[str, str]:
    """``(value, good)`` SQL for a VARIANT that must be an array or object of checked members.

    Each object and member is read once, into a lambda variable that its checks share.
    """
    name = inner_name(m)

    def member(inner: T.DataType) -> tuple[str, str]:
        return checked_value(f"{name}.v", f"{name}.t", inner, f"{name}.w" if isinstance(inner, INTEGER_TYPES) else None)

    if isinstance(dtype, T.ArrayType):
        items = f"transform(try_variant_get({m}, '$', 'array<variant>'), {name} -> {read_member(name, dtype.elementType)})"
        value, ok = member(dtype.elementType)
        return f"transform({items}, {name} -> {value})", f"forall({items}, {name} -> {ok})"
    if isinstance(dtype, T.MapType) and isinstance(dtype.keyType, T.StringType):
        items = (f"transform_values(try_variant_get({m}, '$', 'map<string, variant>'), "
                 f"(k, {name}) -> {read_member(name, dtype.valueType)})")
        value, ok = member(dtype.valueType)
        return f"transform_values({items}, (k, {name}) -> {value})", f"forall(map_values({items}), {name} -> {ok})"
    if isinstance(dtype, T.StructType):
        fields = ", ".join(f"{read_member(f'{name}.`{f.name}`', f.dataType)} AS `{f.name}`" for f in dtype.fields)
        items = (f"transform(array(try_variant_get({m}, '$', '{struct_of_variants(dtype.fieldNames())}')), "
                 f"{name} -> CASE WHEN {name} IS NOT NULL THEN struct({fields}) END)")
        parts = []
        for f in dtype.fields:
            v = f"{name}.`{f.name}`"
            parts.append((f, *checked_value(f"{v}.v", f"{v}.t", f.dataType,
                                            f"{v}.w" if isinstance(f.dataType, INTEGER_TYPES) else None)))
        value = "named_struct(" + ", ".join(f"'{f.name}', {v}" for f, v, _ok in parts) + ")"
        good = " AND ".join(ok if f.nullable else f"({ok} AND ({v}) IS NOT NULL)" for f, v, ok in parts)
        return (f"transform({items}, {name} -> CASE WHEN {name} IS NOT NULL THEN {value} END)[0]",
                f"forall({items}, {name} -> {name} IS NOT NULL AND {good})")
    raise ValueError(f"unsupported type {dtype}")


def supported(dtype: T.DataType) -> bool:
    """True for the types that ``checked_value`` can check."""
    try:
        checked_value("m", "t", dtype)
    except (ValueError, KeyError):
        return False
    return True
