"""A declared table with nested columns, from made-up events to its changelog."""

import datetime as dt
import decimal
import json
import tempfile

import pytest

from keyfold.functions import json_strict as J
from keyfold.operators import decode as D
from keyfold.spec import EntitySpec

COLUMNS = ("id INT NOT NULL, price DECIMAL(9,2), day DATE, at TIMESTAMP, tags ARRAY<STRING>, "
           "place STRUCT<city: STRING NOT NULL, rooms: MAP<STRING, ARRAY<INT>>>")


@pytest.fixture(scope="module")
def table(spark):
    return EntitySpec.from_ddl("stays", "stays", COLUMNS, ["id"])


GOOD = {"id": 1, "price": 12.5, "day": "2026-03-01", "at": "2026-03-01T10:00:00.000001Z", "tags": ["a", None],
        "place": {"city": "Riga", "rooms": {"x": [1, 2], "y": None}}}


def decoded(spark, table, images):
    rows = [(i, json.dumps({"before": None, "after": image, "op": "c"}).encode()) for i, image in enumerate(images)]
    raw = spark.createDataFrame(rows, "offset long, value binary").selectExpr(
        "'stays' AS topic", "0 AS partition", "offset", "timestamp '2026-03-01' AS timestamp", "value")
    return sorted(D.decode_records(raw, table).collect(), key=lambda r: r.offset)


def test_nested_values_are_typed(spark, table):
    row = decoded(spark, table, [GOOD])[0]
    assert row.reason is None
    after = row.after
    assert (after.price, after.day, after.tags) == (decimal.Decimal("12.50"), dt.date(2026, 3, 1), ["a", None])
    assert after["at"].microsecond == 1
    assert after.place.city == "Riga" and after.place.rooms == {"x": [1, 2], "y": None}


def test_wrong_members_are_rejected(spark, table):
    wrong = [{"price": 12.345}, {"price": 1e9}, {"price": "x"}, {"day": "soon"}, {"day": 5}, {"at": "2026-13-01"}, {"tags": "a"},
             {"tags": [1]}, {"place": []}, {"place": {"city": None}}, {"place": {"city": "Riga", "rooms": {"x": ["a"]}}}]
    assert [r.reason for r in decoded(spark, table, [GOOD | w for w in wrong])] == ["bad_field"] * len(wrong)
    fine = [{"price": "7"}, {"price": None}, {"tags": []}, {"place": None}, {"place": {"city": "Riga"}}]
    assert [r.reason for r in decoded(spark, table, [GOOD | f for f in fine])] == [None] * len(fine)


def test_nested_objects_are_read_once(table):
    """However many fields an object has, its value and its check each take it apart once."""
    place = table.row_type["place"].dataType
    for sql in J.checked_value("place", "'OBJECT'", place):
        assert sql.count("struct<`city`") == 1
