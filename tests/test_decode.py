"""Decoding rules, record by record, against the Python reference."""

import collections

import pytest

import oracle as O
from helpers import Log, client, company, event, read_rows
from keyfold.operators import decode as D
from keyfold.plans import inputs as I
from keyfold.plans import records as R
from keyfold.spec import CLIENTS, COMPANIES, PAYMENTS

GOOD = client(1, "Ann", "Lee")

# Made-up topic values, one per decoding rule.
CASES = [
    (event("c", after=GOOD), None),
    (b'  {\n "before": null,\n "after": {"clientId": 1, "name": "A", "surname": "B", "sex": "F"},\n "op": "r"}\n', None),
    (b'{"before":null,"after":{"clientId":"7","name":"A","surname":"B","sex":"F","x":1},"op":"c","ts_ms":5}', None),
    (b'{"before":null,"after":{"clientId":7.0,"name":"A","surname":"B","sex":"F"},"op":"c"}', None),
    (b'{"before":null,"after":{"clientId":7.5,"name":"A","surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":2147483648,"name":"A","surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":1,"name":5,"surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientid":1,"name":"A","surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":1,"name":null,"surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":1,"name":"A","surname":"B","sex":"F","patronymic":3},"op":"c"}', "bad_field"),
    (b'{"before":{"clientId":true,"name":"A","surname":"B","sex":"F"},"after":null,"op":"d"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":12.0000000001,"name":"A","surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":"12.0000000001","name":"A","surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":1e-10,"name":"A","surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":"1e-10","name":"A","surname":"B","sex":"F"},"op":"c"}', "bad_field"),
    (b'{"before":null,"after":{"clientId":"12.5e1","name":"A","surname":"B","sex":"F"},"op":"c"}', None),
    (event("c", after=GOOD) + b',"~keyfold:end-of-record~"] garbage', "bad_json"),
    (event("c", after=client(1, "~keyfold:end-of-record~", "Lee")), None),
    (event("c", after=GOOD) + b" trailing", "bad_json"),
    (event("c", after=GOOD) + b"}", "bad_json"),
    (event("c", after=GOOD) + b"]", "bad_json"),
    (event("c", after=GOOD) + b"," + event("c", after=GOOD), "bad_json"),
    (b"{'before': null, 'after': null, 'op': 'c'}", "bad_json"),
    (b'[{"op": "c"}]', "bad_json"),
    (event("c", after=GOOD)[:-5], "bad_json"),
    (b'{"schema": {}, "payload": {"op": "c"}}', "bad_op"),
    (b'{"before":null,"after":{"clientId":1,"name":"A","surname":"B","sex":"F"},"op":"U"}', "bad_op"),
    (b'{"before":null,"after":{"clientId":1,"name":"A","surname":"B","sex":"F"},"op":" u"}', "bad_op"),
    (b'{"before":null,"after":{"clientId":1,"name":"A","surname":"B","sex":"F"},"op":1}', "bad_op"),
    (b'{"before":7,"after":{"clientId":1,"name":"A","surname":"B","sex":"F"},"op":"u"}', "bad_image"),
    (b'{"before":null,"after":null,"op":"d"}', "no_image"),
    (b'{"op":"c"}', "no_image"),
    (b"\xff\xfe{}", "bad_encoding"),
    (None, "null_value"),
]


@pytest.fixture(scope="module")
def cases_dir():
    log = Log()
    for value, _reason in CASES:
        log.add("clients", value)
    log.add("companies", event("c", after=company(1, 2)))
    log.add("payments", event("c", after={"clientId": 1, "amount": 5, "tmMs": 10}))
    return log.write()


def test_reasons_of_made_up_records(spark, cases_dir):
    got = {r["offset"]: r["reason"] for r in
           D.decode_records(I.raw(spark, cases_dir, "clients"), CLIENTS).collect()}
    for i, (value, reason) in enumerate(CASES):
        assert got[i] == reason, (value, got[i])
        assert O.decode(value, "clients")[0] == reason


def test_kept_values_are_typed(spark, cases_dir):
    ev = {r["offset"]: r for r in R.decode_client_events(spark, cases_dir).collect()}
    assert ev[2]["clientId"] == 7 and ev[3]["clientId"] == 7
    assert ev[1]["kind"] == "+I" and ev[1]["patronymic"] is None
    assert ev[0]["name"] == "Ann"


@pytest.mark.parametrize("spec,table", [(CLIENTS, "clients"), (COMPANIES, "companies"), (PAYMENTS, "payments")])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_decode_matches_reference(spark, request, spec, table, folder):
    d = request.getfixturevalue(folder)
    rows = read_rows(d, table)
    exp = {(r["partition"], r["offset"]): O.decode(r["value"], table) for r in rows}
    got = {(r["partition"], r["offset"]): r
           for r in D.decode_records(I.raw(spark, d, table), spec).collect()}
    assert set(got) == set(exp)
    for k, (reason, op, before, after) in exp.items():
        g = got[k]
        assert g["reason"] == reason, k
        if reason is None:
            assert g["op"] == op
            assert (g["before"].asDict() if g["before"] else None) == before
            assert (g["after"].asDict() if g["after"] else None) == after


def test_rejects_and_kept_partition_the_records(spark, small_dir):
    kept = sum(R.__dict__[f"decode_{n}_events"](spark, small_dir).count()
               for n in ("client", "company", "payment"))
    rejected = R.decode_rejects(spark, small_dir).count()
    distinct = 0
    for t in ("clients", "companies", "payments"):
        distinct += len({(r["partition"], r["offset"]) for r in read_rows(small_dir, t)})
    assert kept + rejected == distinct


def test_reject_summary_counts(spark, small_dir):
    rows = R.reject_summary(spark, small_dir).collect()
    rej = collections.Counter((r["topic"], r["reason"]) for r in R.decode_rejects(spark, small_dir).collect())
    assert {(r["topic"], r["reason"]): r["records"] for r in rows} == dict(rej)
    for r in rows:
        assert 0 < r["share"] <= 1 and r["first_seen"] <= r["last_seen"]


def test_op_validation(spark, cases_dir):
    rows = {r["op"]: r for r in R.op_validation(spark, cases_dir).collect() if r["topic"] == "clients"}
    assert rows["U"]["allowed"] is False and rows["U"]["kind"] is None
    assert rows["c"]["kind"] == "+I" and rows["r"]["kind"] == "+I" and rows["c"]["allowed"]
    assert rows[None]["records"] == 2  # wrapper without op, and a numeric op


def test_imageless_events(spark, cases_dir):
    rows = R.imageless_events(spark, cases_dir).collect()
    assert sorted(r["op"] for r in rows) == ["c", "d"]


def test_strings_are_extracted_once():
    """Each extraction from a VARIANT is costly, so required strings are checked by their type."""
    sql = D.decode_sql(CLIENTS)
    assert [sql.count(f"try_variant_get(_ai.`{f}`, '$', 'string')") for f in ("name", "surname", "patronymic", "sex")] == [1] * 4
