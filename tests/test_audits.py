"""Jobs across tables, checked against plain Python and by their laws."""

import datetime as dt

import pyarrow.parquet as pq

from helpers import T0, Log, client, company, event, payment, read_rows
from keyfold.plans import audits as A
from keyfold.plans import tables as TB


def micros(t):
    return (t.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_topic_lag_against_python(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(A, "OFFSET_BLOCK", 7)
    got = {(r["topic"], r["partition"]): r for r in A.topic_lag(spark, odd_dir).collect()}
    for topic in ("clients", "companies", "payments"):
        seen = {(r["partition"], r["offset"]): micros(r["timestamp"]) for r in read_rows(odd_dir, topic)}
        newest = max(seen.values())
        for part in range(8):
            row = got[topic, part]
            offsets = sorted(o for p, o in seen if p == part)
            if not offsets:
                assert row["records"] == row["missing_offsets"] == 0 and row["last_timestamp"] is None
                continue
            gaps = [b - a - 1 for a, b in zip(offsets, offsets[1:]) if b - a > 1]
            last = max(t for (p, _o), t in seen.items() if p == part)
            assert (row["records"], row["first_offset"], row["last_offset"]) == (len(offsets), offsets[0], offsets[-1])
            assert (row["missing_offsets"], row["gaps"], row["largest_gap"]) == (sum(gaps), len(gaps), max(gaps, default=0))
            assert row["lag_ms"] == (newest - last) // 1000


def test_silent_partitions_are_listed(spark):
    log = Log()
    log.add("clients", None, partition=3)
    rows = A.topic_lag(spark, log.write()).collect()
    assert len(rows) == 24 and sum(r["records"] for r in rows) == 1


def test_resync_events_bring_the_copy_up_to_date(spark, odd_dir):
    fields = ["clientId", "name", "surname", "patronymic", "sex"]
    copy = {r["clientId"]: tuple(r[f] for f in fields)
            for r in pq.read_table(f"{odd_dir}/client_export.parquet").to_pylist()}
    current = {r["clientId"]: tuple(r[f] for f in fields) for r in TB.client_snapshot(spark, odd_dir).collect()}
    events = A.client_resync_events(spark, odd_dir).collect()
    assert len(events) == sum(copy.get(k) != current.get(k) for k in {*copy, *current})
    for e in events:
        assert e["op"] == {(False, True): "c", (True, False): "d", (True, True): "u"}[
            e["before"] is not None, e["after"] is not None]
        assert copy.pop(e["clientId"], None) == (tuple(e["before"]) if e["before"] else None)
        if e["after"]:
            copy[e["clientId"]] = tuple(e["after"])
    assert copy == current


def test_payments_see_the_client_of_their_time(spark):
    # Made-up events: the client is renamed after 10 s and deleted after 20 s.
    log, second = Log(), dt.timedelta(seconds=1)
    old, new = client(1, "Old"), client(1, "New")
    log.add("clients", event("c", after=old), at=T0)
    log.add("clients", event("u", old, new), at=T0 + 10 * second)
    log.add("clients", event("d", before=new), at=T0 + 20 * second + dt.timedelta(microseconds=1))
    log.add("companies", event("c", after=company(1, 5)), at=T0 + 10 * second)
    start = micros(T0) // 1000
    times = {start - 1: (None, None), start: ("Old", None), start + 9_999: ("Old", None), start + 10_000: ("New", 5),
             start + 20_000: ("New", 5), start + 20_001: (None, 5), 2**63 - 1: (None, 5), -2**63: (None, None)}
    for t in times:
        log.add("payments", event("c", after=payment(1, 7, t)))
    log.add("payments", event("c", after=payment(1, 7, start)))
    log.add("payments", event("c", after=payment(2, 7, start)))
    rows = A.payments_point_in_time(spark, log.write()).collect()
    assert {r["tmMs"]: (r["name"], r["companyId"]) for r in rows if r["clientId"] == 1} == times
    assert {r["copies"] for r in rows if r["tmMs"] == start and r["clientId"] == 1} == {2}
    assert [(r["name"], r["companyId"]) for r in rows if r["clientId"] == 2] == [(None, None)]


def test_no_payment_is_lost_or_changed(spark, odd_dir):
    fields = ["clientId", "amount", "tmMs", "copies"]
    got = A.payments_point_in_time(spark, odd_dir).select(*fields)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, TB.payment_multiset(spark, odd_dir).select(*fields).collect()))
