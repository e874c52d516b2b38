"""Single-table jobs, feeds, publishing and declared tables, checked against
brute-force Python folds, exact round trips and the laws between queries."""

import collections
import json

import pytest

import oracle as O
from helpers import Log, event, naive, payment, read_rows
from keyfold.plans import catalog as CAT
from keyfold.plans import feeds as FD
from keyfold.plans import portfolio as PF
from keyfold.plans import records as R
from keyfold.plans import tables as TB
from keyfold.sources.topics import read_table
from keyfold.spec import CLIENTS

FIELDS = {"clients": ["name", "surname", "patronymic", "sex"], "companies": ["companyId", "companyName"],
          "payments": ["amount", "tmMs"]}
SNAP = {"clients": TB.client_snapshot, "companies": TB.company_snapshot, "payments": TB.payment_snapshot}
CHANGELOG = {"clients": TB.client_normalized_changelog, "companies": TB.company_normalized_changelog,
             "payments": TB.payment_normalized_changelog}


@pytest.mark.parametrize("topic", ["clients", "companies", "payments"])
def test_snapshot_and_changelog_against_reference(spark, odd_dir, topic):
    events = O.kept_events(read_rows(odd_dir, topic), topic)
    exp = {k: tuple(row[f] for f in FIELDS[topic]) + (ts.replace(tzinfo=None),)
           for k, (row, ts) in O.snapshot(events).items()}
    got = {r["clientId"]: tuple(r[f] for f in FIELDS[topic]) + (r["updated_at"],)
           for r in SNAP[topic](spark, odd_dir).collect()}
    assert got == exp
    # Law: replaying the changelog gives the snapshot.
    state = {}
    rows = sorted(CHANGELOG[topic](spark, odd_dir).collect(),
                  key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"],
                                 {"-D": 0, "-U": 1, "+U": 2, "+I": 3}[r["kind"]]))
    for r in rows:
        if r["kind"] in ("+I", "+U"):
            state[r["clientId"]] = tuple(r[f] for f in FIELDS[topic])
        else:
            state.pop(r["clientId"], None)
    assert state == {k: v[:-1] for k, v in exp.items()}


def test_multiset_retract_and_keyless(spark, odd_dir):
    events = O.kept_events(read_rows(odd_dir, "payments"), "payments")
    counts = collections.Counter()
    for e in events:
        if e["op"] in ("u", "d") and e["before"]:
            counts[tuple(e["before"].values())] -= 1
        if e["op"] in ("c", "r", "u") and e["after"]:
            counts[tuple(e["after"].values())] += 1
    exp = {k: v for k, v in counts.items() if v > 0}
    got = {(r["clientId"], r["amount"], r["tmMs"]): r["copies"] for r in TB.payment_multiset(spark, odd_dir).collect()}
    assert got == exp
    signed = collections.Counter()
    for r in TB.retract_changelog(spark, odd_dir).collect():
        signed[(r["clientId"], r["amount"], r["tmMs"])] += r["weight"]
    assert {k: v for k, v in signed.items() if v > 0} == exp
    scan = collections.Counter(tuple(r) for r in CAT.declared_keyless_scan(spark, odd_dir).collect())
    assert scan == collections.Counter(exp)


def test_insert_twice_delete_once_leaves_one_copy(spark):
    log = Log()
    p = payment(9, 5, 100)
    log.add("payments", event("c", after=p))
    log.add("payments", event("c", after=p))
    log.add("payments", event("d", before=p))
    rows = TB.payment_multiset(spark, log.write()).collect()
    assert [(r["clientId"], r["copies"]) for r in rows] == [(9, 1)]


def test_late_payments_brute_force(spark, small_dir):
    events = [e for e in O.kept_events(read_rows(small_dir, "payments"), "payments") if e["kind"] == "+I"]
    best, exp = {}, set()
    for e in events:
        cid, tm = e["image"]["clientId"], e["image"]["tmMs"]
        if cid in best and tm < best[cid]:
            exp.add((e["offset"], e["partition"], best[cid] - tm))
        best[cid] = max(best.get(cid, tm), tm)
    got = {(r["offset"], r["partition"], r["lateness_ms"]) for r in TB.late_payments(spark, small_dir).collect()}
    assert got == exp


def test_company_moves_brute_force(spark, small_dir):
    events = O.kept_events(read_rows(small_dir, "companies"), "companies")
    state, exp = {}, set()
    for e in events:
        for key, row in O.effects(e):
            before = state.get(key)
            if row is None:
                state.pop(key, None)
                continue
            if before is not None and before["companyId"] != row["companyId"]:
                exp.add((key, before["companyId"], row["companyId"], e["offset"]))
            state[key] = row
    got = {(r["clientId"], r["from_companyId"], r["to_companyId"], r["offset"])
           for r in TB.company_moves(spark, small_dir).collect()}
    assert got == exp


def test_company_links_use_the_pair_key(spark, small_dir):
    events = O.kept_events(read_rows(small_dir, "companies"), "companies")
    state = {}
    for e in events:
        img = e["image"]
        pair = (img["clientId"], img["companyId"])
        if e["kind"] == "+U" and e["before"] is not None:
            old = (e["before"]["clientId"], e["before"]["companyId"])
            if old != pair:
                state.pop(old, None)
        if e["kind"] == "-D":
            state.pop(pair, None)
        else:
            state[pair] = img["companyName"]
    got = {(r["clientId"], r["companyId"]): r["companyName"] for r in TB.company_link_snapshot(spark, small_dir).collect()}
    assert got == state


def test_incremental_merge_equals_full_snapshot(spark, small_dir):
    merged = sorted(tuple(r) for r in TB.snapshot_incremental_merge(spark, small_dir).collect())
    full = sorted(tuple(r) for r in TB.client_snapshot(spark, small_dir).collect())
    assert merged == full


def _decode_value(value, topic):
    reason, op, before, after = O.decode(value, topic)
    assert reason is None, value
    return op, before, after


def test_json_roundtrip_decodes_to_the_same_event(spark, odd_dir):
    originals = {}
    for t in ("clients", "companies", "payments"):
        for r in read_rows(odd_dir, t):
            originals[(t, r["partition"], r["offset"])] = r["value"]
    rows = R.json_roundtrip(spark, odd_dir).collect()
    assert rows
    for r in rows:
        again = _decode_value(r["json"].encode(), r["topic"])
        assert again == _decode_value(originals[(r["topic"], r["partition"], r["offset"])], r["topic"])
        doc = json.loads(r["json"])
        for img in (doc["before"], doc["after"]):
            if img is not None and r["topic"] == "clients":
                assert "patronymic" in img


def test_insert_feed_and_publish(spark, small_dir):
    export = read_table(spark, small_dir, "client_export").collect()
    exp = {tuple(r[c] for c in CLIENTS.field_names) for r in export
           if r["name"] is not None and r["surname"] is not None and r["sex"] is not None}
    feed = FD.insert_feed(spark, small_dir).collect()
    assert {tuple(r["after"]) for r in feed} == exp and all(r["before"] is None for r in feed)
    recs = FD.publish_insert_feed(spark, small_dir).collect()
    assert len(recs) == len(feed)
    parts = {}
    for r in recs:
        op, before, after = _decode_value(r["value"], "clients")
        assert op == "c" and before is None
        assert json.loads(r["key"]) == {"clientId": after["clientId"]}
        assert parts.setdefault(r["key"], r["partition"]) == r["partition"]
    assert {tuple(_decode_value(r["value"], "clients")[2].values()) for r in recs} == exp


def test_update_feed_and_publish(spark, small_dir):
    versions = {}
    for r in read_table(spark, small_dir, "payment_versions").collect():
        versions[(r["clientId"], r["version"])] = (r["clientId"], r["amount"], r["tmMs"])
    feed = {(r["clientId"], r["version"]): r for r in FD.update_feed(spark, small_dir).collect()}
    assert set(feed) == set(versions)
    last = {}
    for (cid, ver) in sorted(versions):
        r = feed[(cid, ver)]
        assert tuple(r["after"]) == versions[(cid, ver)]
        if cid in last:
            assert r["op"] == "u" and tuple(r["before"]) == versions[(cid, last[cid])]
        else:
            assert r["op"] == "c" and r["before"] is None
        last[cid] = ver
    recs = FD.publish_update_feed(spark, small_dir).collect()
    by_key = collections.defaultdict(list)
    for r in recs:
        by_key[(r["key"], r["partition"])].append((r["offset"], _decode_value(r["value"], "payments")))
    assert sum(len(v) for v in by_key.values()) == len(feed)
    assert len({k for k, _p in by_key}) == len(by_key)
    for items in by_key.values():
        items.sort()
        afters = [tuple(ev[2].values()) for _o, ev in items]
        cid = items[0][1][2]["clientId"]
        assert afters == [versions[(cid, v)] for v in sorted(v for c, v in versions if c == cid)]


def test_published_portfolio_changelog_replays_to_snapshot(spark, small_dir):
    recs = FD.publish_portfolio_changelog(spark, small_dir).collect()
    state = {}
    for r in sorted(recs, key=lambda r: (r["partition"], r["offset"])):
        doc = json.loads(r["value"])
        cid = json.loads(r["key"])["clientId"]
        if doc["op"] == "d":
            state.pop(cid, None)
        else:
            state[cid] = tuple(doc["after"].values())
    snap = {r["clientId"]: tuple(r) for r in PF.portfolio_snapshot(spark, small_dir).collect()}
    assert state == snap


def test_declared_tables(spark, small_dir):
    scan = sorted(tuple(r) for r in CAT.declared_keyed_scan(spark, small_dir).collect())
    snap = sorted(tuple(r)[:3] for r in TB.company_snapshot(spark, small_dir).collect())
    assert scan == snap
    sizes = {r["spec_name"]: r["live_rows"] for r in CAT.spec_driven_snapshot(spark, small_dir).collect()}
    assert sizes["clients"] == TB.client_snapshot(spark, small_dir).count()
    assert sizes["company_links"] == TB.company_link_snapshot(spark, small_dir).count()
    assert sizes["payments_keyless"] == sum(r["copies"] for r in TB.payment_multiset(spark, small_dir).collect())
    keyless = collections.Counter(tuple(r) for r in CAT.declared_keyless_join_sql(spark, small_dir).collect())
    exp = collections.Counter()
    for r in PF.portfolio_keyless_payments(spark, small_dir).collect():
        exp[tuple(r)[:-1]] += r["copies"]
    assert keyless == exp


def test_redelivery_and_compaction(spark, small_dir):
    rows = []
    for t in ("clients", "companies", "payments"):
        rows += read_rows(small_dir, t)
    copies = collections.Counter((r["topic"], r["partition"], r["offset"]) for r in rows)
    got = {(r["topic"], r["partition"], r["offset"]): r["copies"] for r in R.redelivery_dedup(spark, small_dir).collect()}
    assert got == dict(copies)
    last = {}
    for r in rows:
        if r["key"] is None:
            continue
        k = (r["topic"], r["partition"], bytes(r["key"]))
        if k not in last or r["offset"] > last[k]["offset"]:
            last[k] = r
    exp = {k: v["offset"] for k, v in last.items() if v["value"] is not None}
    got = {(r["topic"], r["partition"], bytes(r["key"])): r["offset"] for r in R.topic_compaction(spark, small_dir).collect()}
    assert got == exp


def test_tagged_union_and_key_changes(spark, small_dir):
    rows = PF.tagged_union(spark, small_dir).collect()
    for r in rows:
        filled = [s for s in ("client", "company", "payment") if r[s] is not None]
        assert len(filled) <= 1
        if not filled:
            assert r["kind"] == "-D"
    changes = R.key_change_events(spark, small_dir).collect()
    assert all(r["old_clientId"] != r["new_clientId"] for r in changes)
    moved = sum(1 for r in rows if all(r[s] is None for s in ("client", "company", "payment")))
    assert moved == len(changes)


def test_client_versions_brute_force(spark, odd_dir):
    events = O.kept_events(read_rows(odd_dir, "clients"), "clients")
    state, opened, exp = {}, {}, []
    for e in events:
        for key, row in O.effects(e):
            old = state.get(key)
            new = None if row is None else tuple(row[f] for f in FIELDS["clients"])
            if old == new:
                continue
            if old is not None:
                exp.append((key,) + old + (opened[key], e["timestamp"]))
            if new is not None:
                opened[key] = e["timestamp"]
                state[key] = new
            else:
                state.pop(key, None)
    exp += [(k,) + v + (opened[k], None) for k, v in state.items()]
    got = [(r["clientId"],) + tuple(r[f] for f in FIELDS["clients"]) + (r["valid_from"], r["valid_to"])
           for r in TB.client_versions(spark, odd_dir).collect()]
    assert collections.Counter(got) == collections.Counter(naive(t) for t in exp)
