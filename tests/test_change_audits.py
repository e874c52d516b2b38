"""Audits of changes and fields against plain loops over the decoded records."""

import collections
import json

import oracle as O
from helpers import Log, client, company, event, payment, read_rows
from keyfold.plans import audits

TOPICS = {"clients": ("name", "surname", "patronymic", "sex"), "companies": ("companyId", "companyName")}


def brute_gaps(folder):
    found = {}
    for topic in (*TOPICS, "payments"):
        held, copies = {}, collections.Counter()
        rows = {(r["timestamp"], r["topic"], r["partition"], r["offset"]): r for r in read_rows(folder, topic)}
        for place in sorted(rows):
            reason = O.decode(rows[place]["value"], topic)[0]
            if reason:
                continue
            sent = json.loads(rows[place]["value"])
            op, before, after = sent["op"], sent.get("before"), sent.get("after")
            if topic == "payments":
                key = lambda i: (int(float(i["clientId"])), int(float(i["amount"])), int(float(i["tmMs"])))
                if op in "ud" and before:
                    if copies[key(before)] <= 0:
                        found[place[1:]] = (op, key(before)[0], "missing_row")
                    copies[key(before)] -= 1
                if op in "cru" and after:
                    copies[key(after)] += 1
                continue
            row = lambda i: tuple(int(float(i[f])) if f == "companyId" else i.get(f) for f in TOPICS[topic])
            number = lambda i: int(float(i["clientId"]))
            image = (before or after) if op == "d" else (after or before)
            moved = op == "u" and before and number(before) != number(image)
            if op in "ud" and before and number(before) not in held:
                found[place[1:]] = (op, number(before), "missing_row")
            elif op in "ud" and before and held[number(before)] != row(before):
                found[place[1:]] = (op, number(before), "different_row")
            elif (op == "c" or moved) and number(image) in held:
                found[place[1:]] = (op, number(image), "existing_row")
            if op == "d":
                held.pop(number(image), None)
            else:
                if moved:
                    held.pop(number(before), None)
                held[number(image)] = row(image)
    return found


def gaps(spark, folder):
    rows = audits.change_gap_audit(spark, folder).collect()
    found = {(r.topic, r.partition, r.offset): (r.op, r.clientId, r.problem) for r in rows}
    assert len(found) == len(rows)
    return found


def test_gaps_equal_a_loop(spark, small_dir):
    assert gaps(spark, small_dir) == brute_gaps(small_dir)


def test_each_problem(spark):
    """Made-up events, one for each problem, and sound ones between them."""
    log = Log()
    for value in (event("c", None, client(1)), event("c", None, client(1)), event("u", client(1, "x"), client(1, "y")),
                  event("u", client(2), client(2)), event("u", client(1, "y"), client(2)), event("d", client(1)),
                  event("r", None, client(2)), event("u", None, client(2)), event("c", None, client(3)), event("u", client(3), client(2))):
        log.add("clients", value)
    log.add("companies", event("d", company(1, 2)))
    for value in (event("d", payment(1, 5)), event("c", None, payment(1, 5)), event("c", None, payment(1, 5)),
                  event("u", payment(1, 5), payment(1, 5)), event("u", payment(1, 5), payment(1, 6))):
        log.add("payments", value)
    folder = log.write()
    found = gaps(spark, folder)
    assert found == brute_gaps(folder)
    assert {k[2]: v[2] for k, v in found.items() if k[0] == "clients"} == {
        1: "existing_row", 2: "different_row", 3: "missing_row", 4: "existing_row", 5: "missing_row", 9: "existing_row"}


KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def test_fields_equal_a_loop(spark, small_dir):
    declared = {"clients": {"clientId", *TOPICS["clients"]}, "companies": {"clientId", *TOPICS["companies"]},
                "payments": {"clientId", "amount", "tmMs"}}
    expected = {}
    for topic in declared:
        for r in {(r["partition"], r["offset"]): r for r in read_rows(small_dir, topic)}.values():
            if O.decode(r["value"], topic)[0] in ("null_value", "bad_encoding", "bad_json"):
                continue
            sent, found = json.loads(r["value"]), set()
            for image in (sent.get("before"), sent.get("after")):
                if isinstance(image, dict):
                    found |= {(f, KINDS[type(v)]) for f, v in image.items()} | {(f, "absent") for f in declared[topic] - set(image)}
            for finding in found:
                expected.setdefault((topic, *finding, finding[0] in declared[topic]), []).append(r["timestamp"].replace(tzinfo=None))
    got = {(r.topic, r.field, r.json_type, r.declared): (r.records, r.first_seen.replace(tzinfo=None), r.last_seen.replace(tzinfo=None))
           for r in audits.schema_drift(spark, small_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in expected.items()}
