"""Brute-force reference for the tests: decode each record with Python's json
module and fold the events one by one, in plain Python.

It is slow and single-threaded on purpose: it states the rules as directly as
possible so the Spark plans can be compared with it on small tables.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}

CLIENT_FIELDS = [("clientId", "int", True), ("name", "str", True), ("surname", "str", True),
                 ("patronymic", "str", False), ("sex", "str", True)]
COMPANY_FIELDS = [("clientId", "int", True), ("companyId", "int", True), ("companyName", "str", True)]
PAYMENT_FIELDS = [("clientId", "int", True), ("amount", "int", True), ("tmMs", "bigint", True)]
FIELDS = {"clients": CLIENT_FIELDS, "companies": COMPANY_FIELDS, "payments": PAYMENT_FIELDS}
KIND = {"c": "+I", "r": "+I", "u": "+U", "d": "-D"}


class _Dup(Exception):
    pass


def _pairs(pairs):
    seen = set()
    for k, _v in pairs:
        if k in seen:
            raise _Dup()
        seen.add(k)
    return dict(pairs)


def _bad_constant(_x):
    raise ValueError("constant")


def _field(value, typ):
    """(ok, converted) for one present, non-null JSON value."""
    if typ == "str":
        return (isinstance(value, str), value if isinstance(value, str) else None)
    if isinstance(value, bool):
        return False, None
    if isinstance(value, (int, float)):
        d = Decimal(value) if isinstance(value, int) else Decimal(repr(value))
    elif isinstance(value, str):
        try:
            d = Decimal(value.strip())
        except InvalidOperation:
            return False, None
        if not d.is_finite():
            return False, None
    else:
        return False, None
    if d != d.to_integral_value():
        return False, None
    lo, hi = RANGES[typ]
    if not lo <= d <= hi:
        return False, None
    return True, int(d)


def decode(value: bytes | None, topic: str, any_op: bool = False):
    """Return (reason, op, before, after); reason is None for a kept record."""
    if value is None:
        return "null_value", None, None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None, None, None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_bad_constant)
    except (ValueError, _Dup):
        return "bad_json", None, None, None
    if not isinstance(obj, dict):
        return "bad_json", None, None, None
    op = obj.get("op")
    op = op if isinstance(op, str) else None
    if op is None or (not any_op and op not in KIND):
        return "bad_op", op, None, None
    imgs = []
    for side in ("before", "after"):
        v = obj.get(side)
        if v is not None and not isinstance(v, dict):
            return "bad_image", op, None, None
        imgs.append(v)
    if imgs[0] is None and imgs[1] is None:
        return "no_image", op, None, None
    typed = []
    for img in imgs:
        if img is None:
            typed.append(None)
            continue
        row = {}
        for name, typ, required in FIELDS[topic]:
            v = img.get(name)
            if v is None:
                if required:
                    return "bad_field", op, None, None
                row[name] = None
                continue
            ok, conv = _field(v, typ)
            if not ok:
                return "bad_field", op, None, None
            row[name] = conv
        typed.append(row)
    return None, op, typed[0], typed[1]


def kept_events(rows, topic, any_op=False, image="after"):
    """Distinct kept events sorted by position, as dicts."""
    seen, out = set(), []
    for r in rows:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        reason, op, before, after = decode(r["value"], topic, any_op=any_op)
        if reason is not None:
            continue
        kind = KIND.get(op)
        if image == "before_first":
            img = before if before is not None else after
        elif kind == "-D":
            img = before if before is not None else after
        else:
            img = after if after is not None else before
        out.append(dict(pos=(r["timestamp"], r["topic"], r["partition"], r["offset"]),
                        topic=r["topic"], partition=r["partition"], offset=r["offset"],
                        timestamp=r["timestamp"], op=op, kind=kind, image=img,
                        before=before, after=after,
                        old=before["clientId"] if before is not None else None))
    out.sort(key=lambda e: e["pos"])
    return out


def effects(ev, split=True, deletes=True):
    """The (key, row-or-None) effects of one event in order."""
    key = ev["image"]["clientId"]
    out = []
    if split and ev["kind"] == "+U" and ev["old"] is not None and ev["old"] != key:
        out.append((ev["old"], None))
    if deletes and ev["kind"] == "-D":
        out.append((key, None))
    else:
        out.append((key, ev["image"]))
    return out


def snapshot(events, **kw):
    state = {}
    for ev in events:
        for key, row in effects(ev, **kw):
            if row is None:
                state.pop(key, None)
            else:
                state[key] = (row, ev["timestamp"])
    return state


PORTFOLIO = ["clientId", "name", "surname", "companyId", "companyName", "amount", "tmMs"]


def portfolio_of(slots):
    c, k, p = slots.get("client"), slots.get("company"), slots.get("payment")
    if c is None or k is None or p is None:
        return None
    return (c["clientId"], c["name"], c["surname"], k["companyId"], k["companyName"],
            p["amount"], p["tmMs"])


def portfolio_fold(streams, split=True, deletes=True):
    """streams: {slot: events}. Returns (history rows, changelog rows, final)."""
    merged = sorted(((ev["pos"], slot, ev) for slot, evs in streams.items() for ev in evs),
                    key=lambda t: t[0])
    state, emitted, history, changelog = {}, {}, [], []
    for _pos, slot, ev in merged:
        for key, row in effects(ev, split=split, deletes=deletes):
            slots = state.setdefault(key, {})
            slots[slot] = row
            cur = portfolio_of(slots)
            rec = (ev["topic"], ev["partition"], ev["offset"], ev["timestamp"])
            if cur is not None:
                history.append(cur + rec)
            last = emitted.get(key)
            if last is None and cur is not None:
                changelog.append(cur + ("+I",) + rec)
            elif last is not None and cur is not None and last != cur:
                changelog.append(cur + ("+U",) + rec)
            elif last is not None and cur is None:
                changelog.append(last + ("-D",) + rec)
            if cur is None:
                emitted.pop(key, None)
            else:
                emitted[key] = cur
    final = {}
    for key, slots in state.items():
        cur = portfolio_of(slots)
        if cur is not None:
            final[key] = cur
    return history, changelog, final
