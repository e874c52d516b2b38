"""Build small topic logs for tests: every record here is made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re
import subprocess
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import oracle as O

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TABLE = {"clients": "client_log", "companies": "company_log", "payments": "payment_log"}

SCHEMA = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ("key", pa.binary()), ("value", pa.binary()),
])


def client(cid, name="n", surname="s", patronymic=None, sex="M"):
    return {"clientId": cid, "name": name, "surname": surname, "patronymic": patronymic, "sex": sex}


def company(cid, company_id, name=None):
    return {"clientId": cid, "companyId": company_id, "companyName": name or f"company{company_id}"}


def payment(cid, amount, tm=1700000000000):
    return {"clientId": cid, "amount": amount, "tmMs": tm}


def event(op, before=None, after=None):
    return json.dumps({"before": before, "after": after, "op": op}).encode()


class Log:
    """Records appended in arrival order; each gets the next second."""

    def __init__(self):
        self.rows = {t: [] for t in TABLE}
        self.seq = 0

    def add(self, topic, value, partition=0, key=None, at=None):
        self.seq += 1
        ts = at if at is not None else T0 + dt.timedelta(seconds=self.seq)
        offset = len(self.rows[topic])
        rec = dict(topic=topic, partition=partition, offset=offset, timestamp=ts, timestampType=1,
                   key=key, value=value)
        self.rows[topic].append(rec)
        return rec

    def copy(self, topic, rec):
        self.rows[topic].append(dict(rec))

    def write(self, folder=None) -> str:
        folder = folder or tempfile.mkdtemp(prefix="keyfold-log-")
        for topic, rows in self.rows.items():
            tab = pa.Table.from_pylist(rows, schema=SCHEMA)
            pq.write_table(tab, os.path.join(folder, f"{TABLE[topic]}.parquet"))
        return folder


def read_rows(folder, topic):
    return pq.read_table(os.path.join(folder, f"{TABLE[topic]}.parquet")).to_pylist()


def naive(t):
    return tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) and x.tzinfo else x for x in t)


def oracle_streams(folder, **kw):
    slots = {"client": "clients", "company": "companies", "payment": "payments"}
    return {s: O.kept_events(read_rows(folder, t), t, **kw) for s, t in slots.items()}


def printed(module: str, job: str, folder: str) -> collections.Counter:
    """Lines printed under each label by a job in a session of its own, its workers' lines included.

    What the driver prints by itself counts under no label.
    """
    script = f"""
import contextlib, io
from {module} import {job}
from keyfold.session import local_session
with contextlib.redirect_stdout(io.StringIO()) as own:
    {job}(local_session(4), {folder!r})
assert "> " not in own.getvalue()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", script], cwd=root, stdout=subprocess.PIPE, stderr=subprocess.STDOUT, text=True)
    assert done.returncode == 0, done.stdout[-2000:]
    return collections.Counter(m[1] for m in re.finditer(r"^(\w+)> [+-][IUD] ", done.stdout, re.M))
