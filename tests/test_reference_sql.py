"""Record-level jobs against their reference SQL run on DuckDB."""

import collections
import os

import duckdb
import pytest

from keyfold.plans import records as R


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("client_log", "company_log", "payment_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(R.redelivery_dedup, R.REDELIVERY_DEDUP_SQL),
                                     (R.topic_compaction, R.TOPIC_COMPACTION_SQL)])
def test_matches_duckdb(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    names, exp = duck_rows(d, sql)
    got = job(spark, d).select(*names).collect()
    assert collections.Counter(tuple(norm(v) for v in r) for r in got) == \
        collections.Counter(tuple(norm(v) for v in r) for r in exp)
