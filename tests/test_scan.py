"""The running scan against a plain loop, with one key in many ranges."""

import random

from keyfold.operators import scan
from keyfold.operators.scan import running
from keyfold.session import run_dir


def made_up_rows(n=3000):
    draw = random.Random(3)
    # Most rows belong to one key and share one second.
    return [(1 if draw.random() < 0.7 else draw.randint(2, 5), draw.randint(0, 1), i, draw.choice([None, *range(-9, 9)]))
            for i in range(n)]


def expected(rows, inclusive):
    seen, out = {}, {}
    for k, second, i, v in sorted(rows, key=lambda r: r[:3]):
        before = seen.setdefault(k, [])
        known = [x for x in [*before, *([v] if inclusive else [])] if x is not None]
        bits = None
        for x in known:
            bits = x if bits is None else bits ^ x
        out[k, second, i] = (known[-1], max(known), sum(known), bits) if known else (None,) * 4
        before.append(v)
    return out


def test_folds_over_many_ranges(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows + rows[:50], "k int, second int, i int, v int")
    folds = {how: (how, "v") for how in ("last", "max", "sum", "xor")}
    for inclusive in (False, True):
        got = running(df, ["k"], ["second", "i"], folds, inclusive, ranges=16).collect()
        assert len(got) == len(rows)
        assert {(r.k, r.second, r.i): (r.last, r.max, r.sum, r.xor) for r in got} == expected(rows, inclusive)


def test_one_key_fills_many_ranges(spark, monkeypatch):
    """All rows share a key and a second; their window still runs in many tasks."""
    folders = []

    def noted(session, name):
        folders.append(run_dir(session, name))
        return folders[-1]

    monkeypatch.setattr(scan, "run_dir", noted)
    df = spark.range(4000).selectExpr("1 AS k", "0 AS second", "id AS i", "id AS v")
    assert running(df, ["k"], ["second", "i"], {"top": ("max", "v")}, True, ranges=16).where("top = i").count() == 4000
    sizes = spark.read.parquet(folders[0]).groupBy("_range").count().collect()
    assert len(sizes) >= 12 and max(r["count"] for r in sizes) < 800


def test_no_rows(spark):
    df = spark.createDataFrame([], "k int, i int, v int")
    assert running(df, ["k"], ["i"], {"x": ("last", "v")}, False).collect() == []
