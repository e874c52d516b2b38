"""Portfolio semantics: a hand-written trace and the Python reference."""

import collections

import pytest

import oracle as O
from helpers import Log, client, company, event, naive, oracle_streams, payment
from keyfold.plans import catalog as CAT
from keyfold.plans import portfolio as PF

P = O.PORTFOLIO


def trace_log(stop_after=None):
    """Ten made-up events on client 1 (and a delete of absent client 2)."""
    c1 = client(1, "name1", "surname1")
    steps = [
        ("clients", event("c", after=c1)),
        ("payments", event("c", after=payment(1, 100))),
        ("companies", event("c", after=company(1, 2))),
        ("companies", event("u", before=company(1, 2), after=company(1, 3))),
        ("payments", event("u", before=payment(1, 100), after=payment(1, 100))),
        ("payments", event("c", after=payment(1, 250))),
        ("companies", event("d", before=company(1, 3))),
        ("payments", event("u", before=payment(1, 250), after=payment(1, 300))),
        ("companies", event("c", after=company(1, 4))),
        ("clients", event("d", before=client(2))),
    ]
    log = Log()
    for topic, value in steps[:stop_after]:
        log.add(topic, value)
    return log


def short(rows, with_kind=True):
    return [(r["companyId"], r["amount"]) + ((r["kind"],) if with_kind else ())
            for r in sorted(rows, key=lambda r: (r["timestamp"], r["topic"], r["offset"]))]


@pytest.fixture(scope="module")
def trace_dir():
    return trace_log().write()


def test_default_changelog(spark, trace_dir):
    got = short(PF.portfolio_changelog(spark, trace_dir).collect())
    assert got == [(2, 100, "+I"), (3, 100, "+U"), (3, 250, "+U"), (3, 250, "-D"), (4, 300, "+I")]


def test_table_job_as_written(spark, trace_dir):
    got = short(PF.portfolio_table_job_as_written(spark, trace_dir).collect())
    assert got == [(2, 100, "+I"), (2, 250, "+U"), (2, 250, "-D"), (4, 250, "+I")]


def test_state_job_as_written(spark, trace_dir):
    got = short(PF.portfolio_state_job_as_written(spark, trace_dir).collect(), with_kind=False)
    assert got == [(2, 100), (2, 100), (2, 100), (2, 250), (3, 250), (3, 250), (4, 250)]


def test_history_and_snapshot(spark, trace_dir):
    hist = short(PF.portfolio_history(spark, trace_dir).collect(), with_kind=False)
    assert hist == [(2, 100), (3, 100), (3, 100), (3, 250), (4, 300)]
    snap = PF.portfolio_snapshot(spark, trace_dir).collect()
    assert [(r["clientId"], r["companyId"], r["amount"]) for r in snap] == [(1, 4, 300)]


def test_keyless_payments(spark, trace_dir):
    rows = PF.portfolio_keyless_payments(spark, trace_dir).collect()
    assert sorted((r["companyId"], r["amount"], r["copies"]) for r in rows) == [(4, 100, 1), (4, 300, 1)]


def test_key_change_moves_the_row(spark):
    log = Log()
    log.add("clients", event("c", after=client(1, "a")))
    log.add("companies", event("c", after=company(1, 7)))
    log.add("payments", event("c", after=payment(1, 10)))
    log.add("companies", event("c", after=company(5, 8)))
    log.add("payments", event("c", after=payment(5, 20)))
    # the client row moves from key 1 to key 5
    log.add("clients", event("u", before=client(1, "a"), after=client(5, "a")))
    d = log.write()
    chg = [(r["clientId"], r["kind"], r["companyId"]) for r in
           sorted(PF.portfolio_changelog(spark, d).collect(), key=lambda r: (r["timestamp"], r["clientId"]))]
    assert chg == [(1, "+I", 7), (1, "-D", 7), (5, "+I", 8)]
    state = {r["clientId"]: r for r in PF.slot_state(spark, d).collect()}
    assert state[1]["client"] is None and state[1]["company"]["companyId"] == 7
    assert state[5]["client"]["name"] == "a"


def test_empty_input(spark):
    d = Log().write()
    assert PF.portfolio_snapshot(spark, d).count() == 0
    assert PF.portfolio_changelog(spark, d).count() == 0


def _cmp(exp, got):
    assert collections.Counter(naive(t) for t in exp) == collections.Counter(got)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_reference(spark, request, folder):
    d = request.getfixturevalue(folder)
    hist, chg, final = O.portfolio_fold(oracle_streams(d))
    rec = ["topic", "partition", "offset", "timestamp"]
    _cmp(final.values(), [tuple(r[c] for c in P) for r in PF.portfolio_snapshot(spark, d).collect()])
    _cmp(hist, [tuple(r[c] for c in P + rec) for r in PF.portfolio_history(spark, d).collect()])
    _cmp(chg, [tuple(r[c] for c in P + ["kind"] + rec) for r in PF.portfolio_changelog(spark, d).collect()])
    sql = [tuple(r[c] for c in P) for r in CAT.declared_tables_portfolio_sql(spark, d).collect()]
    _cmp(final.values(), sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_presets_against_reference(spark, request, folder):
    d = request.getfixturevalue(folder)
    rec = ["topic", "partition", "offset", "timestamp"]
    hist, _c, _f = O.portfolio_fold(oracle_streams(d, any_op=True, image="before_first"),
                                    split=False, deletes=False)
    _cmp(hist, [tuple(r[c] for c in P + rec) for r in PF.portfolio_state_job_as_written(spark, d).collect()])
    streams = {s: [e for e in evs if e["op"] != "r"]
               for s, evs in oracle_streams(d, image="before_first").items()}
    _h, chg, _f = O.portfolio_fold(streams, split=False)
    _cmp(chg, [tuple(r[c] for c in P + ["kind"] + rec)
               for r in PF.portfolio_table_job_as_written(spark, d).collect()])


def test_completeness_matches_snapshot(spark, small_dir):
    comp = {r["clientId"] for r in PF.key_completeness(spark, small_dir).collect() if r["complete"]}
    snap = {r["clientId"] for r in PF.portfolio_snapshot(spark, small_dir).collect()}
    assert comp == snap


def test_as_of_after_everything_equals_snapshot(spark, small_dir):
    import datetime as dt
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    a = sorted(tuple(r) for r in PF.portfolio_as_of(spark, small_dir, instant=late).collect())
    b = sorted(tuple(r) for r in PF.portfolio_snapshot(spark, small_dir).collect())
    assert a == b


def test_old_key_named_without_a_move_gets_a_state_row(spark):
    log = Log()
    # made-up insert whose before image names another client
    log.add("clients", event("c", before=client(3, "x"), after=client(4, "y")))
    rows = {r["clientId"]: r for r in PF.slot_state(spark, log.write()).collect()}
    assert set(rows) == {3, 4}
    assert rows[3]["client"] is None and rows[4]["client"]["name"] == "y"
    comp = {r["clientId"]: r["complete"] for r in PF.key_completeness(spark, log.write()).collect()}
    assert comp == {3: False, 4: False}


def test_changelog_and_history_are_stored(spark, trace_dir):
    for job, name in ((PF.portfolio_changelog, "portfolio-changelog-"), (PF.portfolio_history, "portfolio-history-")):
        files = job(spark, trace_dir).inputFiles()
        assert files and all(f"/{name}" in f for f in files)
