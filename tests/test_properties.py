"""Property tests: random small change logs (made up by Hypothesis) folded by
Spark and by the Python reference give the same snapshot, history and
changelog, and the changelog replays to the snapshot."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import oracle as O
from helpers import T0, Log, client, company, event, naive, oracle_streams, payment
from keyfold.plans import portfolio as PF

KEYS = st.integers(min_value=1, max_value=3)

image_of = {
    "clients": lambda k, v: client(k, f"n{v}", "s", None if v % 2 else f"p{v}"),
    "companies": lambda k, v: company(k, v),
    "payments": lambda k, v: payment(k, v, 1700000000000 + v),
}

step = st.tuples(
    st.sampled_from(["clients", "companies", "payments"]),
    st.sampled_from(["c", "u", "d", "r"]),
    KEYS, KEYS, st.integers(min_value=0, max_value=3),
    st.integers(min_value=0, max_value=2),   # seconds after the previous record (0 = tie)
    st.booleans(),                           # deliver a copy
)


def build(steps):
    log, at = Log(), T0
    for topic, op, key, old_key, value, gap, copy in steps:
        at = at + dt.timedelta(seconds=gap)
        img = image_of[topic]
        if op in ("c", "r"):
            v = event(op, after=img(key, value))
        elif op == "d":
            v = event(op, before=img(key, value))
        else:
            v = event(op, before=img(old_key, value + 1), after=img(key, value))
        rec = log.add(topic, v, partition=key % 2, at=at)
        if copy:
            log.copy(topic, rec)
    return log


@settings(max_examples=6, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(step, min_size=1, max_size=25))
def test_random_logs_match_reference(spark, steps):
    d = build(steps).write()
    hist, chg, final = O.portfolio_fold(oracle_streams(d))
    rec = ["topic", "partition", "offset", "timestamp"]
    P = O.PORTFOLIO
    got_chg = [tuple(r[c] for c in P + ["kind"] + rec) for r in PF.portfolio_changelog(spark, d).collect()]
    assert collections.Counter(got_chg) == collections.Counter(naive(t) for t in chg)
    got_hist = [tuple(r[c] for c in P + rec) for r in PF.portfolio_history(spark, d).collect()]
    assert collections.Counter(got_hist) == collections.Counter(naive(t) for t in hist)
    snap = {r["clientId"]: tuple(r) for r in PF.portfolio_snapshot(spark, d).collect()}
    assert snap == final
    # Law: applying the changelog per clientId gives the snapshot.
    state = {}
    for r in sorted(got_chg, key=lambda t: (t[-1], t[-4], t[-3], t[-2])):
        if r[7] == "-D":
            state.pop(r[0], None)
        else:
            state[r[0]] = r[:7]
    assert state == snap
