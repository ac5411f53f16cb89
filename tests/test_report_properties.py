"""The compat and standard reports against a direct Python computation on random feeds."""

import datetime as dt
import math
from collections import defaultdict

from feedrows import feed_frame
from frames import same_value
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from perfledger.operators import returns, summaries
from perfledger.sources import feeds

START = dt.date(2024, 1, 1)
# Made-up customer tokens, including case and spacing variants that must stay distinct.
CUSTOMERS = ["a", "b", "c", "A", "a "]

rows = st.tuples(st.sampled_from(CUSTOMERS), st.integers(0, 9), st.integers(-500, 500))


def _day(n):
    return (START + dt.timedelta(days=n)).isoformat()


def _lines(balance_rows, flow_rows):
    b = [f"{c},acc,h,{_day(n)},USD,{a}" for c, n, a in balance_rows]
    f = [f"{c},acc,{_day(n)},DEP,USD,{a}" for c, n, a in flow_rows]
    return b, f


def _ieee_div(x, y):
    return x * math.inf if y == 0 else x / y


def brute_force(balance_rows, flow_rows, method):
    bal, flow = defaultdict(float), defaultdict(float)
    for c, n, a in balance_rows:
        bal[(c, n)] += a
    for c, n, a in flow_rows:
        flow[(c, n)] += a
    out = {}
    for c in {k[0] for k in bal} | {k[0] for k in flow}:
        dates = sorted(n for (k, n) in bal if k == c)
        flows = {n: v for (k, n), v in flow.items() if k == c}
        if dates:
            t0, t1 = dates[0], dates[-1]
            b0, b1, days = bal[(c, t0)], bal[(c, t1)], t1 - t0
        if method == "compat":
            if not dates:
                s = sum(flows.values())
                out[c] = (None, 0.0, None, 0.0, s, -s, 0.0, 0.0)
                continue
            if not flows:
                out[c] = (t0, b0, t1, b1, 0.0, 0.0, 0.0, 0.0)
                continue
            s = sum(flows.values())
            weights = {n: ((t1 - n) * math.inf if days == 0 else (t1 - n) / days) for n in flows}
            cap = sum(weights[n] * v for n, v in flows.items())
            gain = b1 - b0 - s
            out[c] = (t0, b0, t1, b1, s, gain, cap, _ieee_div(gain, cap))
        else:
            if not dates:
                out[c] = (None, None, None, None, None, None, None, None)
                continue
            if days == 0:
                out[c] = (t0, b0, t1, b1, None, None, None, None)
                continue
            inside = {n: v for n, v in flows.items() if t0 < n <= t1}
            s = sum(inside.values())
            cap = b0 + sum((t1 - n) / days * v for n, v in inside.items())
            gain = b1 - b0 - s
            out[c] = (t0, b0, t1, b1, s, gain, cap, None if cap == 0 else gain / cap)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, max_size=14), st.lists(rows, max_size=18), st.sampled_from(["compat", "standard"]))
def test_report_matches_direct_computation(spark, balance_rows, flow_rows, method):
    b_lines, f_lines = _lines(balance_rows, flow_rows)
    balances = feeds.valid_balances(feed_frame(spark, b_lines))
    flows = feeds.valid_flows(feed_frame(spark, f_lines))
    report = returns.portfolio_returns(
        summaries.balance_periods(summaries.daily_balances(balances)), summaries.daily_flows(flows), method=method
    )
    got = {r.customer_id: r for r in report.collect()}
    expected = brute_force(balance_rows, flow_rows, method)
    assert got.keys() == expected.keys()
    for c, values in expected.items():
        row = got[c]
        t0, b0, t1, b1 = values[:4]
        assert row.beginning_date == (None if t0 is None else START + dt.timedelta(days=t0))
        assert row.ending_date == (None if t1 is None else START + dt.timedelta(days=t1))
        actual = (row.beginning_balance, row.ending_balance, row.flow_sum, row.gain_or_loss,
                  row.average_capital, row.portfolio_return)
        for a, e in zip(actual, (b0, b1, *values[4:])):
            assert same_value(a, e), (c, method, actual, values)
