import math

import pytest
from feedrows import feed_frame
from golden import BALANCE_LINES, FLOW_LINES, STANDARD_MEASURES

from perfledger.operators import returns, summaries
from perfledger.sources import feeds


@pytest.fixture(scope="module")
def tables(spark):
    balances = feeds.read_balances(feed_frame(spark, BALANCE_LINES))
    flows = feeds.read_flows(feed_frame(spark, FLOW_LINES))
    periods = summaries.balance_periods(summaries.daily_balances(balances))
    daily = summaries.daily_flows(flows)
    return periods, daily, flows


def test_standard_measures(tables):
    periods, daily, _ = tables
    report = returns.portfolio_returns(periods, daily, method="standard")
    got = {r.customer_id: r for r in report.collect()}
    assert set(got) == set(STANDARD_MEASURES)
    for customer, expected in STANDARD_MEASURES.items():
        row = got[customer]
        actual = (row.flow_sum, row.gain_or_loss, row.average_capital, row.portfolio_return)
        for a, e in zip(actual, expected):
            if e is None:
                assert a is None, customer
            else:
                assert math.isclose(a, e, rel_tol=1e-12), (customer, actual, expected)
    assert got["c03"].beginning_date is None and got["c03"].beginning_balance is None
    assert got["c07"].beginning_balance == 1000.0


def test_method_is_required(tables):
    periods, daily, _ = tables
    with pytest.raises(ValueError):
        returns.portfolio_returns(periods, daily, method="modified")


def test_weight_flows_exposes_infinite_weights(tables):
    periods, daily, _ = tables
    rows = {
        (r.customer_id, str(r.flow_date)): r
        for r in returns.weight_flows(returns.period_flows(periods, daily)).collect()
    }
    assert rows[("c06", "2023-12-28")].weight == 1.5
    assert rows[("c06", "2024-01-13")].weight == -0.5
    assert rows[("c06", "2023-12-28")].days_from_start == -4
    assert math.isnan(rows[("c07", "2024-01-01")].weight)
    assert rows[("c09", "2023-12-31")].weight == math.inf
    assert rows[("c08", "2024-01-02")].weight == -math.inf
    assert ("c03", "2024-01-05") not in rows


def test_customer_activity_keeps_every_side(tables):
    periods, daily, flows = tables
    activity = returns.customer_activity(periods, summaries.flow_totals(flows), daily).collect()
    customers = {r.customer_id for r in activity}
    assert customers == {f"c{i:02d}" for i in range(1, 15)}
    c02 = [r for r in activity if r.customer_id == "c02"]
    assert len(c02) == 1 and c02[0].flow_sum is None and c02[0].flow_date is None
    c03 = [r for r in activity if r.customer_id == "c03"]
    assert c03[0].beginning_date is None and c03[0].flow_sum == 50.0
    assert len([r for r in activity if r.customer_id == "c01"]) == 2
