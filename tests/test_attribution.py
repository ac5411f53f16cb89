"""Contributions, fees, holdings and average balances on a few hand-made rows."""

import datetime as dt

import pytest

from perfledger.operators import attribution, history


def day(text):
    return dt.date.fromisoformat(text)


def test_contributions_add_up_to_the_return(spark):
    """Made-up customer with three accounts: one opened later, one closed, one with a flow alone."""
    balances = [("c", "old", "2024-01-01", 100.0), ("c", "old", "2024-01-05", 60.0), ("c", "shut", "2024-01-01", 100.0), ("c", "new", "2024-01-11", 270.0)]
    flows = [("c", "shut", "2024-01-01", 5.0), ("c", "new", "2024-01-06", 50.0), ("c", "odd", "2024-01-11", -7.0), ("c", "odd", "2024-01-12", 9.0), ("d", "x", "2024-01-02", 1.0)]
    found = attribution.return_contributions(
        spark.createDataFrame([(c, a, day(d), v) for c, a, d, v in balances], "customer_id string, account string, balance_date date, balance double"),
        spark.createDataFrame([(c, a, day(d), v) for c, a, d, v in flows], "customer_id string, account string, flow_date date, cash_flow double"),
    ).collect()
    capital = 200 + 50 * 5 / 10
    want = {"old": (100.0, 0.0, 0.0, -100.0), "shut": (100.0, 0.0, 0.0, -100.0), "new": (0.0, 270.0, 50.0, 220.0), "odd": (0.0, 0.0, -7.0, 7.0)}
    assert {r["account"]: tuple(r)[2:6] for r in found} == want
    assert sum(r["contribution"] for r in found) == pytest.approx((270 - 200 - 43) / capital)


def test_fees_lower_the_return_only_after_fees(spark):
    periods = [(c, day("2024-01-01"), b, day("2024-01-11"), e, 10) for c, b, e in (("fee", 100.0, 95.0), ("none", 100.0, 110.0), ("nil", 0.0, 5.0))]
    periods.append(("once", day("2024-01-01"), 1.0, day("2024-01-01"), 1.0, 0))
    flows = [("fee", "2024-01-06", -10.0, "FEE"), ("fee", "2024-01-01", -3.0, "FEE"), ("fee", "2024-01-06", 4.0, "fee"), ("nil", "2024-01-06", -2.0, "FEE")]
    found = attribution.fee_impact(
        spark.createDataFrame(periods, "customer_id string, beginning_date date, beginning_balance double, ending_date date, ending_balance double, days long"),
        spark.createDataFrame([(c, day(d), a, t) for c, d, a, t in flows], "customer_id string, flow_date date, amount double, flow_type string"),
    )
    found = {r["customer_id"]: tuple(r)[1:] for r in found.collect()}
    before, after = (-5 + 6) / (100 - 6 / 2), (-5 - 4) / (100 + 4 / 2)
    assert found == {"fee": pytest.approx((-10.0, before, after, after - before)), "none": (0.0, 0.1, 0.1, 0.0), "nil": (-2.0, pytest.approx(-7.0), None, None)}


def test_a_sold_holding_appears_once_more(spark):
    rows = [("c", "2024-01-01", "A", 30.0), ("c", "2024-01-01", "A", 30.0), ("c", "2024-01-01", "B", 40.0), ("c", "2024-02-01", "B", 50.0), ("c", "2024-03-01", "B", 5.0), ("c", "2024-03-01", "C", -5.0), ("c", "2024-04-01", "C", 1.0)]
    found = attribution.allocation_changes(spark.createDataFrame([(c, day(d), 1.0 * a, h) for c, d, h, a in rows], "customer_id string, balance_date date, amount double, holding string"))
    assert [(r["balance_date"].month, *tuple(r)[2:]) for r in found.orderBy("balance_date", "holding").collect()] == [
        (1, "A", 60.0, 0.6, None, None), (1, "B", 40.0, 0.4, None, None),
        (2, "A", 0.0, 0.0, 0.6, -0.6), (2, "B", 50.0, 1.0, 0.4, 0.6),
        (3, "B", 5.0, None, 1.0, None), (3, "C", -5.0, None, 0.0, None),
        (4, "B", 0.0, 0.0, None, None), (4, "C", 1.0, 1.0, None, None),
    ]


def test_average_balance_over_days_with_flows_and_a_quarter_end(spark):
    balances = [("c", "2024-03-29", 100.0), ("c", "2024-04-02", 50.0), ("d", "2024-05-05", 7.0)]
    flows = [("c", "2024-03-01", 9.0), ("c", "2024-03-29", 9.0), ("c", "2024-03-31", 20.0), ("c", "2024-04-02", 9.0), ("c", "2024-04-09", 9.0)]
    found = history.average_daily_balances(
        spark.createDataFrame([(c, day(d), b) for c, d, b in balances], "customer_id string, balance_date date, balance double"),
        spark.createDataFrame([(c, day(d), a) for c, d, a in flows], "customer_id string, flow_date date, cash_flow double"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("c", day("2024-01-01"), 3, pytest.approx((100 + 100 + 120) / 3)), ("c", day("2024-04-01"), 2, pytest.approx((120 + 50) / 2)), ("d", day("2024-04-01"), 1, 7.0),
    ]
