"""Statements, risk figures, segment returns, coverage and intervals on a few hand-made rows."""

import datetime as dt

import pytest
from feedrows import feed_frame

from perfledger.operators import history, quality, returns, statements

BALANCES = "customer_id string, balance_date date, balance double"
FLOWS = "customer_id string, flow_date date, amount double"


def day(text):
    return dt.date.fromisoformat(text)


def test_statement_that_spans_several_months(spark):
    """Made-up customer: closes in January, April (twice, the last counts) and the next January."""
    balances = [("c", "2024-01-31", 100.0), ("c", "2024-04-10", 777.0), ("c", "2024-04-20", 150.0), ("c", "2025-01-15", 0.0), ("d", "2024-01-31", 5.0)]
    flows = [("c", "2024-01-31", 9.0), ("c", "2024-02-20", 40.0), ("c", "2024-03-31", -20.0), ("c", "2024-04-20", 10.0), ("c", "2025-01-15", -150.0), ("c", "2025-02-01", 3.0)]
    found = statements.monthly_statements(
        spark.createDataFrame([(c, day(d), b) for c, d, b in balances], BALANCES), spark.createDataFrame([(c, day(d), a) for c, d, a in flows], FLOWS)
    )
    april, january = found.orderBy("month").collect()
    capital = 100 + 40 * 60 / 80 - 20 * 20 / 80  # 80 days from closing to closing
    assert tuple(april)[:9] == ("c", day("2024-04-01"), day("2024-01-31"), 100.0, day("2024-04-20"), 150.0, 50.0, -20.0, 20.0)
    assert april["month_return"] == pytest.approx(20 / capital) and april["year_return"] == pytest.approx(20 / capital)
    assert (january["opening_date"], january["opening_balance"]) == (april["closing_date"], april["closing_balance"])
    assert (january["paid_out"], january["gain"], january["month_return"], january["year_return"]) == (-150.0, 0.0, 0.0, 0.0)


def test_year_return_ends_with_a_month_without_return(spark):
    rows = [("c", day(f"2024-0{m}-28"), b) for m, b in ((1, 10.0), (2, 20.0), (3, 0.0), (4, 5.0), (5, 5.0))]
    found = statements.monthly_statements(spark.createDataFrame(rows, BALANCES), spark.createDataFrame([], FLOWS))
    assert [(r["month_return"], r["year_return"]) for r in found.orderBy("month").collect()] == [(1.0, 1.0), (-1.0, -1.0), (None, None), (0.0, None)]


def test_risk_of_growth_below_zero(spark):
    months = {"up": [0.1, 0.1], "sunk": [0.5, -2.0, 0.0], "one": [0.3], "gap": [0.1, None], "dip": [-0.5, 1.0, -0.25]}
    rows = [(c, dt.date(2024, i + 1, 1), r) for c, rates in months.items() for i, r in enumerate(rates)]
    found = {r["customer_id"]: r for r in statements.return_risk(spark.createDataFrame(rows, "customer_id string, month date, month_return double")).collect()}
    assert found.keys() == {"up", "sunk", "dip"}
    assert {c: r["max_drawdown"] for c, r in found.items()} == pytest.approx({"up": 0.0, "sunk": 2.0, "dip": 0.5})
    assert found["up"]["volatility"] == pytest.approx(0.0) and found["sunk"]["worst_return"] == -2.0
    assert found["sunk"]["volatility"] == pytest.approx((((1.0) ** 2 + (-1.5) ** 2 + 0.5**2) / 2 * 12) ** 0.5)


def test_segment_returns_stop_at_a_month_without_capital(spark):
    """Made-up intervals: two customers in January, pooled capital of zero in February, growth again in March."""
    schema = "customer_id string, start_date date, end_date date, start_balance double, gain double, weighted_flow double"
    rows = [
        ("a", "2024-01-01", "2024-01-10", 100.0, 10.0, 0.0),
        ("a", "2024-01-10", "2024-01-31", 110.0, 11.0, 0.0),
        ("b", "2024-01-01", "2024-01-31", 200.0, 0.0, 100.0),
        ("c", "2024-01-01", "2024-01-31", 5.0, 1.0, -5.0),
        ("a", "2024-01-31", "2024-02-29", 50.0, 1.0, 0.0),
        ("b", "2024-01-31", "2024-02-29", -50.0, 1.0, 0.0),
        ("a", "2024-02-29", "2024-03-31", 10.0, 1.0, 0.0),
    ]
    intervals = spark.createDataFrame([(c, day(s), day(e), *rest) for c, s, e, *rest in rows], schema)
    investors = spark.createDataFrame([("a", "retail"), ("b", "retail"), ("c", "retail")], "customer_id string, segment string")
    found = history.segment_time_weighted_returns(intervals, investors).orderBy("month").collect()
    assert [(r["customers"], r["capital"]) for r in found] == [(2, 400.0), (2, 0.0), (1, 10.0)]
    assert [r["segment_return"] for r in found] == [pytest.approx(0.21 * 100 / 400), None, pytest.approx(0.1)]
    assert [r["linked_return"] for r in found] == [pytest.approx(0.21 * 100 / 400), None, None]


def test_intervals_take_flows_after_their_start_up_to_their_end(spark):
    balances = [("c", day("2024-01-01"), 100.0), ("c", day("2024-01-05"), 130.0), ("c", day("2024-01-06"), 130.0)]
    flows = [("c", day("2024-01-01"), 7.0), ("c", day("2024-01-02"), 20.0), ("c", day("2024-01-05"), 4.0), ("c", day("2024-01-09"), 9.0)]
    found = history.interval_flows(
        spark.createDataFrame(balances, BALANCES), spark.createDataFrame(flows, "customer_id string, flow_date date, cash_flow double")
    )
    assert [tuple(r)[3:] for r in found.orderBy("start_date").collect()] == [(100.0, 130.0, 2, 24.0, 6.0, 15.0), (130.0, 130.0, 0, 0.0, 0.0, 0.0)]


def test_average_capital_by_hand(spark):
    schema = "customer_id string, flow_date date, cash_flow double, beginning_date date, beginning_balance double, ending_date date, ending_balance double, days long"
    period = (day("2024-01-01"), 1000.0, day("2024-01-09"), 1300.0, 8)
    rows = [("c", day("2024-01-03"), 400.0, *period), ("c", day("2024-01-07"), -200.0, *period), ("c", day("2024-01-17"), 8.0, *period)]
    found = returns.average_capital(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [("c", 400 * 6 / 8 - 200 * 2 / 8 - 8.0)]


def test_accounts_without_lines_are_missing_in_every_open_month(spark):
    schema = "account_no string, customer_id string, source_system string, opened_on date, closed_on date"
    accounts = [("a1", "c", "S", day("2020-01-01"), None), ("a2", "c", "S", day("2024-02-29"), day("2024-04-29")), ("a3", "c", "S", None, None)]
    lines = [("a1", day("2024-01-05")), ("a1", day("2024-01-05")), ("a1 ", day("2024-02-05")), ("a2", day("2024-03-01"))]
    found = quality.account_period_coverage(
        spark.createDataFrame(accounts, schema), spark.createDataFrame(lines, "account string, balance_date date"), day("2024-01-01"), day("2024-04-01")
    )
    assert sorted((r["account_no"], r["month"].month) for r in found.collect()) == [("a1", 2), ("a1", 3), ("a1", 4), ("a2", 2)]


def test_lines_loaded_twice_mismatch_twice(spark):
    accounts = spark.createDataFrame([("a1", "USD"), ("a2", "EUR")], "account_no string, currency string")
    balances = feed_frame(spark, ["c,a1,x,2024-01-01,USD,1", "c,a1,x,2024-01-01,usd,2", "c,a9,x,2024-01-01,GBP,3", "c,a1,x,broken,GBP,3"])
    flows = feed_frame(spark, ["c,a2,2024-01-01,DEP,USD,4"], 2)
    found = quality.currency_mismatch_lines(balances, flows.unionByName(flows), accounts).collect()
    assert sorted((r["feed"], r["file_id"], r["line_no"], r["line_currency"], r["account_currency"], r["amount"]) for r in found) == [
        ("balance", 1, 2, "usd", "USD", 2.0), ("flow", 2, 1, "USD", "EUR", 4.0), ("flow", 2, 1, "USD", "EUR", 4.0),
    ]
