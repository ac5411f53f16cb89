import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from perfledger import jobs
from perfledger.operators import analytics, history
from perfledger.sources.feeds import load_table, valid_flows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def standard(spark, tables):
    return jobs.portfolio_returns_standard(spark, tables).cache()


def test_group_medians_are_exact(spark):
    rng = np.random.default_rng(7)
    rows = [(g, float(v)) for g in ("a", "b", None) for v in rng.normal(size=rng.integers(1, 400))]
    rows += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in analytics.group_medians(df, ["g"], "v").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g] == pytest.approx(float(np.median(values)), rel=1e-12)
    assert got["even"] == 3.0


def test_internal_rate_solves_its_equation(spark, tables):
    periods = jobs.balance_periods(spark, tables)
    daily = jobs.daily_flows(spark, tables)
    rates = {r.customer_id: r.rate for r in jobs.internal_rate_of_return(spark, tables).collect()}
    eligible = {r.customer_id: r for r in periods.filter("days > 0 and beginning_balance > 0").collect()}
    assert rates.keys() == eligible.keys()
    flows = defaultdict(list)
    for r in daily.collect():
        p = eligible.get(r.customer_id)
        if p is not None and p.beginning_date < r.flow_date <= p.ending_date:
            flows[r.customer_id].append(((p.ending_date - r.flow_date).days, r.cash_flow))
    solved = 0
    for customer, rate in rates.items():
        if rate is None:
            continue
        solved += 1
        p = eligible[customer]

        def missing(r):
            x = 1.0 + r
            reached = p.beginning_balance * x ** (p.days / 365) + sum(a * x ** (d / 365) for d, a in flows[customer])
            return reached - p.ending_balance

        scale = p.ending_balance + sum(abs(a) for _, a in flows[customer])
        if abs(missing(rate)) > 1e-9 * abs(scale):  # a rate next to -1: the root lies between two neighbouring numbers
            assert missing(math.nextafter(rate, -1.0)) * missing(math.nextafter(rate, 0.0)) <= 0, customer
    assert solved > 0.5 * len(rates)


def test_approx_counts_within_bounds(spark, tables):
    flows = valid_flows(load_table(spark, tables, "flow_feed"))
    exact = {r.day: r.n for r in flows.groupBy(F.col("flow_date").alias("day")).agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r.day: r.approx_customers for r in analytics.approx_daily_customer_counts(flows).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2, 0.05 * n)


def test_approx_return_quantiles_rank_error(spark, standard):
    values = sorted(r.portfolio_return for r in standard.collect() if r.portfolio_return is not None)
    n = len(values)
    for row in analytics.approx_return_quantiles(standard).collect():
        lo = min(max(math.ceil((row.quantile - 0.01) * n), 1), n)
        hi = min(max(math.ceil((row.quantile + 0.01) * n), 1), n)
        assert values[lo - 1] <= row.value <= values[hi - 1]
        assert row.value in values


def test_approx_flow_quantiles_rank_error(spark, tables):
    flows = valid_flows(load_table(spark, tables, "flow_feed"))
    by_month = defaultdict(list)
    for r in flows.select(F.trunc("flow_date", "month").alias("m"), F.abs("amount").alias("a")).collect():
        by_month[r.m].append(r.a)
    for row in analytics.approx_flow_quantiles(flows).collect():
        values = sorted(by_month[row.month])
        n = len(values)
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.99, row.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


def test_heavy_hitters(spark, tables):
    flows = valid_flows(load_table(spark, tables, "flow_feed"))
    counts = Counter(r.customer_id for r in flows.select("customer_id").collect())
    total = sum(counts.values())
    got = {r.customer_id: r.approx_lines for r in analytics.top_flow_customers(flows, 20).collect()}
    assert len(got) <= 20
    for customer, n in counts.items():
        if n > 0.02 * total:
            assert customer in got
    for customer, n in got.items():
        assert abs(n - counts[customer]) <= 0.001 * total


def test_top_returns_and_distribution_match_python(spark, standard):
    rows = [r for r in standard.collect() if r.portfolio_return is not None]
    expected = sorted(rows, key=lambda r: (-r.portfolio_return, r.customer_id.encode()))[:100]
    got = analytics.top_returns(standard).orderBy("rank").collect()
    assert [r.customer_id for r in got] == [r.customer_id for r in expected]
    assert [r.rank for r in got] == list(range(1, len(expected) + 1))
    assert sum(r.customers for r in analytics.return_distribution(standard).collect()) == len(rows)


def test_buckets_include_their_low_edge_only(spark):
    below_one = math.nextafter(1.0, 0.0)
    values = [None, -7.0, -1.0, -0.96, -0.02, 0.0, 0.04, 0.26, below_one, 1.0, 1.0, 3.0]
    rows = analytics.return_distribution(spark.createDataFrame([(v,) for v in values], "portfolio_return double")).collect()
    found = sorted(((r.bucket_low, r.bucket_high, r.customers, r.mean_return) for r in rows), key=lambda r: (r[0] is not None, r[0]))
    expected = [(None, -1.0, 1, -7.0), (-1.0, -0.95, 2, -0.98), (-0.05, 0.0, 1, -0.02), (0.0, 0.05, 2, 0.02), (0.25, 0.3, 1, 0.26)]
    expected += [(0.95, 1.0, 1, below_one), (1.0, None, 3, 5 / 3)]
    assert [r[:3] for r in found] == [tuple(pytest.approx(x) if isinstance(x, float) else x for x in r[:3]) for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected])


def test_rates_near_minus_one_and_close_roots(spark):
    """Made-up customers: a fall to a twentieth in a month, two close roots, roots just outside the range, and plain growth."""
    start, half, end = dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    periods = [
        ("fall", start, 100.0, dt.date(2023, 1, 31), 5.0, 30),
        ("close", start, 100.0, end, -100.0 * 1.1 * 1.1001, 730),  # 100 (x - 1.1)(x - 1.1001) = 0
        ("growth", start, 100.0, end, 121.0, 730),
        ("too much", start, 1e-6, end, 1e12, 730),
        ("never", start, 100.0, end, -1.0, 730),
    ]
    flows = [("close", half, -100.0 * 2.2001), ("growth", dt.date(2022, 1, 1), 9e9)]
    found = analytics.internal_rate_of_return(
        spark.createDataFrame(periods, "customer_id string, beginning_date date, beginning_balance double, ending_date date, ending_balance double, days long"),
        spark.createDataFrame(flows, "customer_id string, flow_date date, cash_flow double"),
    )
    rates = {r.customer_id: r.rate for r in found.collect()}
    assert rates == {"fall": pytest.approx(-1.0), "close": None, "growth": pytest.approx(0.1), "too much": None, "never": None}
    assert rates["fall"] > -1


def test_time_weighted_returns_chain_intervals(spark, tables):
    intervals = jobs.interval_flows(spark, tables)
    growth = defaultdict(list)
    for r in intervals.collect():
        capital = r.start_balance + r.weighted_flow
        growth[r.customer_id].append(None if capital == 0 else 1 + r.gain / capital)
    got = {r.customer_id: r for r in history.time_weighted_returns(intervals).collect()}
    assert got.keys() == growth.keys()
    for customer, factors in growth.items():
        row = got[customer]
        assert row.intervals == len(factors)
        if any(f is None for f in factors):
            assert row.time_weighted_return is None
        else:
            assert row.time_weighted_return == pytest.approx(math.prod(factors) - 1, rel=1e-7, abs=1e-12)


def test_forecast_beats_baselines_on_held_out_months(spark, tables):
    flows = valid_flows(load_table(spark, tables, "flow_feed"))
    investors = load_table(spark, tables, "investors")
    monthly = flows.groupBy("customer_id", F.trunc("flow_date", "month").alias("month")).agg(
        F.sum("amount").alias("net")
    )
    last = monthly.agg(F.max("month")).first()[0]
    errors = Counter()
    for back in (0, 1, 2):
        target = spark.sql(f"SELECT add_months(DATE'{last}', -{back})").first()[0]
        forecast = analytics.net_flow_forecast(flows.filter(F.trunc("flow_date", "month") < F.lit(target)), investors)
        actual = {r.customer_id: r.net for r in monthly.filter(F.col("month") == F.lit(target)).collect()}
        for r in forecast.collect():
            assert r.forecast_month == target
            truth = actual.get(r.customer_id, 0.0)
            errors["model"] += abs(truth - r.forecast_net_flow)
            errors["zero"] += abs(truth)
            errors["last_month"] += abs(truth - r.last_net_flow)
    assert errors["model"] < errors["zero"]
    assert errors["model"] < errors["last_month"]
