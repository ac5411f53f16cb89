"""Day-weighted portfolio returns per customer.

For a customer with balance dates t0 (first) and t1 (last), balances B0 and
B1 on them, days = t1 - t0 and net daily flows F(d):

    weight(d)        = (t1 - d) / days
    gain_or_loss     = B1 - B0 - sum F(d)
    average_capital  = sum weight(d) * F(d)
    portfolio_return = gain_or_loss / average_capital

This is the ``compat`` method, the figures of the established report format:
its denominator leaves out B0, every flow counts whatever its date, and zero
divisors follow IEEE rules.  ``standard`` is the published Modified Dietz
formula: B0 + sum weight(d) * F(d) as the denominator and only flows with
t0 < d <= t1.

Plan shape.  Flows are first netted per customer and day (``daily_flows``),
so the omnibus customer that owns a large share of all lines contributes at
most one row per calendar day to the join.  The daily flows meet the
one-row-per-customer periods in a single full outer join on the customer key
(the periods arrive already hash-partitioned by customer, so only the daily
flows are exchanged), followed by one aggregate per customer whose partial
step runs before its shuffle.  Each feed is scanned once.  Whether a side is
broadcast is left to Spark's size statistics and adaptive execution.

All functions take a ``keys`` tuple; ("customer_id", "account") gives the same
report per account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfledger.functions.ieee import ieee_divide, inf, is_finite, null_divide
from perfledger.operators.summaries import CUSTOMER

COMPAT = "compat"
STANDARD = "standard"
METHODS = (COMPAT, STANDARD)

PERIOD_COLUMNS = ("beginning_date", "beginning_balance", "ending_date", "ending_balance", "days")
REPORT_MEASURES = (
    "beginning_date",
    "beginning_balance",
    "ending_date",
    "ending_balance",
    "flow_sum",
    "gain_or_loss",
    "average_capital",
    "portfolio_return",
)


def remaining_days(ending_date: Column, flow_date: Column) -> Column:
    """Signed calendar days from a flow to the end of the period (t1 - d)."""
    return F.datediff(ending_date, flow_date).cast("double")


def time_weight(days: Column, ending_date: Column, flow_date: Column) -> Column:
    """(t1 - d) / days; with days = 0, (t1 - d) * +Infinity (NaN on t1 itself)."""
    remaining = remaining_days(ending_date, flow_date)
    return F.when(days == 0, remaining * inf()).otherwise(remaining / days)


def period_flows(periods: DataFrame, daily: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Each net daily flow with its customer's balance period; no date condition.

    Inner join: customers on one side only give no rows.
    """
    return daily.join(periods, list(keys), "inner").select(
        *keys, "flow_date", "cash_flow", *PERIOD_COLUMNS
    )


def weight_flows(matched: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Adds days_from_start, weight and weighted_flow to ``period_flows`` rows."""
    weight = time_weight(F.col("days"), F.col("ending_date"), F.col("flow_date"))
    return matched.select(
        *keys,
        "flow_date",
        "cash_flow",
        "days",
        F.datediff("flow_date", "beginning_date").cast("long").alias("days_from_start"),
        weight.alias("weight"),
        (weight * F.col("cash_flow")).alias("weighted_flow"),
    )


def average_capital(matched: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Sum of weighted net daily flows per customer with both balances and flows."""
    weighted = weight_flows(matched, keys)
    return weighted.groupBy(*keys).agg(F.sum("weighted_flow").alias("average_capital"))


def customer_activity(
    periods: DataFrame, totals: DataFrame, daily: DataFrame, keys: Sequence[str] = CUSTOMER
) -> DataFrame:
    """Full outer match of periods, flow totals and daily flows.

    One row per daily flow (period columns NULL without balances) plus one row
    per customer with balances but no flows (flow columns NULL).
    """
    flow_side = daily.join(totals, list(keys), "inner")
    return periods.join(flow_side, list(keys), "full").select(
        *keys, *PERIOD_COLUMNS, "flow_sum", "flow_date", "cash_flow"
    )


def _customer_measures(periods: DataFrame, daily: DataFrame, keys: Sequence[str], method: str) -> DataFrame:
    """One row per customer of either side: its period columns, flow sum and weighted flow sum.

    A single full outer join of the periods with the daily flows, then one
    aggregate per customer, so each feed is scanned once.  The period columns
    repeat on every flow row of a customer, so taking their maximum returns
    them unchanged.  ``compat`` counts every flow; ``standard`` only flows
    with t0 < d <= t1.  ``flows`` is NULL for a customer without flows and
    ``weighted`` NULL for one without balances.
    """
    joined = periods.join(daily, list(keys), "full")
    weighted = time_weight(F.col("days"), F.col("ending_date"), F.col("flow_date")) * F.col("cash_flow")
    if method == COMPAT:
        flows, weights = F.col("cash_flow"), weighted
    else:
        inside = (F.col("flow_date") > F.col("beginning_date")) & (F.col("flow_date") <= F.col("ending_date"))
        flows, weights = F.when(inside, F.col("cash_flow")), F.when(inside, weighted)
    return joined.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in PERIOD_COLUMNS],
        F.count("flow_date").alias("flow_days"),
        F.sum(flows).alias("flows"),
        F.sum(weights).alias("weighted"),
    )


def portfolio_returns(
    periods: DataFrame, daily: DataFrame, *, method: str, keys: Sequence[str] = CUSTOMER
) -> DataFrame:
    """The return report: one row per customer of either side.

    ``periods`` is ``balance_periods`` output, ``daily`` is ``daily_flows``
    output.  ``method`` is required: "compat" gives the established report
    figures, "standard" the published Modified Dietz return.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, got {method!r}")
    both = _customer_measures(periods, daily, keys, method)
    has_balances = F.col("beginning_date").isNotNull()
    b0, b1 = F.col("beginning_balance"), F.col("ending_balance")
    if method == COMPAT:
        has_flows = F.col("flow_days") > 0
        both_sides = has_balances & has_flows
        flow_sum = F.coalesce(F.col("flows"), F.lit(0.0))
        gain = F.when(has_flows, F.coalesce(b1, F.lit(0.0)) - F.coalesce(b0, F.lit(0.0)) - flow_sum).otherwise(0.0)
        capital = F.when(both_sides, F.col("weighted")).otherwise(0.0)
        ratio = F.when(both_sides, ieee_divide(gain, capital)).otherwise(0.0)
        beginning_balance = F.coalesce(b0, F.lit(0.0))
        ending_balance = F.coalesce(b1, F.lit(0.0))
    else:
        measured = has_balances & (F.col("days") > 0)
        flow_sum = F.when(measured, F.coalesce(F.col("flows"), F.lit(0.0)))
        gain = F.when(measured, b1 - b0 - flow_sum)
        capital = F.when(measured, b0 + F.coalesce(F.col("weighted"), F.lit(0.0)))
        ratio = null_divide(gain, capital)
        beginning_balance, ending_balance = b0, b1
    return both.select(
        *keys,
        "beginning_date",
        beginning_balance.alias("beginning_balance"),
        "ending_date",
        ending_balance.alias("ending_balance"),
        flow_sum.alias("flow_sum"),
        gain.alias("gain_or_loss"),
        capital.alias("average_capital"),
        ratio.alias("portfolio_return"),
    )


def fill_missing_sides(report: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Period and flow figures of a compat report with absent sides already zero.

    NaN and infinite values are kept; only absent values become 0.0, and
    dates of a customer without balances stay NULL.
    """
    return report.select(
        *keys, "beginning_date", "beginning_balance", "ending_date", "ending_balance", "flow_sum", "average_capital"
    )


def gain_or_loss(report: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Each customer's gain or loss from a compat report."""
    return report.select(*keys, "gain_or_loss")


def return_ratio(report: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Each customer's portfolio return from a compat report."""
    return report.select(*keys, "portfolio_return")


def compare_methods(compat: DataFrame, standard: DataFrame) -> DataFrame:
    """Side-by-side compat and standard returns with their difference.

    The difference is NULL when the standard return is NULL or either value
    is not finite.
    """
    joined = compat.select("customer_id", F.col("portfolio_return").alias("compat_return")).join(
        standard.select("customer_id", F.col("portfolio_return").alias("standard_return")), "customer_id", "full"
    )
    c, s = F.col("compat_return"), F.col("standard_return")
    difference = F.when(s.isNotNull() & is_finite(c) & is_finite(s), c - s)
    return joined.select("customer_id", "compat_return", "standard_return", difference.alias("difference"))
