"""The report as it stood at a moment, and what changed between two of them.

``returns_as_of`` recomputes the report from the lines loaded by a moment; the
``loaded_at`` filter is pushed down to the Parquet scan.

``report_changes`` compares two such moments.  Both reports come from one
scan and one aggregation: each (customer, day) gets a sum per moment, so the
feeds are not read twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfledger.operators import returns, summaries
from perfledger.sources import feeds

def _moment(value: dt.datetime) -> Column:
    """A moment without a zone; built from text, because a datetime literal passes through the session's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def returns_as_of(balance_feed: DataFrame, flow_feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The compat report from lines loaded at or before ``as_of``."""
    moment = _moment(as_of)
    balances = feeds.valid_balances(balance_feed.filter(F.col("loaded_at") <= moment))
    flows = feeds.valid_flows(flow_feed.filter(F.col("loaded_at") <= moment))
    periods = summaries.balance_periods(summaries.daily_balances(balances))
    return returns.portfolio_returns(periods, summaries.daily_flows(flows), method=returns.COMPAT)


def _daily_by_moment(records: DataFrame, date_col: str, value: str, moments: Sequence[dt.datetime]) -> DataFrame:
    """One aggregate giving, per (customer, day), the sum and count of lines loaded by each moment."""
    aggs = []
    for i, moment in enumerate(moments):
        loaded = F.col("loaded_at") <= _moment(moment)
        aggs += [
            F.sum(F.when(loaded, F.col("amount"))).alias(f"{value}_{i}"),
            F.count_if(loaded).alias(f"n_{i}"),
        ]
    return records.groupBy("customer_id", date_col).agg(*aggs)


def _changed(a: Column, b: Column, kind: str) -> Column:
    """True when two report values differ (doubles beyond relative 1e-9; NaN equals NaN)."""
    if kind != "double":
        return ~a.eqNullSafe(b)
    larger = F.greatest(F.abs(a), F.abs(b))  # NaN is the greatest double
    finite = larger < F.lit(float("inf"))
    same = (a.isNull() & b.isNull()) | (a == b) | (finite & (F.abs(a - b) <= F.lit(1e-9) * larger))
    return ~F.coalesce(same, F.lit(False))


def report_changes(
    balance_feed: DataFrame, flow_feed: DataFrame, as_of_a: dt.datetime, as_of_b: dt.datetime
) -> DataFrame:
    """Customers whose report row was added, removed or restated between two moments."""
    moments = (as_of_a, as_of_b)
    loaded = F.col("loaded_at") <= _moment(max(moments))
    balance_feed, flow_feed = balance_feed.filter(loaded), flow_feed.filter(loaded)
    balances = _daily_by_moment(feeds.valid_balances(balance_feed, extra=("loaded_at",)), "balance_date", "balance", moments)
    flows = _daily_by_moment(feeds.valid_flows(flow_feed, extra=("loaded_at",)), "flow_date", "cash_flow", moments)
    reports = []
    for i in range(2):
        daily_bal = balances.filter(F.col(f"n_{i}") > 0).select(
            "customer_id", "balance_date", F.col(f"balance_{i}").alias("balance")
        )
        daily_flow = flows.filter(F.col(f"n_{i}") > 0).select(
            "customer_id", "flow_date", F.col(f"cash_flow_{i}").alias("cash_flow")
        )
        reports.append(
            returns.portfolio_returns(summaries.balance_periods(daily_bal), daily_flow, method=returns.COMPAT)
        )
    a, b = reports[0].alias("a"), reports[1].alias("b")
    joined = a.join(b, F.col("a.customer_id") == F.col("b.customer_id"), "full")
    kinds = dict(reports[0].dtypes)
    restated = F.lit(False)
    for column in returns.REPORT_MEASURES:
        restated = restated | _changed(F.col(f"a.{column}"), F.col(f"b.{column}"), kinds[column])
    in_a, in_b = F.col("a.customer_id").isNotNull(), F.col("b.customer_id").isNotNull()
    change = F.when(in_a & ~in_b, "removed").when(~in_a & in_b, "added").when(restated, "restated")
    return joined.select(
        F.coalesce("a.customer_id", "b.customer_id").alias("customer_id"),
        change.alias("change"),
        F.col("a.portfolio_return").alias("old_return"),
        F.col("b.portfolio_return").alias("new_return"),
        F.col("a.gain_or_loss").alias("old_gain"),
        F.col("b.gain_or_loss").alias("new_gain"),
    ).filter(F.col("change").isNotNull())


def delivery_cuts(feed_files: DataFrame, shares: Sequence[float] = (0.5,)) -> list[dt.datetime]:
    """The moments by which the given shares of all files were delivered; 0.5 is the median (the lower one of two)."""
    micros = F.unix_micros(F.col("delivered_at").cast("timestamp"))
    values = feed_files.agg(F.percentile_approx(micros, list(shares), 100000)).first()[0] or []
    return [dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(value)) for value in values]
