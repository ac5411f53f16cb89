"""Per-customer summaries of balances and cash flows.

Every summary is a hash aggregate: Spark adds partial sums on the map side
before the shuffle, so a customer who owns a large share of the lines (an
omnibus account) sends at most one partial row per task and key, never its raw
lines, across the network.  After ``daily_balances`` and ``daily_flows`` a
customer has at most one row per calendar day, which bounds every later join
and window on the customer key.

``keys`` defaults to the customer; passing ("customer_id", "account") gives
the same summaries per account.

Inputs are typed records, either of valid lines only or of every line with a
``valid`` flag (``feeds.checked_records``).  With the flag, invalid lines
carry NULL keys, so they all fall into one group per task that is dropped
after the partial aggregate.  That keeps the validity test out of a filter,
which Catalyst would push below the parsing projections and evaluate a
second time, and lets each line be parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER = ("customer_id",)


def _sum_amounts(records: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """sum(amount) per group, dropping the group of invalid lines when records carry ``valid``."""
    if "valid" not in records.columns:
        return records.groupBy(*groups).agg(F.sum("amount").alias(name))
    summed = records.groupBy(*groups).agg(F.sum("amount").alias(name), F.max("valid").alias("_valid"))
    return summed.filter(F.col("_valid")).drop("_valid")


def daily_balances(balances: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Total balance per key and date: (keys..., balance_date, balance)."""
    return _sum_amounts(balances, [*keys, "balance_date"], "balance")


def balance_periods(daily: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """First and last balance date per key, the balance on each and the days between.

    Takes ``daily_balances`` output, where dates are unique per key, so picking
    the balance of the earliest and latest date is exact.
    """
    agg = daily.groupBy(*keys).agg(
        F.min("balance_date").alias("beginning_date"),
        F.min_by("balance", "balance_date").alias("beginning_balance"),
        F.max("balance_date").alias("ending_date"),
        F.max_by("balance", "balance_date").alias("ending_balance"),
    )
    return agg.withColumn("days", F.datediff("ending_date", "beginning_date").cast("long"))


def flow_totals(flows: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Sum of every cash flow per key, whatever its date: (keys..., flow_sum)."""
    return _sum_amounts(flows, list(keys), "flow_sum")


def daily_flows(flows: DataFrame, keys: Sequence[str] = CUSTOMER) -> DataFrame:
    """Net cash flow per key and date: (keys..., flow_date, cash_flow); zero nets keep their row."""
    return _sum_amounts(flows, [*keys, "flow_date"], "cash_flow")
