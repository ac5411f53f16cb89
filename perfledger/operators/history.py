"""Views along each customer's timeline: changes, intervals, as-of values.

Every window here is partitioned by customer over the daily tables, where a
customer has at most one row per calendar day, so a window partition is
bounded by the number of days in the history, never by the number of raw
lines (the omnibus customer included).

As-of lookups ("the latest balance on or before a date") are written as a
union of the two daily tables followed by a per-customer running ``last``
that ignores NULLs: one sort per customer instead of an inequality join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from perfledger.functions.ieee import null_divide


def balance_changes(daily_balances: DataFrame) -> DataFrame:
    """Change in total balance from each balance date to the next."""
    by_date = Window.partitionBy("customer_id").orderBy("balance_date")
    previous_date = F.lag("balance_date").over(by_date)
    previous_balance = F.lag("balance").over(by_date)
    return daily_balances.select(
        "customer_id",
        "balance_date",
        "balance",
        previous_date.alias("previous_date"),
        previous_balance.alias("previous_balance"),
    ).select(
        "*",
        (F.col("balance") - F.col("previous_balance")).alias("change"),
        F.datediff("balance_date", "previous_date").cast("long").alias("gap_days"),
    )


def _timeline(daily_balances: DataFrame, daily_flows: DataFrame) -> DataFrame:
    """Balances and flows of each customer on one date line.

    Columns: customer_id, day, kind (0 flow, 1 balance; flows sort first on a
    shared day), balance, and the measures of the flows.
    """
    b = daily_balances.select("customer_id", F.col("balance_date").alias("day"), F.lit(1).alias("kind"), "balance")
    f = daily_flows.withColumnRenamed("flow_date", "day").withColumn("kind", F.lit(0))
    return b.unionByName(f, allowMissingColumns=True)


def _since_balance(line: DataFrame) -> DataFrame:
    """``line`` with ``opening``, the latest earlier balance date ``d`` and balance ``b`` of the customer.

    Spark moves this window forward row by row, so its cost follows the number
    of a customer's days.
    """
    before = Window.partitionBy("customer_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    balance = F.when(F.col("kind") == 1, F.struct(F.col("day").alias("d"), F.col("balance").alias("b")))
    return line.withColumn("opening", F.last(balance, ignorenulls=True).over(before))


def closed_intervals(balances: DataFrame, flow_days: DataFrame) -> DataFrame:
    """Each interval (a, b] between consecutive balance dates with the ``flows`` of its days.

    ``flow_days`` has one row per customer and ``flow_date`` with any measures.
    All rows after one balance up to the next share the former as their opening,
    so one aggregate on it closes every interval.  It needs no further shuffle,
    and gathers at most one row for each day of the interval.
    """
    measures = [c for c in flow_days.columns if c not in ("customer_id", "flow_date")]
    rows = _since_balance(_timeline(balances, flow_days)).filter(F.col("opening").isNotNull())
    is_balance = F.col("kind") == 1
    closed = rows.groupBy("customer_id", "opening").agg(
        F.max(F.when(is_balance, F.col("day"))).alias("end_date"),
        F.max(F.when(is_balance, F.col("balance"))).alias("end_balance"),
        F.collect_list(F.when(~is_balance, F.struct("day", *measures))).alias("flows"),
    )
    return closed.filter(F.col("end_date").isNotNull()).select(
        "customer_id",
        F.col("opening.d").alias("start_date"),
        "end_date",
        F.col("opening.b").alias("start_balance"),
        "end_balance",
        "flows",
    )


def flow_sum(amount: Callable[[Column], Column]) -> Column:
    """Sum of a value of each flow of a closed interval."""
    return F.aggregate("flows", F.lit(0.0), lambda total, flow: total + amount(flow))


def weighted_flow_sum(amount: Callable[[Column], Column]) -> Column:
    """The same sum with each flow weighted by the share of the interval that is left after it."""
    days = F.datediff("end_date", "start_date")
    return flow_sum(lambda flow: F.datediff(F.col("end_date"), flow["day"]) / days * amount(flow))


def interval_flows(daily_balances: DataFrame, daily_flows: DataFrame) -> DataFrame:
    """Flows and gain of each interval (a, b] between consecutive balance dates."""
    measured = closed_intervals(daily_balances, daily_flows).select(
        "customer_id",
        "start_date",
        "end_date",
        "start_balance",
        "end_balance",
        F.size("flows").cast("long").alias("flow_lines"),
        flow_sum(lambda flow: flow["cash_flow"]).alias("net_flow"),
        weighted_flow_sum(lambda flow: flow["cash_flow"]).alias("weighted_flow"),
    )
    gain = F.col("end_balance") - F.col("start_balance") - F.col("net_flow")
    return measured.select(*measured.columns[:-1], gain.alias("gain"), "weighted_flow")


def time_weighted_returns(intervals: DataFrame) -> DataFrame:
    """Chain-linked return of each customer's intervals; NULL when any interval has zero capital."""
    capital = F.col("start_balance") + F.col("weighted_flow")
    growth = F.when(capital != 0, 1 + F.col("gain") / capital)
    agg = intervals.groupBy("customer_id").agg(
        F.min("start_date").alias("begin_date"),
        F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("intervals"),
        F.max((capital == 0).cast("int")).alias("_zero"),
        F.product(growth).alias("_growth"),
    )
    return agg.select(
        "customer_id",
        "begin_date",
        "end_date",
        "intervals",
        F.when(F.col("_zero") == 0, F.col("_growth") - 1).alias("time_weighted_return"),
    )


def segment_time_weighted_returns(intervals: DataFrame, investors: DataFrame) -> DataFrame:
    """Pooled time-weighted return of each client segment per month, and linked over the months so far.

    An interval belongs to the month of its end.  A customer's intervals of a
    month are chained first, weighted by the capital of the first one; with an
    interval without capital the customer is left out of that month.  The chain of
    a segment ends at its first month without a return.  Customers without a
    segment form one group.
    """
    capital = F.col("start_balance") + F.col("weighted_flow")
    monthly = intervals.groupBy("customer_id", F.trunc("end_date", "month").alias("month")).agg(
        F.product(F.when(capital != 0, 1 + F.col("gain") / capital)).alias("growth"),
        F.min_by(capital, "end_date").alias("capital"),
        F.min(capital != 0).alias("measured"),
    )
    weighted = F.col("capital") * (F.col("growth") - 1)
    pooled = (
        monthly.filter("measured")
        .join(investors.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("segment", "month")
        .agg(F.count("*").alias("customers"), F.sum("capital").alias("capital"), F.sum(weighted).alias("weighted"))
        .withColumn("segment_return", null_divide(F.col("weighted"), F.col("capital")))
    )
    return pooled.select(
        "segment", "month", "customers", "capital", "segment_return",
        linked(F.col("segment_return"), Window.partitionBy("segment").orderBy("month")).alias("linked_return"),
    )


def linked(rate: Column, so_far: WindowSpec) -> Column:
    """Returns chained over the rows so far; NULL from the first NULL on."""
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    return F.when(F.count_if(rate.isNull()).over(so_far) == 0, F.product(1 + rate).over(so_far) - 1)


def average_daily_balances(daily_balances: DataFrame, daily_flows: DataFrame) -> DataFrame:
    """Average balance of each customer over the days of every quarter, between its first and last balance date.

    On a day without a reported balance the latest one counts, with the flows since.
    A balance stands until the customer's next balance or flow, so a row covers
    all days up to then and is split only where a quarter ends.
    """
    customer = Window.partitionBy("customer_id")
    by_day = customer.orderBy("day")
    days = _timeline(daily_balances, daily_flows).groupBy("customer_id", "day").agg(
        F.max("balance").alias("balance"), F.sum("cash_flow").alias("cash_flow")
    )
    reported = F.when(F.col("balance").isNotNull(), F.struct("day", "balance"))
    known = days.select(
        "customer_id",
        "day",
        F.last(reported, ignorenulls=True).over(by_day).alias("latest"),
        F.max(reported["day"]).over(customer).alias("last_date"),
        F.when(F.col("balance").isNull(), F.col("cash_flow")).alias("since"),
    ).filter(F.col("latest").isNotNull() & (F.col("day") <= F.col("last_date")))
    since = Window.partitionBy("customer_id", "latest.day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    standing = known.select(
        "customer_id",
        "day",
        (F.col("latest.balance") + F.coalesce(F.sum("since").over(since), F.lit(0.0))).alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day")).alias("until"),
    )
    quarters = F.sequence(F.trunc("day", "quarter"), F.trunc("until", "quarter"), F.expr("INTERVAL 3 MONTHS"))
    split = standing.withColumn("quarter", F.explode(quarters))
    first = F.greatest("day", "quarter")
    last = F.least(F.col("until"), F.date_sub(F.add_months("quarter", 3), 1))
    counted = split.select("customer_id", "quarter", "balance", (F.datediff(last, first) + 1).cast("long").alias("days"))
    return counted.groupBy("customer_id", "quarter").agg(
        F.sum("days").alias("days"), (F.sum(F.col("balance") * F.col("days")) / F.sum("days")).alias("average_balance")
    ).select("customer_id", "quarter", "days", "average_balance")


def as_of_balances(daily_balances: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Each customer's balance on its latest balance date on or before ``as_of_date``."""
    day = F.lit(as_of_date)
    latest = (
        daily_balances.filter(F.col("balance_date") <= day)
        .groupBy("customer_id")
        .agg(F.max("balance_date").alias("balance_date"), F.max_by("balance", "balance_date").alias("balance"))
    )
    return latest.select(
        "customer_id", "balance_date", "balance", F.datediff(day, F.col("balance_date")).cast("long").alias("stale_days")
    )


def window_returns(
    daily_balances: DataFrame, daily_flows: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Day-weighted return of each customer over [start_date, end_date] from as-of balances."""
    days = (end_date - start_date).days
    begin = as_of_balances(daily_balances, start_date).select("customer_id", F.col("balance").alias("begin_balance"))
    end = as_of_balances(daily_balances, end_date).select("customer_id", F.col("balance").alias("end_balance"))
    inside = daily_flows.filter((F.col("flow_date") > F.lit(start_date)) & (F.col("flow_date") <= F.lit(end_date)))
    weight = F.datediff(F.lit(end_date), F.col("flow_date")).cast("double") / F.lit(float(days))
    flows = inside.groupBy("customer_id").agg(
        F.sum("cash_flow").alias("net_flow"), F.sum(weight * F.col("cash_flow")).alias("weighted")
    )
    joined = begin.join(end, "customer_id").join(flows, "customer_id", "left")
    net_flow = F.coalesce(F.col("net_flow"), F.lit(0.0))
    gain = F.col("end_balance") - F.col("begin_balance") - net_flow
    capital = F.col("begin_balance") + F.coalesce(F.col("weighted"), F.lit(0.0))
    return joined.select(
        "customer_id",
        "begin_balance",
        "end_balance",
        net_flow.alias("net_flow"),
        gain.alias("gain"),
        capital.alias("capital"),
        null_divide(gain, capital).alias("window_return"),
    )


def running_flow_totals(daily_flows: DataFrame) -> DataFrame:
    """Cumulative net cash flow of each customer by date."""
    upto = Window.partitionBy("customer_id").orderBy("flow_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_flows.select(
        "customer_id", "flow_date", "cash_flow", F.sum("cash_flow").over(upto).alias("cumulative_flow")
    )


def monthly_flow_summary(flows: DataFrame) -> DataFrame:
    """Lines, inflows, outflows and net flow per customer and calendar month."""
    amount = F.col("amount")
    agg = flows.groupBy("customer_id", F.trunc("flow_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("inflow"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("outflow"),
    )
    return agg.withColumn("net_flow", F.col("inflow") + F.col("outflow"))


def large_flow_days(daily_balances: DataFrame, daily_flows: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Daily net flows larger than ``threshold`` times the latest balance strictly before them."""
    flows = _since_balance(_timeline(daily_balances, daily_flows)).filter(F.col("kind") == 0)
    out = flows.select(
        "customer_id",
        F.col("day").alias("flow_date"),
        "cash_flow",
        F.col("opening.d").alias("reference_date"),
        F.col("opening.b").alias("reference_balance"),
    )
    return out.filter(
        (F.col("reference_balance") > 0) & (F.abs("cash_flow") > F.lit(threshold) * F.col("reference_balance"))
    ).withColumn("ratio", F.col("cash_flow") / F.col("reference_balance"))


def daily_customer_counts(balances: DataFrame, flows: DataFrame) -> DataFrame:
    """Distinct customers with balances and with flows on each date, and flow lines per date."""
    b = (
        balances.select(F.col("balance_date").alias("day"), "customer_id")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("balance_customers"))
    )
    per_customer = flows.groupBy(F.col("flow_date").alias("day"), "customer_id").agg(F.count(F.lit(1)).alias("n"))
    f = per_customer.groupBy("day").agg(
        F.count(F.lit(1)).alias("flow_customers"), F.sum("n").alias("flow_lines")
    )
    joined = b.join(f, "day", "full")
    return joined.select(
        "day",
        F.coalesce("balance_customers", F.lit(0)).cast("long").alias("balance_customers"),
        F.coalesce("flow_customers", F.lit(0)).cast("long").alias("flow_customers"),
        F.coalesce("flow_lines", F.lit(0)).cast("long").alias("flow_lines"),
    )
