"""Where a customer's return comes from: its accounts, the fees it paid and the mix of its holdings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfledger.functions.ieee import null_divide
from perfledger.operators import returns, summaries

FEE = "FEE"


def _total(value: Column) -> Column:
    """The sum of the values that are there, 0.0 if none is."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def return_contributions(account_balances: DataFrame, account_flows: DataFrame) -> DataFrame:
    """How much each account contributed to its customer's standard return.

    Takes the daily tables per account, which are read twice: added up to the
    customers' returns, and for the accounts' own figures over the same period.  An
    account's gain is divided by the capital of the whole customer, so the
    contributions of its accounts add up to the customer's return.  An account
    opened or closed within the period has 0.0 on the other end.  Customers
    without a standard return are left out.
    """
    whole = summaries.daily_balances(account_balances.withColumnRenamed("balance", "amount"))
    flows = summaries.daily_flows(account_flows.withColumnRenamed("cash_flow", "amount"))
    report = returns.portfolio_returns(summaries.balance_periods(whole), flows, method=returns.STANDARD)
    measured = report.filter(F.col("portfolio_return").isNotNull()).select("customer_id", "beginning_date", "ending_date", "average_capital")

    day, first, last = F.col("day"), F.col("beginning_date"), F.col("ending_date")
    moves = account_balances.withColumnRenamed("balance_date", "day").unionByName(
        account_flows.withColumnRenamed("flow_date", "day"), allowMissingColumns=True
    )
    balance, flow = F.col("balance"), F.col("cash_flow")
    counted = (balance.isNotNull() & ((day == first) | (day == last))) | (flow.isNotNull() & (day > first) & (day <= last))
    accounts = moves.join(measured, "customer_id").filter(counted).groupBy("customer_id", "account").agg(
        _total(F.when(day == first, balance)).alias("opening_balance"),
        _total(F.when(day == last, balance)).alias("closing_balance"),
        _total(flow).alias("net_flow"),
        F.max("average_capital").alias("average_capital"),
    )
    gain = F.col("closing_balance") - F.col("opening_balance") - F.col("net_flow")
    return accounts.withColumn("gain", gain).select(
        "customer_id", "account", "opening_balance", "closing_balance", "net_flow", "gain",
        (F.col("gain") / F.col("average_capital")).alias("contribution"),
    )


def fee_impact(periods: DataFrame, flows: DataFrame) -> DataFrame:
    """The day-weighted return of each customer before and after the fees it paid.

    ``flows`` has a ``flow_type``.  Before fees, a fee counts as money taken out and
    does not lower the gain; after fees it is no flow, so it does.  Customers with
    fewer than two balance dates are left out, and a return without capital is NULL.
    """
    fee = F.col("flow_type").eqNullSafe(FEE)
    daily = flows.groupBy("customer_id", "flow_date").agg(
        F.sum("amount").alias("all_flows"),
        _total(F.when(~fee, F.col("amount"))).alias("other_flows"),
        _total(F.when(fee, F.col("amount"))).alias("fees"),
    )
    first, last = F.col("beginning_date"), F.col("ending_date")
    inside = (F.col("flow_date") > first) & (F.col("flow_date") <= last)
    weight = F.datediff(last, "flow_date") / F.col("days")
    sums = {name: F.when(inside, F.col(name)) for name in ("all_flows", "other_flows", "fees")}
    measured = periods.filter("days > 0").join(daily, "customer_id", "left").groupBy("customer_id").agg(
        F.max(F.col("ending_balance") - F.col("beginning_balance")).alias("grown"),
        F.max("beginning_balance").alias("opening"),
        *[_total(value).alias(name) for name, value in sums.items()],
        *[_total(weight * sums[name]).alias(f"weighted_{name}") for name in ("all_flows", "other_flows")],
    )

    def rate(name: str) -> Column:
        return null_divide(F.col("grown") - F.col(name), F.col("opening") + F.col(f"weighted_{name}"))

    rated = measured.select("customer_id", "fees", rate("all_flows").alias("return_before_fees"), rate("other_flows").alias("return_after_fees"))
    return rated.withColumn("fee_effect", F.col("return_after_fees") - F.col("return_before_fees"))


def allocation_changes(balances: DataFrame) -> DataFrame:
    """Each holding's share of its customer's total on every balance date, and how far it moved since the date before.

    Takes balances with their ``holding``.  Each amount is also carried to the
    customer's next balance date, where it meets the new amount of that holding; a
    holding that was sold so appears once more, with 0.0.  Shares of a total of zero
    are NULL, as are those before the first date.
    """
    held = balances.groupBy("customer_id", "balance_date", "holding").agg(F.sum("amount").alias("amount"))
    by_date = Window.partitionBy("customer_id").orderBy("balance_date")
    totals = held.groupBy("customer_id", "balance_date").agg(F.sum("amount").alias("total"))
    totals = totals.select(
        "*",
        F.lag("total").over(by_date).alias("previous_total"),
        F.lead("balance_date").over(by_date).alias("next_date"),
        F.lead("total").over(by_date).alias("next_total"),
    )
    # Both readings of a row come from one generator, so the join above them runs once.
    now = F.struct("balance_date", "amount", F.lit(None).cast("double").alias("previous_amount"), "total", "previous_total")
    later = F.struct(
        F.col("next_date").alias("balance_date"), F.lit(None).cast("double").alias("amount"), F.col("amount").alias("previous_amount"),
        F.col("next_total").alias("total"), F.col("total").alias("previous_total"),
    )
    rows = held.join(totals, ["customer_id", "balance_date"]).select("customer_id", "holding", F.inline(F.array(now, later)))
    merged = rows.filter(F.col("balance_date").isNotNull()).groupBy("customer_id", "balance_date", "holding").agg(
        _total(F.col("amount")).alias("amount"),
        _total(F.col("previous_amount")).alias("previous_amount"),
        F.max("total").alias("total"),
        F.max("previous_total").alias("previous_total"),
    )
    shares = merged.select(
        "customer_id", "balance_date", "holding", "amount",
        null_divide(F.col("amount"), F.col("total")).alias("share"),
        null_divide(F.col("previous_amount"), F.col("previous_total")).alias("previous_share"),
    )
    return shares.withColumn("share_change", F.col("share") - F.col("previous_share"))
