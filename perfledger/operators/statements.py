"""Monthly statements with the risk figures that follow from them, and yearly income statements."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfledger.functions.ieee import null_divide
from perfledger.operators.history import closed_intervals, flow_sum, linked, weighted_flow_sum

MONTHS_A_YEAR = 12

#: Columns of an income statement and the type of the flow lines that each adds up.
INCOME_TYPES = {"dividends": "DIV", "interest": "INT", "taxes": "TAX", "fees": "FEE"}


def monthly_statements(daily_balances: DataFrame, flows: DataFrame) -> DataFrame:
    """Every customer's opening and closing balance, money in and out, gain and return of each month.

    A month closes on the customer's last balance date in it and opens with the
    previous closing, however long ago, so a statement may span several months and
    each opening balance is the closing balance before.  The first closing only
    opens.  ``month_return`` is day-weighted and NULL without capital;
    ``year_return`` links those of the calendar year so far and is NULL from the
    first NULL on.
    """
    month = F.trunc("balance_date", "month")
    closings = daily_balances.groupBy("customer_id", month.alias("month")).agg(
        F.max("balance_date").alias("balance_date"), F.max_by("balance", "balance_date").alias("balance")
    )
    amount = F.col("amount")
    moved = flows.groupBy("customer_id", "flow_date").agg(
        F.sum(F.when(amount > 0, amount).otherwise(0.0)).alias("paid_in"),
        F.sum(F.when(amount < 0, amount).otherwise(0.0)).alias("paid_out"),
    )
    statements = closed_intervals(closings.drop("month"), moved).select(
        "customer_id",
        F.trunc("end_date", "month").alias("month"),
        F.col("start_date").alias("opening_date"),
        F.col("start_balance").alias("opening_balance"),
        F.col("end_date").alias("closing_date"),
        F.col("end_balance").alias("closing_balance"),
        flow_sum(lambda flow: flow["paid_in"]).alias("paid_in"),
        flow_sum(lambda flow: flow["paid_out"]).alias("paid_out"),
        weighted_flow_sum(lambda flow: flow["paid_in"] + flow["paid_out"]).alias("weighted"),
    )
    gain = F.col("closing_balance") - F.col("opening_balance") - F.col("paid_in") - F.col("paid_out")
    rated = statements.withColumn("gain", gain).withColumn(
        "month_return", null_divide(F.col("gain"), F.col("opening_balance") + F.col("weighted"))
    )
    year = Window.partitionBy("customer_id", F.year("month")).orderBy("month")
    return rated.drop("weighted").withColumn("year_return", linked(F.col("month_return"), year))


def income_statements(flows: DataFrame) -> DataFrame:
    """Dividends, interest, taxes and fees of each customer, calendar year and currency.

    ``flows`` has ``customer_id``, ``day``, ``flow_type``, ``currency`` and ``amount``.
    Amounts keep their sign, so money charged is negative and a reversal offsets
    its original; the row stays even if they cancel.  Nothing is converted.
    """
    kind = F.col("flow_type")
    return flows.filter(kind.isin(*INCOME_TYPES.values())).groupBy("customer_id", F.year("day").alias("year"), "currency").agg(
        *[F.sum(F.when(kind == code, F.col("amount")).otherwise(0.0)).alias(name) for name, code in INCOME_TYPES.items()],
        F.count("*").alias("lines"),
    )


def write_statements(spark: SparkSession, statements: DataFrame, path: str, period: str = "month") -> DataFrame:
    """Writes one folder per period, a large one in several files, and returns the written statements."""
    statements.hint("rebalance", F.col(period)).write.mode("errorifexists").partitionBy(period).parquet(path)
    return spark.read.schema(statements.schema).parquet(path).select(*statements.columns)


def return_risk(statements: DataFrame) -> DataFrame:
    """Volatility, worst month and deepest fall from a peak of each customer's monthly returns.

    Customers with fewer than two statements, or one without a return, are left
    out.  Each customer has at most one value a month, so its growth is followed
    along a small array.
    """
    rate = F.col("month_return")
    history = statements.groupBy("customer_id").agg(
        F.count("*").alias("months"),
        F.count(rate).alias("rated"),
        (F.stddev_samp(rate) * math.sqrt(MONTHS_A_YEAR)).alias("volatility"),
        F.min(rate).alias("worst_return"),
        F.array_sort(F.collect_list(F.struct("month", rate.alias("r")))).alias("returns"),
    )
    start = F.struct(F.lit(1.0).alias("growth"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("fall"))

    def follow(at, month):
        growth = at["growth"] * (1 + month["r"])
        peak = F.greatest(at["peak"], growth)
        return F.struct(growth.alias("growth"), peak.alias("peak"), F.greatest(at["fall"], 1 - growth / peak).alias("fall"))

    deepest = F.aggregate("returns", start, follow, lambda at: at["fall"])
    return history.filter((F.col("months") > 1) & (F.col("months") == F.col("rated"))).select(
        "customer_id", "months", "volatility", "worst_return", deepest.alias("max_drawdown")
    )
