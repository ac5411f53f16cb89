"""Data-quality views over the feeds: deliveries, duplicates, lateness, ids.

These answer operational questions about the input before or beside the
return report.  Each is a hash aggregate with map-side combining; joins with
the customer master happen after aggregation, when at most one row per
customer (or customer and day) is left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfledger.functions.lines import BALANCE_LAYOUT, CURRENCY_TOKEN, FLOW_LAYOUT, LineLayout, parse_lines, token
from perfledger.sources.feeds import check_lines, parsed_once

SPREAD = 32


def _file_rows(feed: DataFrame, layout: LineLayout) -> DataFrame:
    checked = check_lines(feed, layout)
    date = F.col(layout.date_column)
    return checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("valid")).alias("valid_count"),
        F.count_if(~F.col("valid")).alias("invalid_count"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.sum("amount").alias("amount_total"),
    ).withColumn("kind", F.lit(layout.kind))


def feed_file_summary(feed_files: DataFrame, balance_feed: DataFrame, flow_feed: DataFrame) -> DataFrame:
    """Per delivered file: row counts, valid and invalid counts, date range, amount total, redelivery flag.

    A file is a redelivery when another file of the same kind and name was
    delivered earlier (ties broken by the smaller file_id).
    """
    per_file = _file_rows(balance_feed, BALANCE_LAYOUT).unionByName(_file_rows(flow_feed, FLOW_LAYOUT))
    earlier = Window.partitionBy("kind", "file_name").orderBy("delivered_at", "file_id")
    files = feed_files.select(
        "file_id", "kind", "file_name", (F.row_number().over(earlier) > 1).alias("redelivery")
    )
    joined = files.join(per_file, ["file_id", "kind"], "left")
    return joined.select(
        "file_id",
        "kind",
        "file_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("valid_count", F.lit(0)).cast("long").alias("valid_count"),
        F.coalesce("invalid_count", F.lit(0)).cast("long").alias("invalid_count"),
        "min_date",
        "max_date",
        "amount_total",
        "redelivery",
    )


def duplicate_lines(balance_feed: DataFrame, flow_feed: DataFrame) -> DataFrame:
    """Exact line texts loaded more than once in a feed, with counts, files and load times.

    Each feed is scanned once.  Rows are counted per line and file before they
    are brought together by line, so a line repeated very often is no hot key.
    """

    def lines(feed: DataFrame, kind: str) -> DataFrame:
        return feed.filter(F.col("line").rlike(r"\S")).select(F.lit(kind).alias("feed"), "line", "file_id", "loaded_at")

    per_file = (
        lines(balance_feed, "balance")
        .unionByName(lines(flow_feed, "flow"))
        .groupBy("feed", "line", "file_id")
        .agg(F.count("*").alias("rows"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    )
    return (
        per_file.groupBy("feed", "line")
        .agg(
            F.sum("rows").alias("occurrences"),
            F.count("file_id").alias("files"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .filter(F.col("occurrences") > 1)
    )


def flow_arrival_lag(flows: DataFrame) -> DataFrame:
    """Valid flow lines per day of lateness (load date minus flow date).

    ``flows`` carries customer_id, flow_date, amount and loaded_at.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.col("flow_date")).cast("long")
    return (
        flows.groupBy(lag.alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("amount").alias("net_amount"),
        )
    )


def unknown_customers(balances: DataFrame, flows: DataFrame, investors: DataFrame) -> DataFrame:
    """Customer ids of valid lines that match no customer master row exactly.

    ``balances`` and ``flows`` carry customer_id and loaded_at.
    """
    tagged = balances.select("customer_id", "loaded_at", F.lit(1).alias("b"), F.lit(0).alias("f")).unionByName(
        flows.select("customer_id", "loaded_at", F.lit(0).alias("b"), F.lit(1).alias("f"))
    )
    per_customer = tagged.groupBy("customer_id").agg(
        F.sum("b").cast("long").alias("balance_lines"),
        F.sum("f").cast("long").alias("flow_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return per_customer.join(investors.select("customer_id"), "customer_id", "left_anti")


def normalized_customer_id(raw):
    """Trim white space (Unicode), drop one pair of enclosing double quotes, trim again, upper-case."""
    trimmed = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    unquoted = F.regexp_replace(trimmed, r'(?s)^"(.*)"$', "$1")
    return F.upper(F.regexp_replace(unquoted, r"(?U)^\s+|\s+$", ""))


def customer_id_variants(balances: DataFrame, flows: DataFrame) -> DataFrame:
    """Raw customer ids that collide with another raw id after normalisation."""
    ids = balances.select("customer_id").unionByName(flows.select("customer_id"))
    per_raw = ids.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    with_norm = per_raw.withColumn("normalized_id", normalized_customer_id(F.col("customer_id")))
    shared = Window.partitionBy("normalized_id")
    return (
        with_norm.withColumn("variants", F.count(F.lit(1)).over(shared))
        .filter(F.col("variants") >= 2)
        .select("normalized_id", "customer_id", F.col("variants").cast("long"), F.col("lines").cast("long"))
    )


def closed_customer_flows(flows: DataFrame, investors: DataFrame) -> DataFrame:
    """Flows dated after the customer's relationship was closed."""
    per_day = flows.groupBy("customer_id", "flow_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    closed = investors.filter(F.col("closed_on").isNotNull()).select("customer_id", "closed_on")
    after = per_day.join(closed, "customer_id").filter(F.col("flow_date") > F.col("closed_on"))
    return after.groupBy("customer_id", "closed_on").agg(
        F.sum("n").cast("long").alias("flows_after"),
        F.sum("amount").alias("amount_after"),
        F.max("flow_date").alias("last_flow_date"),
    )


def orphan_flows(flows: DataFrame, balances: DataFrame) -> DataFrame:
    """Customers with valid flows but no valid balance."""
    per_customer = flows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("flow_lines"),
        F.sum("amount").alias("flow_sum"),
        F.min("flow_date").alias("first_flow_date"),
        F.max("flow_date").alias("last_flow_date"),
    )
    with_balances = balances.select("customer_id").distinct()
    return per_customer.join(with_balances, "customer_id", "left_anti")


def orphan_balances(daily_balances: DataFrame, periods: DataFrame, flows: DataFrame) -> DataFrame:
    """Customers with valid balances but no valid flow."""
    dates = daily_balances.groupBy("customer_id").agg(F.count(F.lit(1)).alias("balance_dates"))
    with_flows = flows.select("customer_id").distinct()
    return (
        periods.join(dates, "customer_id")
        .join(with_flows, "customer_id", "left_anti")
        .select(
            "customer_id",
            "balance_dates",
            "beginning_date",
            "ending_date",
            "beginning_balance",
            "ending_balance",
        )
    )


def flows_outside_period(flows: DataFrame, periods: DataFrame) -> DataFrame:
    """Per customer with balances: counts and sums of flows before t0 and after t1."""
    per_day = flows.groupBy("customer_id", "flow_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    joined = per_day.join(periods.select("customer_id", "beginning_date", "ending_date"), "customer_id")
    before = F.col("flow_date") < F.col("beginning_date")
    after = F.col("flow_date") > F.col("ending_date")
    agg = joined.filter(before | after).groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("long").alias("before_lines"),
        F.coalesce(F.sum(F.when(before, F.col("amount"))), F.lit(0.0)).alias("before_amount"),
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("long").alias("after_lines"),
        F.coalesce(F.sum(F.when(after, F.col("amount"))), F.lit(0.0)).alias("after_amount"),
    )
    return agg


def account_period_coverage(
    accounts: DataFrame, balances: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Accounts without a balance line in a month on whose last day they were open.

    ``balances`` carries account and balance_date.  Lines are reduced to one row
    per account and month before they meet the accounts.
    """
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.make_interval(months=F.lit(1))))
    end = F.last_day("month")
    open_months = accounts.withColumn("month", months).filter(
        (F.col("opened_on") <= end) & (F.col("closed_on").isNull() | (F.col("closed_on") >= end))
    )
    month = F.trunc("balance_date", "month")
    covered = (
        balances.filter(month.between(F.lit(first_month), F.lit(last_month)))
        .select(F.col("account").alias("account_no"), month.alias("month"))
        .distinct()
    )
    missing = open_months.join(covered, ["account_no", "month"], "left_anti")
    return missing.select("account_no", "month", "customer_id", "source_system")


def currency_mismatch_lines(balance_feed: DataFrame, flow_feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Valid lines in another currency than their account has in the account master.

    The pairs of account and currency that occur are counted once for all their
    lines and compared with the master first.  Only the pairs that differ then
    meet the lines, in SPREAD parts, so a busy account is not one task's work.
    """

    def lines(feed: DataFrame, layout: LineLayout) -> DataFrame:
        currency = {"line_currency": lambda toks: token(toks, CURRENCY_TOKEN)}
        parsed = parse_lines(feed, layout, ("file_id", "line_no"), currency).select(
            F.lit(layout.kind).alias("feed"), "file_id", "line_no", "valid", "customer_id", F.col("account").alias("account_no"),
            F.col(layout.date_column).alias("line_date"), "line_currency", "amount",
        )
        return parsed_once(parsed, parsed.columns).filter("valid").drop("valid")

    both = lines(balance_feed, BALANCE_LAYOUT).unionByName(lines(flow_feed, FLOW_LAYOUT))
    currencies = accounts.select("account_no", F.col("currency").alias("account_currency"))
    differing = (
        both.select("account_no", "line_currency")
        .distinct()
        .join(currencies, "account_no")
        .filter(F.col("line_currency") != F.col("account_currency"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    part = F.pmod(F.xxhash64("file_id", "line_no", "amount"), F.lit(SPREAD)).cast("int")
    return both.withColumn("part", part).join(differing, ["account_no", "line_currency", "part"]).select(
        "feed", "file_id", "line_no", "customer_id", "account_no", "line_date", "line_currency", "account_currency", "amount"
    )
