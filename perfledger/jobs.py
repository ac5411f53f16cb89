"""Runnable jobs over a folder of feed tables.

Each function takes a SparkSession and the folder that holds the Parquet
tables (``balance_feed``, ``flow_feed``, ``feed_files``, ``investors``,
``accounts``) and returns a lazy DataFrame.  Jobs that publish files write
under a new folder in the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfledger.functions.lines import BALANCE_LAYOUT, CURRENCY_TOKEN, FLOW_LAYOUT, HOLDING_TOKEN, TYPE_TOKEN
from perfledger.operators import analytics, attribution, history, quality, returns, statements, summaries
from perfledger.operators.ordering import with_position
from perfledger.operators.summaries import CUSTOMER
from perfledger.plans import incremental, publish, repair, store
from perfledger.session import fresh_path, reliable_checkpoint
from perfledger.sources import feeds, text

ACCOUNT = ("customer_id", "account")


def _balance_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.load_table(spark, tables_dir, "balance_feed")


def _flow_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.load_table(spark, tables_dir, "flow_feed")


def valid_daily_tables(spark: SparkSession, tables_dir: str, keys=CUSTOMER) -> tuple[DataFrame, DataFrame]:
    """daily_balances and daily_flows over the valid lines of both feeds."""
    extra = tuple(k for k in keys if k != "customer_id")
    balances = feeds.checked_records(_balance_feed(spark, tables_dir), BALANCE_LAYOUT, extra=extra)
    flows = feeds.checked_records(_flow_feed(spark, tables_dir), FLOW_LAYOUT, extra=extra)
    return summaries.daily_balances(balances, keys), summaries.daily_flows(flows, keys)


def _periods_and_daily_flows(spark: SparkSession, tables_dir: str, keys=CUSTOMER) -> tuple[DataFrame, DataFrame]:
    daily_bal, daily_flow = valid_daily_tables(spark, tables_dir, keys)
    return summaries.balance_periods(daily_bal, keys), daily_flow


# --- readers -----------------------------------------------------------------


def read_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every balance line typed; fails on any malformed line."""
    return feeds.read_balances(_balance_feed(spark, tables_dir))


def read_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cash-flow line typed; fails on any malformed line."""
    return feeds.read_flows(_flow_feed(spark, tables_dir))


def balance_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation result and reason for every balance line."""
    return feeds.check_balance_lines(_balance_feed(spark, tables_dir))


def flow_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation result and reason for every cash-flow line."""
    return feeds.check_flow_lines(_flow_feed(spark, tables_dir))


# --- summaries ---------------------------------------------------------------


def daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total balance per customer and date."""
    return valid_daily_tables(spark, tables_dir)[0]


def balance_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last balance date and balance per customer."""
    return summaries.balance_periods(daily_balances(spark, tables_dir))


def flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all cash flows per customer."""
    return summaries.flow_totals(feeds.checked_records(_flow_feed(spark, tables_dir), FLOW_LAYOUT))


def daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net cash flow per customer and date."""
    return valid_daily_tables(spark, tables_dir)[1]


# --- returns -----------------------------------------------------------------


def portfolio_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The return report by the compat method (capital without the opening balance, IEEE results)."""
    periods, daily = _periods_and_daily_flows(spark, tables_dir)
    return returns.portfolio_returns(periods, daily, method=returns.COMPAT)


def portfolio_returns_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The return report by the published Modified Dietz formula."""
    periods, daily = _periods_and_daily_flows(spark, tables_dir)
    return returns.portfolio_returns(periods, daily, method=returns.STANDARD)


def account_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compat return report per customer and account."""
    periods, daily = _periods_and_daily_flows(spark, tables_dir, ACCOUNT)
    return returns.portfolio_returns(periods, daily, method=returns.COMPAT, keys=ACCOUNT)


def period_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each net daily flow with its customer's balance period."""
    periods, daily = _periods_and_daily_flows(spark, tables_dir)
    return returns.period_flows(periods, daily)


def weight_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each net daily flow with its day offset, weight and weighted amount."""
    return returns.weight_flows(period_flows(spark, tables_dir))


def average_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-weighted sum of net daily flows per customer with both sides."""
    return returns.average_capital(period_flows(spark, tables_dir))


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer match of periods, flow totals and daily flows."""
    periods, daily = _periods_and_daily_flows(spark, tables_dir)
    totals = daily.groupBy("customer_id").agg(F.sum("cash_flow").alias("flow_sum"))
    return returns.customer_activity(periods, totals, daily)


def fill_missing_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period and flow figures with absent sides set to zero."""
    return returns.fill_missing_sides(portfolio_returns(spark, tables_dir))


def gain_or_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain or loss per customer with the compat defaults."""
    return returns.gain_or_loss(portfolio_returns(spark, tables_dir))


def return_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio return per customer with the compat defaults."""
    return returns.return_ratio(portfolio_returns(spark, tables_dir))


def order_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compat report in output order with its 1-based position ``seq``."""
    return with_position(portfolio_returns(spark, tables_dir), ["customer_id"], "seq")


def compare_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compat and standard returns side by side."""
    periods, daily = _periods_and_daily_flows(spark, tables_dir)
    return returns.compare_methods(
        returns.portfolio_returns(periods, daily, method=returns.COMPAT),
        returns.portfolio_returns(periods, daily, method=returns.STANDARD),
    )


# --- data quality ------------------------------------------------------------

def _valid_with(spark: SparkSession, tables_dir: str, *extra: str) -> tuple[DataFrame, DataFrame]:
    return (
        feeds.valid_balances(_balance_feed(spark, tables_dir), extra=extra),
        feeds.valid_flows(_flow_feed(spark, tables_dir), extra=extra),
    )


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: counts, date range, amount total, redelivery flag."""
    return quality.feed_file_summary(
        feeds.load_table(spark, tables_dir, "feed_files"),
        _balance_feed(spark, tables_dir),
        _flow_feed(spark, tables_dir),
    )


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts loaded more than once in a feed."""
    return quality.duplicate_lines(_balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir))


def flow_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flow lines per day of arrival lag."""
    return quality.flow_arrival_lag(feeds.valid_flows(_flow_feed(spark, tables_dir), extra=("loaded_at",)))


def unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids of valid lines missing from the customer master."""
    balances, flows = _valid_with(spark, tables_dir, "loaded_at")
    return quality.unknown_customers(balances, flows, feeds.load_table(spark, tables_dir, "investors"))


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer ids that differ only in case, spaces or quotes."""
    return quality.customer_id_variants(*_valid_with(spark, tables_dir))


def closed_customer_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows dated after the customer relationship closed."""
    return quality.closed_customer_flows(
        feeds.valid_flows(_flow_feed(spark, tables_dir)), feeds.load_table(spark, tables_dir, "investors")
    )


def orphan_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with flows but no balances."""
    balances, flows = _valid_with(spark, tables_dir)
    return quality.orphan_flows(flows, balances)


def orphan_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with balances but no flows."""
    daily_bal = daily_balances(spark, tables_dir)
    return quality.orphan_balances(
        daily_bal, summaries.balance_periods(daily_bal), feeds.valid_flows(_flow_feed(spark, tables_dir))
    )


def flows_outside_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows dated before the first or after the last balance date."""
    return quality.flows_outside_period(
        feeds.valid_flows(_flow_feed(spark, tables_dir)), balance_periods(spark, tables_dir)
    )


def account_period_coverage(
    spark: SparkSession, tables_dir: str, first_month: dt.date | None = None, last_month: dt.date | None = None
) -> DataFrame:
    """Accounts without a balance line in a month they were open (default 2023-01 to 2025-12)."""
    return quality.account_period_coverage(
        feeds.load_table(spark, tables_dir, "accounts"),
        feeds.valid_balances(_balance_feed(spark, tables_dir), extra=("account",)),
        first_month or dt.date(2023, 1, 1),
        last_month or dt.date(2025, 12, 1),
    )


def currency_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose currency differs from that of their account."""
    return quality.currency_mismatch_lines(
        _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir), feeds.load_table(spark, tables_dir, "accounts")
    )


def return_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each account contributed to its customer's standard return."""
    return attribution.return_contributions(*map(reliable_checkpoint, valid_daily_tables(spark, tables_dir, ACCOUNT)))


def fee_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fees cost each customer: its standard return before and after them."""
    flows = feeds.records_with(_flow_feed(spark, tables_dir), FLOW_LAYOUT, {"flow_type": TYPE_TOKEN})
    return attribution.fee_impact(balance_periods(spark, tables_dir), flows)


def allocation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holding's share of its customer's total and how far it moved since the balance date before."""
    return attribution.allocation_changes(feeds.records_with(_balance_feed(spark, tables_dir), BALANCE_LAYOUT, {"holding": HOLDING_TOKEN}))


# --- timelines ---------------------------------------------------------------


def balance_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in total balance between consecutive balance dates."""
    return history.balance_changes(daily_balances(spark, tables_dir))


def interval_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows and gain per interval between consecutive balance dates."""
    return history.interval_flows(*valid_daily_tables(spark, tables_dir))


def time_weighted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-linked interval returns per customer."""
    return history.time_weighted_returns(interval_flows(spark, tables_dir))


def segment_time_weighted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled time-weighted return per segment and month, and linked over the months."""
    return history.segment_time_weighted_returns(interval_flows(spark, tables_dir), _investors(spark, tables_dir))


def monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every customer's monthly statements to one folder per month and returns them."""
    return statements.write_statements(spark, _statements(spark, tables_dir), fresh_path(spark, "statements"))


def annual_income_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each customer's yearly income by currency to one folder per year, from repaired deliveries, and returns it."""
    more = {"flow_type": TYPE_TOKEN, "currency": CURRENCY_TOKEN}
    lines = repair.repaired_lines(_flow_feed(spark, tables_dir), feeds.load_table(spark, tables_dir, "feed_files"), FLOW_LAYOUT, more)
    income = statements.income_statements(repair.counted_lines(lines))
    return statements.write_statements(spark, income, fresh_path(spark, "income-statements"), "year")


def return_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, worst month and deepest fall of each customer's monthly returns."""
    return statements.return_risk(_statements(spark, tables_dir))


def _statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    flows = feeds.valid_flows(_flow_feed(spark, tables_dir))
    return statements.monthly_statements(daily_balances(spark, tables_dir), flows)


def average_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's average balance over the days of every quarter, on which management fees are charged."""
    return history.average_daily_balances(*valid_daily_tables(spark, tables_dir))


def as_of_balances(spark: SparkSession, tables_dir: str, as_of_date=None) -> DataFrame:
    """Each customer's balance as of a date (default 2024-12-31)."""
    return history.as_of_balances(daily_balances(spark, tables_dir), as_of_date or dt.date(2024, 12, 31))


def window_returns(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Day-weighted return over a window (default calendar 2024)."""
    return history.window_returns(
        *valid_daily_tables(spark, tables_dir),
        start_date or dt.date(2024, 1, 1),
        end_date or dt.date(2024, 12, 31),
    )


def running_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative net cash flow per customer by date."""
    return history.running_flow_totals(daily_flows(spark, tables_dir))


def monthly_flow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflows, outflows and net flow per customer and month."""
    return history.monthly_flow_summary(feeds.valid_flows(_flow_feed(spark, tables_dir)))


def large_flow_days(spark: SparkSession, tables_dir: str, threshold: float = 0.10) -> DataFrame:
    """Daily net flows large against the latest earlier balance."""
    return history.large_flow_days(*valid_daily_tables(spark, tables_dir), threshold)


def daily_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct customers with balances and with flows per date."""
    return history.daily_customer_counts(*_valid_with(spark, tables_dir))


# --- analytics ---------------------------------------------------------------


def _investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.load_table(spark, tables_dir, "investors")


def returns_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled standard returns per segment and region."""
    return analytics.returns_by_segment(portfolio_returns_standard(spark, tables_dir), _investors(spark, tables_dir))


def top_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest standard returns."""
    return analytics.top_returns(portfolio_returns_standard(spark, tables_dir), 100)


def return_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of standard returns in 0.05 buckets."""
    return analytics.return_distribution(portfolio_returns_standard(spark, tables_dir))


def nonfinite_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose compat return is NaN or infinite, with the cause."""
    return analytics.nonfinite_returns(portfolio_returns(spark, tables_dir))


def return_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard returns far from their segment's median."""
    return analytics.return_outliers(portfolio_returns_standard(spark, tables_dir), _investors(spark, tables_dir))


def annualized_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard returns restated per year."""
    return analytics.annualized_returns(portfolio_returns_standard(spark, tables_dir))


def internal_rate_of_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money-weighted annual rate per customer."""
    periods, daily = _periods_and_daily_flows(spark, tables_dir)
    return analytics.internal_rate_of_return(periods, daily)


def approx_daily_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers with flows per date."""
    return analytics.approx_daily_customer_counts(feeds.valid_flows(_flow_feed(spark, tables_dir)))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of standard returns."""
    return analytics.approx_return_quantiles(portfolio_returns_standard(spark, tables_dir))


def approx_flow_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of flow sizes per month."""
    return analytics.approx_flow_quantiles(feeds.valid_flows(_flow_feed(spark, tables_dir)))


def approx_top_flow_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 customers with the most flow lines."""
    return analytics.top_flow_customers(feeds.valid_flows(_flow_feed(spark, tables_dir)), 20)


def segment_flow_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flows and active customers per segment."""
    return analytics.segment_flow_trends(feeds.valid_flows(_flow_feed(spark, tables_dir)), _investors(spark, tables_dir))


def net_flow_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's net flow per customer."""
    return analytics.net_flow_forecast(feeds.valid_flows(_flow_feed(spark, tables_dir)), _investors(spark, tables_dir))


def flow_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each flow line is for its customer."""
    flows = feeds.valid_flows(_flow_feed(spark, tables_dir), extra=("file_id", "line_no"))
    return analytics.flow_anomaly_scores(flows, balance_periods(spark, tables_dir))


# --- publishing and text hand-off --------------------------------------------


def publish_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict publish of summaries and report under a new root; fails on any malformed line."""
    root = fresh_path(spark, "published")
    return publish.publish_returns(spark, _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir), root)


def publish_returns_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish from valid lines, writing malformed lines to a rejects folder."""
    root = fresh_path(spark, "published")
    return publish.publish_returns(
        spark, _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir), root, quarantine=True
    )


def repaired_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The return report without double loads, files sent again, customer id variants and cut amounts."""
    return repair.repaired_returns(
        spark,
        _balance_feed(spark, tables_dir),
        _flow_feed(spark, tables_dir),
        feeds.load_table(spark, tables_dir, "feed_files"),
        fresh_path(spark, "repaired"),
    )


def write_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the four summaries as tab-separated folders; returns the written lines."""
    root = fresh_path(spark, "summaries")
    publish.write_summaries(spark, _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir), root)
    return publish.published_lines(spark, root)


def read_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the four summaries, reads all back typed and returns the periods; a malformed line in any fails."""
    root = fresh_path(spark, "summaries")
    paths = publish.write_summaries(spark, _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir), root)
    tables = {name: text.read_summary(spark, path, name) for name, path in paths.items()}
    for name, table in tables.items():
        if name != "periods":
            table.write.format("noop").mode("overwrite").save()
    return tables["periods"]


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the compat report as comma-separated lines; returns the written lines."""
    path = fresh_path(spark, "report")
    text.write_report(portfolio_returns(spark, tables_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# --- deliveries over time ----------------------------------------------------


def returns_as_of_delivery(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The compat report from lines loaded by a moment (default 2025-01-01 00:00)."""
    return incremental.returns_as_of(
        _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir), as_of or dt.datetime(2025, 1, 1)
    )


def report_changes(
    spark: SparkSession, tables_dir: str, as_of_a: dt.datetime | None = None, as_of_b: dt.datetime | None = None
) -> DataFrame:
    """Report rows added, removed or restated between two moments (default 2025-01-01 and 2025-07-01)."""
    return incremental.report_changes(
        _balance_feed(spark, tables_dir),
        _flow_feed(spark, tables_dir),
        as_of_a or dt.datetime(2025, 1, 1),
        as_of_b or dt.datetime(2025, 7, 1),
    )


def _store_by_delivery(spark: SparkSession, tables_dir: str, shares: Sequence[float]) -> store.SummaryStore:
    """A summary store fed in batches in delivery order, which end when the given shares of all files are there."""
    cuts = incremental.delivery_cuts(feeds.load_table(spark, tables_dir, "feed_files"), shares)
    summary_store = store.SummaryStore(spark, fresh_path(spark, "summary-store"))
    tables = _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir)
    for start, end in zip([None, *cuts], [*cuts, None]):
        summary_store.apply(*(store.loaded_between(feed, start, end) for feed in tables))
    return summary_store


def daily_summaries_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tables built from early files, then merged with later ones; returns the daily flows."""
    return _store_by_delivery(spark, tables_dir, [0.5]).table("daily_flows")


def incremental_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report kept current by recomputing only customers touched by later files, which come in three batches."""
    return _store_by_delivery(spark, tables_dir, [0.5, 0.67, 0.83]).table("report")


def withdraw_deliveries(spark: SparkSession, tables_dir: str, file_ids: Sequence[int] | None = None) -> DataFrame:
    """The report after taking wrongly delivered files back out (default: the largest file of each feed)."""
    tables = _balance_feed(spark, tables_dir), _flow_feed(spark, tables_dir)
    summary_store = store.SummaryStore(spark, fresh_path(spark, "summary-store"))
    summary_store.apply(*tables)
    if file_ids is None:
        file_ids = [i for i in map(store.largest_file, tables) if i is not None]
    summary_store.withdraw(list(file_ids))
    return summary_store.table("report")
