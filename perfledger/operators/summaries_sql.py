"""Reference SQL (DuckDB dialect) for the per-customer summaries."""

from perfledger.sources.feeds_sql import VALID_LINES_CTE

# Extra CTEs on top of valid_balances and valid_flows: daily tables and balance periods.
SUMMARY_TABLES = r""",
daily_balances AS (
  SELECT customer_id, balance_date, sum(amount) AS balance FROM valid_balances GROUP BY ALL
),
periods AS (
  SELECT customer_id,
         min(balance_date) AS beginning_date, arg_min(balance, balance_date) AS beginning_balance,
         max(balance_date) AS ending_date, arg_max(balance, balance_date) AS ending_balance,
         CAST(max(balance_date) - min(balance_date) AS BIGINT) AS days
  FROM daily_balances GROUP BY customer_id
),
daily_flows AS (
  SELECT customer_id, flow_date, sum(amount) AS cash_flow FROM valid_flows GROUP BY ALL
),
flow_totals AS (
  SELECT customer_id, sum(amount) AS flow_sum FROM valid_flows GROUP BY customer_id
)
"""

SUMMARIES_CTE = VALID_LINES_CTE + SUMMARY_TABLES

DAILY_BALANCES_SQL = SUMMARIES_CTE + "SELECT * FROM daily_balances"
BALANCE_PERIODS_SQL = SUMMARIES_CTE + "SELECT * FROM periods"
DAILY_FLOWS_SQL = SUMMARIES_CTE + "SELECT * FROM daily_flows"
FLOW_TOTALS_SQL = SUMMARIES_CTE + "SELECT * FROM flow_totals"
