"""Reference SQL (DuckDB dialect) for the return reports and their parts."""

from perfledger.operators.summaries_sql import SUMMARIES_CTE
from perfledger.sources.feeds_sql import VALID_LINES_CTE

# Daily flows with their customer's period and IEEE time weights (days = 0 gives (t1 - d) * inf).
RETURN_TABLES = r""",
period_flows AS (
  SELECT f.customer_id, f.flow_date, f.cash_flow,
         p.beginning_date, p.beginning_balance, p.ending_date, p.ending_balance, p.days
  FROM daily_flows f JOIN periods p USING (customer_id)
),
weighted AS (
  SELECT customer_id, flow_date, cash_flow, days,
         CAST(flow_date - beginning_date AS BIGINT) AS days_from_start,
         CASE WHEN days = 0 THEN CAST(ending_date - flow_date AS DOUBLE) * 'inf'::DOUBLE
              ELSE CAST(ending_date - flow_date AS DOUBLE) / days END AS weight
  FROM period_flows
),
capital AS (
  SELECT customer_id, sum(weight * cash_flow) AS average_capital FROM weighted GROUP BY customer_id
),
compat AS (
  SELECT customer_id, p.beginning_date,
         coalesce(p.beginning_balance, 0.0) AS beginning_balance,
         p.ending_date,
         coalesce(p.ending_balance, 0.0) AS ending_balance,
         coalesce(t.flow_sum, 0.0) AS flow_sum,
         CASE WHEN t.flow_sum IS NULL THEN 0.0
              ELSE coalesce(p.ending_balance, 0.0) - coalesce(p.beginning_balance, 0.0) - t.flow_sum END
           AS gain_or_loss,
         CASE WHEN p.beginning_date IS NOT NULL AND t.flow_sum IS NOT NULL THEN c.average_capital ELSE 0.0 END
           AS average_capital,
         p.beginning_date IS NOT NULL AND t.flow_sum IS NOT NULL AS both_sides
  FROM periods p FULL JOIN flow_totals t USING (customer_id) LEFT JOIN capital c USING (customer_id)
),
compat_report AS (
  SELECT *,
         CASE WHEN NOT both_sides THEN 0.0
              WHEN average_capital = 0 THEN gain_or_loss * 'inf'::DOUBLE
              ELSE gain_or_loss / average_capital END AS portfolio_return
  FROM compat
),
standard_flows AS (
  SELECT customer_id,
         sum(cash_flow) FILTER (WHERE flow_date > beginning_date AND flow_date <= ending_date) AS flows,
         sum(CAST(ending_date - flow_date AS DOUBLE) / days * cash_flow)
           FILTER (WHERE flow_date > beginning_date AND flow_date <= ending_date) AS weighted
  FROM period_flows WHERE days > 0 GROUP BY customer_id
),
standard_report AS (
  SELECT customer_id, p.beginning_date, p.beginning_balance, p.ending_date, p.ending_balance,
         CASE WHEN p.days > 0 THEN coalesce(s.flows, 0.0) END AS flow_sum,
         CASE WHEN p.days > 0 THEN p.ending_balance - p.beginning_balance - coalesce(s.flows, 0.0) END
           AS gain_or_loss,
         CASE WHEN p.days > 0 THEN p.beginning_balance + coalesce(s.weighted, 0.0) END AS average_capital
  FROM periods p FULL JOIN (SELECT DISTINCT customer_id FROM daily_flows) f USING (customer_id)
       LEFT JOIN standard_flows s USING (customer_id)
)
"""

WEIGHTED_CTE = SUMMARIES_CTE + RETURN_TABLES

COMPAT_ROWS = r"""
SELECT customer_id, beginning_date, beginning_balance, ending_date, ending_balance,
       flow_sum, gain_or_loss, average_capital, portfolio_return
FROM compat_report
"""

PORTFOLIO_RETURNS_SQL = WEIGHTED_CTE + COMPAT_ROWS

PORTFOLIO_RETURNS_STANDARD_SQL = WEIGHTED_CTE + r"""
SELECT *, CASE WHEN average_capital <> 0 THEN gain_or_loss / average_capital END AS portfolio_return
FROM standard_report
"""

PERIOD_FLOWS_SQL = WEIGHTED_CTE + "SELECT * FROM period_flows"

WEIGHT_FLOWS_SQL = WEIGHTED_CTE + r"""
SELECT customer_id, flow_date, cash_flow, days, days_from_start, weight, weight * cash_flow AS weighted_flow
FROM weighted
"""

AVERAGE_CAPITAL_SQL = WEIGHTED_CTE + "SELECT * FROM capital"

GAIN_OR_LOSS_SQL = WEIGHTED_CTE + "SELECT customer_id, gain_or_loss FROM compat_report"

RETURN_RATIO_SQL = WEIGHTED_CTE + "SELECT customer_id, portfolio_return FROM compat_report"

FILL_MISSING_SIDES_SQL = WEIGHTED_CTE + r"""
SELECT customer_id, beginning_date, beginning_balance, ending_date, ending_balance, flow_sum, average_capital
FROM compat_report
"""

CUSTOMER_ACTIVITY_SQL = WEIGHTED_CTE + r"""
SELECT customer_id, p.beginning_date, p.beginning_balance, p.ending_date, p.ending_balance, p.days,
       t.flow_sum, f.flow_date, f.cash_flow
FROM periods p FULL JOIN (daily_flows f JOIN flow_totals t USING (customer_id)) USING (customer_id)
"""

NONFINITE_RETURNS_SQL = WEIGHTED_CTE + r"""
SELECT customer_id,
       CASE WHEN isnan(portfolio_return) THEN 'nan' WHEN portfolio_return > 0 THEN 'pos_inf' ELSE 'neg_inf' END
         AS kind,
       CASE WHEN ending_date = beginning_date THEN 'single_date' ELSE 'zero_capital' END AS cause,
       CAST(ending_date - beginning_date AS BIGINT) AS days, gain_or_loss, average_capital
FROM compat_report WHERE NOT isfinite(portfolio_return)
"""

COMPARE_METHODS_SQL = WEIGHTED_CTE + r"""
SELECT customer_id, c.portfolio_return AS compat_return, s.portfolio_return AS standard_return,
       CASE WHEN s.portfolio_return IS NOT NULL AND isfinite(c.portfolio_return) AND isfinite(s.portfolio_return)
            THEN c.portfolio_return - s.portfolio_return END AS difference
FROM compat_report c
JOIN (SELECT customer_id,
             CASE WHEN average_capital <> 0 THEN gain_or_loss / average_capital END AS portfolio_return
      FROM standard_report) s USING (customer_id)
"""

ANNUALIZED_RETURNS_SQL = WEIGHTED_CTE + r"""
SELECT customer_id, CAST(ending_date - beginning_date AS BIGINT) AS days, portfolio_return,
       pow(1 + portfolio_return, 365.0 / CAST(ending_date - beginning_date AS DOUBLE)) - 1 AS annualized_return
FROM (SELECT *, CASE WHEN average_capital <> 0 THEN gain_or_loss / average_capital END AS portfolio_return
      FROM standard_report)
WHERE portfolio_return IS NOT NULL AND ending_date > beginning_date AND 1 + portfolio_return > 0
"""

ACCOUNT_RETURNS_SQL = VALID_LINES_CTE + r""",
acct_daily_balances AS (
  SELECT customer_id, account, balance_date, sum(amount) AS balance FROM valid_balances GROUP BY ALL
),
acct_periods AS (
  SELECT customer_id, account,
         min(balance_date) AS beginning_date, arg_min(balance, balance_date) AS beginning_balance,
         max(balance_date) AS ending_date, arg_max(balance, balance_date) AS ending_balance,
         CAST(max(balance_date) - min(balance_date) AS BIGINT) AS days
  FROM acct_daily_balances GROUP BY customer_id, account
),
acct_daily_flows AS (
  SELECT customer_id, account, flow_date, sum(amount) AS cash_flow FROM valid_flows GROUP BY ALL
),
acct_flows AS (
  SELECT f.customer_id, f.account, sum(f.cash_flow) AS flow_sum,
         sum(CASE WHEN p.days = 0 THEN CAST(p.ending_date - f.flow_date AS DOUBLE) * 'inf'::DOUBLE
                  ELSE CAST(p.ending_date - f.flow_date AS DOUBLE) / p.days END * f.cash_flow) AS weighted
  FROM acct_daily_flows f LEFT JOIN acct_periods p USING (customer_id, account)
  GROUP BY f.customer_id, f.account
),
acct_report AS (
  SELECT customer_id, account, p.beginning_date,
         coalesce(p.beginning_balance, 0.0) AS beginning_balance, p.ending_date,
         coalesce(p.ending_balance, 0.0) AS ending_balance,
         coalesce(f.flow_sum, 0.0) AS flow_sum,
         CASE WHEN f.flow_sum IS NULL THEN 0.0
              ELSE coalesce(p.ending_balance, 0.0) - coalesce(p.beginning_balance, 0.0) - f.flow_sum END
           AS gain_or_loss,
         CASE WHEN p.beginning_date IS NOT NULL AND f.flow_sum IS NOT NULL THEN f.weighted ELSE 0.0 END
           AS average_capital,
         p.beginning_date IS NOT NULL AND f.flow_sum IS NOT NULL AS both_sides
  FROM acct_periods p FULL JOIN acct_flows f USING (customer_id, account)
)
SELECT customer_id, account, beginning_date, beginning_balance, ending_date, ending_balance, flow_sum,
       gain_or_loss, average_capital,
       CASE WHEN NOT both_sides THEN 0.0
            WHEN average_capital = 0 THEN gain_or_loss * 'inf'::DOUBLE
            ELSE gain_or_loss / average_capital END AS portfolio_return
FROM acct_report
"""
