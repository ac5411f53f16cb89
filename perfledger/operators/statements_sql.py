"""Reference SQL (DuckDB dialect) for monthly statements and their risk figures."""

from perfledger.operators.summaries_sql import SUMMARIES_CTE

STATEMENTS_CTE = SUMMARIES_CTE + r""",
closings AS (
  SELECT customer_id, date_trunc('month', balance_date)::DATE AS month,
         max(balance_date) AS closing_date, arg_max(balance, balance_date) AS closing_balance
  FROM daily_balances GROUP BY ALL
),
spans AS (
  SELECT customer_id, month, lag(closing_date) OVER w AS opening_date, lag(closing_balance) OVER w AS opening_balance,
         closing_date, closing_balance
  FROM closings WINDOW w AS (PARTITION BY customer_id ORDER BY month)
  QUALIFY opening_date IS NOT NULL
),
moved AS (
  SELECT s.customer_id, s.month, s.opening_date, s.opening_balance, s.closing_date, s.closing_balance,
         coalesce(sum(f.amount) FILTER (WHERE f.amount > 0), 0.0) AS paid_in,
         coalesce(sum(f.amount) FILTER (WHERE f.amount < 0), 0.0) AS paid_out,
         coalesce(sum(f.amount * CAST(s.closing_date - f.flow_date AS DOUBLE) / (s.closing_date - s.opening_date)), 0.0) AS weighted
  FROM spans s LEFT JOIN valid_flows f
    ON f.customer_id = s.customer_id AND f.flow_date > s.opening_date AND f.flow_date <= s.closing_date
  GROUP BY ALL
),
rated AS (
  SELECT * EXCLUDE (weighted), closing_balance - opening_balance - paid_in - paid_out AS gain,
         CASE WHEN opening_balance + weighted <> 0
              THEN (closing_balance - opening_balance - paid_in - paid_out) / (opening_balance + weighted) END AS month_return
  FROM moved
)
"""

MONTHLY_STATEMENTS_SQL = STATEMENTS_CTE + r"""
SELECT r.*, (SELECT CASE WHEN count(*) = count(x.month_return) THEN product(1 + x.month_return) - 1 END
             FROM rated x WHERE x.customer_id = r.customer_id AND year(x.month) = year(r.month) AND x.month <= r.month) AS year_return
FROM rated r
"""

RETURN_RISK_SQL = STATEMENTS_CTE + r""",
growths AS (
  SELECT customer_id, month, month_return, product(1 + month_return) OVER w AS growth
  FROM rated WINDOW w AS (PARTITION BY customer_id ORDER BY month)
),
falls AS (
  SELECT *, 1 - growth / greatest(1.0, max(growth) OVER (PARTITION BY customer_id ORDER BY month)) AS fall FROM growths
)
SELECT customer_id, count(*) AS months, stddev_samp(month_return) * sqrt(12) AS volatility,
       min(month_return) AS worst_return, greatest(0.0, max(fall)) AS max_drawdown
FROM falls GROUP BY customer_id HAVING count(*) > 1 AND count(*) = count(month_return)
"""
