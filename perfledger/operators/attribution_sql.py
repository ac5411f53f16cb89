"""Reference SQL (DuckDB dialect) for contributions of accounts, fees and holdings."""

from perfledger.operators.returns_sql import WEIGHTED_CTE

RETURN_CONTRIBUTIONS_SQL = WEIGHTED_CTE + r""",
moves AS (
  SELECT r.customer_id, account, average_capital, CASE WHEN balance_date = beginning_date THEN amount ELSE 0.0 END AS opening,
         CASE WHEN balance_date = ending_date THEN amount ELSE 0.0 END AS closing, 0.0 AS flow
  FROM standard_report r JOIN valid_balances b ON b.customer_id = r.customer_id AND balance_date IN (beginning_date, ending_date)
  UNION ALL
  SELECT r.customer_id, account, average_capital, 0.0, 0.0, amount
  FROM standard_report r JOIN valid_flows f ON f.customer_id = r.customer_id AND flow_date > beginning_date AND flow_date <= ending_date
)
SELECT customer_id, account, sum(opening) AS opening_balance, sum(closing) AS closing_balance, sum(flow) AS net_flow,
       sum(closing) - sum(opening) - sum(flow) AS gain, (sum(closing) - sum(opening) - sum(flow)) / average_capital AS contribution
FROM moves WHERE average_capital <> 0 GROUP BY customer_id, account, average_capital
"""

FEE_IMPACT_SQL = WEIGHTED_CTE + r""",
typed AS (
  SELECT t[1] AS customer_id, CAST(date_text AS DATE) AS flow_date, CAST(trim(amount_text) AS DOUBLE) AS amount, t[4] = 'FEE' AS fee
  FROM (SELECT *, list_filter(string_split(line, ','), lambda x: x <> '') AS t FROM flow_checked WHERE reason IS NULL)
),
sums AS (
  SELECT p.customer_id, p.ending_balance - p.beginning_balance AS grown, p.beginning_balance AS opening,
         coalesce(sum(amount), 0.0) AS flows, coalesce(sum(amount * (p.ending_date - flow_date) / p.days), 0.0) AS weighted,
         coalesce(sum(amount) FILTER (WHERE fee), 0.0) AS fees,
         coalesce(sum(amount) FILTER (WHERE NOT fee), 0.0) AS others,
         coalesce(sum(amount * (p.ending_date - flow_date) / p.days) FILTER (WHERE NOT fee), 0.0) AS weighted_others
  FROM periods p LEFT JOIN typed f ON f.customer_id = p.customer_id AND flow_date > beginning_date AND flow_date <= ending_date
  WHERE p.days > 0 GROUP BY ALL
),
rated AS (
  SELECT customer_id, fees, CASE WHEN opening + weighted <> 0 THEN (grown - flows) / (opening + weighted) END AS return_before_fees,
         CASE WHEN opening + weighted_others <> 0 THEN (grown - others) / (opening + weighted_others) END AS return_after_fees
  FROM sums
)
SELECT *, return_after_fees - return_before_fees AS fee_effect FROM rated
"""

ALLOCATION_CHANGES_SQL = WEIGHTED_CTE + r""",
held AS (
  SELECT t[1] AS customer_id, CAST(date_text AS DATE) AS balance_date, t[3] AS holding, sum(CAST(trim(amount_text) AS DOUBLE)) AS amount
  FROM (SELECT *, list_filter(string_split(line, ','), lambda x: x <> '') AS t FROM balance_checked WHERE reason IS NULL)
  GROUP BY ALL
),
dates AS (
  SELECT customer_id, balance_date, balance, lag(balance_date) OVER w AS previous_date, lag(balance) OVER w AS previous_balance
  FROM daily_balances WINDOW w AS (PARTITION BY customer_id ORDER BY balance_date)
),
present AS (
  SELECT DISTINCT d.*, h.holding FROM dates d JOIN held h ON h.customer_id = d.customer_id AND h.balance_date IN (d.balance_date, d.previous_date)
),
shares AS (
  SELECT p.customer_id, p.balance_date, p.holding, coalesce(n.amount, 0.0) AS amount,
         CASE WHEN p.balance <> 0 THEN coalesce(n.amount, 0.0) / p.balance END AS share,
         CASE WHEN p.previous_balance <> 0 THEN coalesce(b.amount, 0.0) / p.previous_balance END AS previous_share
  FROM present p
  LEFT JOIN held n ON n.customer_id = p.customer_id AND n.balance_date = p.balance_date AND n.holding = p.holding
  LEFT JOIN held b ON b.customer_id = p.customer_id AND b.balance_date = p.previous_date AND b.holding = p.holding
)
SELECT *, share - previous_share AS share_change FROM shares
"""
