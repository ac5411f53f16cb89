"""Reference SQL (DuckDB dialect) for the timeline views."""

from perfledger.operators.summaries_sql import SUMMARIES_CTE

BALANCE_CHANGES_SQL = SUMMARIES_CTE + r"""
SELECT customer_id, balance_date, balance,
       lag(balance_date) OVER w AS previous_date, lag(balance) OVER w AS previous_balance,
       balance - lag(balance) OVER w AS change,
       CAST(balance_date - lag(balance_date) OVER w AS BIGINT) AS gap_days
FROM daily_balances WINDOW w AS (PARTITION BY customer_id ORDER BY balance_date)
"""

INTERVALS_CTE = SUMMARIES_CTE + r""",
intervals AS (
  SELECT customer_id, lag(balance_date) OVER w AS start_date, balance_date AS end_date,
         lag(balance) OVER w AS start_balance, balance AS end_balance
  FROM daily_balances WINDOW w AS (PARTITION BY customer_id ORDER BY balance_date)
  QUALIFY start_date IS NOT NULL
),
interval_flows AS (
  SELECT i.customer_id, i.start_date, i.end_date, i.start_balance, i.end_balance,
         count(f.flow_date) AS flow_lines, coalesce(sum(f.cash_flow), 0.0) AS net_flow,
         i.end_balance - i.start_balance - coalesce(sum(f.cash_flow), 0.0) AS gain,
         coalesce(sum(CAST(i.end_date - f.flow_date AS DOUBLE) / (i.end_date - i.start_date) * f.cash_flow), 0.0)
           AS weighted_flow
  FROM intervals i
  LEFT JOIN daily_flows f
    ON f.customer_id = i.customer_id AND f.flow_date > i.start_date AND f.flow_date <= i.end_date
  GROUP BY i.customer_id, i.start_date, i.end_date, i.start_balance, i.end_balance
)
"""

INTERVAL_FLOWS_SQL = INTERVALS_CTE + "SELECT * FROM interval_flows"

SEGMENT_TIME_WEIGHTED_RETURNS_SQL = INTERVALS_CTE + r""",
chained AS (
  SELECT customer_id, date_trunc('month', end_date)::DATE AS month,
         product(1 + gain / nullif(start_balance + weighted_flow, 0)) - 1 AS r,
         arg_min(start_balance + weighted_flow, end_date) AS c
  FROM interval_flows GROUP BY ALL HAVING bool_and(start_balance + weighted_flow <> 0)
),
pooled AS (
  SELECT i.segment, x.month, count(*) AS customers, sum(x.c) AS capital, sum(x.c * x.r) / nullif(sum(x.c), 0) AS segment_return
  FROM chained x LEFT JOIN investors i USING (customer_id) GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER w = count(segment_return) OVER w THEN product(1 + segment_return) OVER w - 1 END AS linked_return
FROM pooled WINDOW w AS (PARTITION BY segment ORDER BY month)
"""

AS_OF_BALANCES_SQL = SUMMARIES_CTE + r"""
SELECT customer_id, max(balance_date) AS balance_date, arg_max(balance, balance_date) AS balance,
       CAST(DATE '2024-12-31' - max(balance_date) AS BIGINT) AS stale_days
FROM daily_balances WHERE balance_date <= DATE '2024-12-31' GROUP BY customer_id
"""

RUNNING_FLOW_TOTALS_SQL = SUMMARIES_CTE + r"""
SELECT customer_id, flow_date, cash_flow,
       sum(cash_flow) OVER (PARTITION BY customer_id ORDER BY flow_date) AS cumulative_flow
FROM daily_flows
"""

MONTHLY_FLOW_SUMMARY_SQL = SUMMARIES_CTE + r"""
SELECT customer_id, date_trunc('month', flow_date)::DATE AS month, count(*) AS lines,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) AS inflow,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS outflow,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0)
         AS net_flow
FROM valid_flows GROUP BY ALL
"""

LARGE_FLOW_DAYS_SQL = SUMMARIES_CTE + r"""
SELECT f.customer_id, f.flow_date, f.cash_flow, b.balance_date AS reference_date, b.balance AS reference_balance,
       f.cash_flow / b.balance AS ratio
FROM daily_flows f ASOF JOIN daily_balances b
  ON f.customer_id = b.customer_id AND f.flow_date > b.balance_date
WHERE b.balance > 0 AND abs(f.cash_flow) > 0.10 * b.balance
"""

DAILY_CUSTOMER_COUNTS_SQL = SUMMARIES_CTE + r""",
b AS (SELECT balance_date AS day, count(DISTINCT customer_id) AS balance_customers FROM valid_balances GROUP BY 1),
f AS (SELECT flow_date AS day, count(DISTINCT customer_id) AS flow_customers, count(*) AS flow_lines
      FROM valid_flows GROUP BY 1)
SELECT day, coalesce(balance_customers, 0) AS balance_customers, coalesce(flow_customers, 0) AS flow_customers,
       coalesce(flow_lines, 0) AS flow_lines
FROM b FULL JOIN f USING (day)
"""

WINDOW_RETURNS_SQL = SUMMARIES_CTE + r""",
b0 AS (SELECT customer_id, arg_max(balance, balance_date) AS begin_balance FROM daily_balances
       WHERE balance_date <= DATE '2024-01-01' GROUP BY customer_id),
b1 AS (SELECT customer_id, arg_max(balance, balance_date) AS end_balance FROM daily_balances
       WHERE balance_date <= DATE '2024-12-31' GROUP BY customer_id),
fl AS (SELECT customer_id, sum(cash_flow) AS net_flow,
              sum(CAST(DATE '2024-12-31' - flow_date AS DOUBLE) / 365.0 * cash_flow) AS weighted
       FROM daily_flows WHERE flow_date > DATE '2024-01-01' AND flow_date <= DATE '2024-12-31' GROUP BY customer_id)
SELECT customer_id, begin_balance, end_balance, coalesce(net_flow, 0.0) AS net_flow,
       end_balance - begin_balance - coalesce(net_flow, 0.0) AS gain,
       begin_balance + coalesce(weighted, 0.0) AS capital,
       CASE WHEN begin_balance + coalesce(weighted, 0.0) <> 0
            THEN (end_balance - begin_balance - coalesce(net_flow, 0.0)) / (begin_balance + coalesce(weighted, 0.0))
       END AS window_return
FROM b0 JOIN b1 USING (customer_id) LEFT JOIN fl USING (customer_id)
"""

AVERAGE_DAILY_BALANCES_SQL = SUMMARIES_CTE + r""",
days AS (
  SELECT customer_id, unnest(generate_series(beginning_date, ending_date, INTERVAL 1 DAY))::DATE AS day FROM periods
),
reported AS (
  SELECT d.customer_id, d.day, b.balance_date, b.balance
  FROM days d ASOF JOIN daily_balances b ON d.customer_id = b.customer_id AND d.day >= b.balance_date
),
standing AS (
  SELECT r.customer_id, r.day, r.balance + coalesce(sum(f.cash_flow), 0.0) AS balance
  FROM reported r LEFT JOIN daily_flows f ON f.customer_id = r.customer_id AND f.flow_date > r.balance_date AND f.flow_date <= r.day
  GROUP BY r.customer_id, r.day, r.balance
)
SELECT customer_id, date_trunc('quarter', day)::DATE AS quarter, count(*) AS days, sum(balance) / count(*) AS average_balance
FROM standing GROUP BY ALL
"""
