"""Reference SQL (DuckDB dialect) for the data-quality views."""

from perfledger.operators.summaries_sql import SUMMARIES_CTE
from perfledger.sources.feeds_sql import VALID_LINES_CTE

FEED_FILE_SUMMARY_SQL = VALID_LINES_CTE + r""",
per_file AS (
  SELECT 'balance' AS kind, file_id, count(*) AS row_count, count(*) FILTER (WHERE reason IS NULL) AS valid_count,
         count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_count,
         min(CASE WHEN reason IS NULL THEN CAST(date_text AS DATE) END) AS min_date,
         max(CASE WHEN reason IS NULL THEN CAST(date_text AS DATE) END) AS max_date
  FROM balance_checked GROUP BY file_id
  UNION ALL
  SELECT 'flow', file_id, count(*), count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL),
         min(CASE WHEN reason IS NULL THEN CAST(date_text AS DATE) END),
         max(CASE WHEN reason IS NULL THEN CAST(date_text AS DATE) END)
  FROM flow_checked GROUP BY file_id
),
amounts AS (
  SELECT 'balance' AS kind, file_id, sum(amount) AS amount_total FROM valid_balances GROUP BY file_id
  UNION ALL
  SELECT 'flow', file_id, sum(amount) FROM valid_flows GROUP BY file_id
)
SELECT f.file_id, f.kind, f.file_name,
       coalesce(p.row_count, 0) AS row_count, coalesce(p.valid_count, 0) AS valid_count,
       coalesce(p.invalid_count, 0) AS invalid_count, p.min_date, p.max_date, a.amount_total,
       row_number() OVER (PARTITION BY f.kind, f.file_name ORDER BY f.delivered_at, f.file_id) > 1 AS redelivery
FROM feed_files f
LEFT JOIN per_file p ON p.file_id = f.file_id AND p.kind = f.kind
LEFT JOIN amounts a ON a.file_id = f.file_id AND a.kind = f.kind
"""

DUPLICATE_LINES_SQL = r"""
WITH lines AS (
  SELECT 'balance' AS feed, line, file_id, loaded_at FROM balance_feed WHERE regexp_matches(line, '\S')
  UNION ALL
  SELECT 'flow', line, file_id, loaded_at FROM flow_feed WHERE regexp_matches(line, '\S')
)
SELECT feed, line, count(*) AS occurrences, count(DISTINCT file_id) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM lines GROUP BY feed, line HAVING count(*) > 1
"""

FLOW_ARRIVAL_LAG_SQL = VALID_LINES_CTE + r"""
SELECT CAST(CAST(loaded_at AS DATE) - flow_date AS BIGINT) AS lag_days, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, sum(amount) AS net_amount
FROM valid_flows GROUP BY 1
"""

UNKNOWN_CUSTOMERS_SQL = VALID_LINES_CTE + r"""
SELECT customer_id, count(*) FILTER (WHERE b = 1) AS balance_lines, count(*) FILTER (WHERE b = 0) AS flow_lines,
       min(loaded_at) AS first_loaded_at
FROM (SELECT customer_id, loaded_at, 1 AS b FROM valid_balances
      UNION ALL SELECT customer_id, loaded_at, 0 FROM valid_flows) x
WHERE NOT EXISTS (SELECT 1 FROM investors i WHERE i.customer_id = x.customer_id)
GROUP BY customer_id
"""

CUSTOMER_ID_VARIANTS_SQL = VALID_LINES_CTE + r""",
raw AS (
  SELECT customer_id, count(*) AS lines
  FROM (SELECT customer_id FROM valid_balances UNION ALL SELECT customer_id FROM valid_flows)
  GROUP BY customer_id
),
normalized AS (
  SELECT customer_id, lines,
         upper(regexp_replace(regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'),
                                             '^"(.*)"$', '\1'), '^\s+|\s+$', '', 'g')) AS normalized_id
  FROM raw
)
SELECT normalized_id, customer_id, count(*) OVER (PARTITION BY normalized_id) AS variants, lines
FROM normalized QUALIFY variants >= 2
"""

CLOSED_CUSTOMER_FLOWS_SQL = VALID_LINES_CTE + r"""
SELECT f.customer_id, i.closed_on, count(*) AS flows_after, sum(f.amount) AS amount_after,
       max(f.flow_date) AS last_flow_date
FROM valid_flows f JOIN investors i ON i.customer_id = f.customer_id
WHERE i.closed_on IS NOT NULL AND f.flow_date > i.closed_on
GROUP BY f.customer_id, i.closed_on
"""

ORPHAN_FLOWS_SQL = VALID_LINES_CTE + r"""
SELECT customer_id, count(*) AS flow_lines, sum(amount) AS flow_sum,
       min(flow_date) AS first_flow_date, max(flow_date) AS last_flow_date
FROM valid_flows f
WHERE NOT EXISTS (SELECT 1 FROM valid_balances b WHERE b.customer_id = f.customer_id)
GROUP BY customer_id
"""

ORPHAN_BALANCES_SQL = SUMMARIES_CTE + r"""
SELECT p.customer_id, (SELECT count(*) FROM daily_balances d WHERE d.customer_id = p.customer_id) AS balance_dates,
       beginning_date, ending_date, beginning_balance, ending_balance
FROM periods p
WHERE NOT EXISTS (SELECT 1 FROM valid_flows f WHERE f.customer_id = p.customer_id)
"""

FLOWS_OUTSIDE_PERIOD_SQL = SUMMARIES_CTE + r"""
SELECT customer_id,
       count(*) FILTER (WHERE flow_date < beginning_date) AS before_lines,
       coalesce(sum(amount) FILTER (WHERE flow_date < beginning_date), 0.0) AS before_amount,
       count(*) FILTER (WHERE flow_date > ending_date) AS after_lines,
       coalesce(sum(amount) FILTER (WHERE flow_date > ending_date), 0.0) AS after_amount
FROM valid_flows JOIN periods USING (customer_id)
WHERE flow_date < beginning_date OR flow_date > ending_date
GROUP BY customer_id
"""

ACCOUNT_PERIOD_COVERAGE_SQL = VALID_LINES_CTE + r"""
SELECT a.account_no, m.month::DATE AS month, a.customer_id, a.source_system
FROM accounts a, (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS month) m
WHERE a.opened_on <= last_day(m.month) AND (a.closed_on IS NULL OR a.closed_on >= last_day(m.month))
  AND NOT EXISTS (SELECT 1 FROM valid_balances b
                  WHERE b.account = a.account_no AND date_trunc('month', b.balance_date) = m.month)
"""

CURRENCY_MISMATCH_LINES_SQL = VALID_LINES_CTE + r""",
lines AS (
  SELECT 'balance' AS feed, *, list_filter(string_split(line, ','), lambda x: x <> '') AS t FROM balance_checked
  UNION ALL
  SELECT 'flow' AS feed, *, list_filter(string_split(line, ','), lambda x: x <> '') AS t FROM flow_checked
)
SELECT l.feed, l.file_id, l.line_no, l.customer_id, l.account AS account_no, CAST(l.date_text AS DATE) AS line_date,
       l.t[5] AS line_currency, a.currency AS account_currency, CAST(trim(l.amount_text) AS DOUBLE) AS amount
FROM lines l JOIN accounts a ON a.account_no = l.account
WHERE l.reason IS NULL AND l.t[5] <> a.currency
"""
