"""Reference SQL (DuckDB dialect) for reading the feeds.

Independent statements of the line rules, run by the tests over the same
Parquet tables registered as views, to check the Spark readers.
"""

# Common table expressions: every feed row with its rejection reason and typed fields,
# then the valid rows of each feed.
VALID_LINES_CTE = r"""
WITH balance_tokens AS (
  SELECT file_id, line_no, loaded_at, line,
         list_filter(string_split(line, ','), lambda x: x <> '') AS t
  FROM balance_feed
),
balance_checked AS (
  SELECT file_id, line_no, loaded_at, line,
    CASE WHEN line IS NULL THEN 'null_line'
         WHEN len(t) < 6 THEN 'too_few_fields'
         WHEN NOT coalesce(regexp_full_match(t[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              OR try_strptime(t[4], '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN NOT coalesce(regexp_full_match(t[6], '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), false)
              THEN 'bad_amount'
    END AS reason,
    t[1] AS customer_id, t[2] AS account, t[4] AS date_text, t[6] AS amount_text
  FROM balance_tokens
),
valid_balances AS (
  SELECT file_id, line_no, loaded_at, customer_id, account,
         CAST(date_text AS DATE) AS balance_date,
         CAST(regexp_extract(amount_text, '^\s*(\S+)\s*$', 1) AS DOUBLE) AS amount
  FROM balance_checked WHERE reason IS NULL
),
flow_tokens AS (
  SELECT file_id, line_no, loaded_at, line,
         list_filter(string_split(line, ','), lambda x: x <> '') AS t
  FROM flow_feed
),
flow_checked AS (
  SELECT file_id, line_no, loaded_at, line,
    CASE WHEN line IS NULL THEN 'null_line'
         WHEN len(t) < 6 THEN 'too_few_fields'
         WHEN NOT coalesce(regexp_full_match(t[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              OR try_strptime(t[3], '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN NOT coalesce(regexp_full_match(t[6], '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), false)
              THEN 'bad_amount'
    END AS reason,
    t[1] AS customer_id, t[2] AS account, t[3] AS date_text, t[6] AS amount_text
  FROM flow_tokens
),
valid_flows AS (
  SELECT file_id, line_no, loaded_at, customer_id, account,
         CAST(date_text AS DATE) AS flow_date,
         CAST(regexp_extract(amount_text, '^\s*(\S+)\s*$', 1) AS DOUBLE) AS amount
  FROM flow_checked WHERE reason IS NULL
)
"""

BALANCE_LINE_CHECK_SQL = VALID_LINES_CTE + r"""
SELECT file_id, line_no, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN customer_id END AS customer_id,
       CASE WHEN reason IS NULL THEN CAST(date_text AS DATE) END AS balance_date,
       CASE WHEN reason IS NULL THEN CAST(regexp_extract(amount_text, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS amount
FROM balance_checked
"""

FLOW_LINE_CHECK_SQL = VALID_LINES_CTE + r"""
SELECT file_id, line_no, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN customer_id END AS customer_id,
       CASE WHEN reason IS NULL THEN CAST(date_text AS DATE) END AS flow_date,
       CASE WHEN reason IS NULL THEN CAST(regexp_extract(amount_text, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS amount
FROM flow_checked
"""
