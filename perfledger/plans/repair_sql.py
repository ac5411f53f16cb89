"""Reference SQL (DuckDB dialect) for reports over repaired deliveries."""

from perfledger.operators.returns_sql import COMPAT_ROWS, RETURN_TABLES
from perfledger.operators.summaries_sql import SUMMARY_TABLES
from perfledger.sources.feeds_sql import VALID_LINES_CTE


def _repaired(kind: str, date_column: str) -> str:
    """The valid lines of a feed after the repair, under the name that the report's tables read."""
    spelling = "upper(trim(regexp_replace(trim(customer_id), '^\"(.*)\"$', '\\1')))"
    number = r"regexp_extract(array_to_string(t[6:], ','), '^\s*([+-]?[0-9]{1,3}\s*(,[0-9]{3})*(,[0-9]{3}\.[0-9]+)?)(,|$)', 1)"
    return rf""",
last_{kind}_files AS (
  SELECT file_id FROM feed_files
  WHERE kind = '{kind}' AND file_id IN (SELECT file_id FROM {kind}_feed)
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
),
valid_{kind}s AS (
  SELECT {spelling} AS customer_id, CAST(date_text AS DATE) AS {date_column},
         CASE WHEN {number} <> '' THEN CAST(regexp_replace({number}, '[,\s]', '', 'g') AS DOUBLE)
              ELSE CAST(trim(amount_text) AS DOUBLE) END AS amount,
         t[4] AS fourth_token, t[5] AS currency
  FROM (SELECT *, list_filter(string_split(line, ','), lambda x: x <> '') AS t FROM {kind}_checked WHERE reason IS NULL)
  WHERE file_id IN (SELECT file_id FROM last_{kind}_files)
     OR file_id NOT IN (SELECT file_id FROM feed_files WHERE kind = '{kind}')
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1
)
"""


REPAIRED_LINES_CTE = (
    VALID_LINES_CTE.replace("valid_balances AS", "sent_balances AS").replace("valid_flows AS", "sent_flows AS")
    + _repaired("balance", "balance_date")
    + _repaired("flow", "flow_date")
)

REPAIRED_RETURNS_SQL = REPAIRED_LINES_CTE + SUMMARY_TABLES + RETURN_TABLES + COMPAT_ROWS

ANNUAL_INCOME_STATEMENTS_SQL = REPAIRED_LINES_CTE + r"""
SELECT customer_id, year(flow_date)::INT AS year, currency,
       coalesce(sum(amount) FILTER (WHERE fourth_token = 'DIV'), 0.0) AS dividends,
       coalesce(sum(amount) FILTER (WHERE fourth_token = 'INT'), 0.0) AS interest,
       coalesce(sum(amount) FILTER (WHERE fourth_token = 'TAX'), 0.0) AS taxes,
       coalesce(sum(amount) FILTER (WHERE fourth_token = 'FEE'), 0.0) AS fees,
       count(*) AS lines
FROM valid_flows WHERE fourth_token IN ('DIV', 'INT', 'TAX', 'FEE') GROUP BY ALL
"""
