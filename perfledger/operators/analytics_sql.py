"""Reference SQL (DuckDB dialect) for the analytics views."""

from perfledger.operators.returns_sql import WEIGHTED_CTE

STANDARD_CTE = WEIGHTED_CTE + r""",
standard AS (
  SELECT *, CASE WHEN average_capital <> 0 THEN gain_or_loss / average_capital END AS portfolio_return
  FROM standard_report
)
"""

RETURNS_BY_SEGMENT_SQL = STANDARD_CTE + r"""
SELECT i.segment, i.region, count(*) AS customers, count(s.average_capital) AS measured,
       sum(s.gain_or_loss) FILTER (WHERE s.average_capital IS NOT NULL) AS total_gain,
       sum(s.average_capital) AS total_capital,
       CASE WHEN sum(s.average_capital) <> 0
            THEN sum(s.gain_or_loss) FILTER (WHERE s.average_capital IS NOT NULL) / sum(s.average_capital) END
         AS pooled_return
FROM standard s LEFT JOIN investors i USING (customer_id)
GROUP BY i.segment, i.region
"""

TOP_RETURNS_SQL = STANDARD_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY portfolio_return DESC, customer_id) AS INTEGER) AS rank,
       customer_id, portfolio_return, gain_or_loss, average_capital
FROM standard WHERE portfolio_return IS NOT NULL
QUALIFY rank <= 100
"""

RETURN_OUTLIERS_SQL = STANDARD_CTE + r""",
r AS (SELECT s.customer_id, i.segment, s.portfolio_return FROM standard s LEFT JOIN investors i USING (customer_id)
      WHERE s.portfolio_return IS NOT NULL),
m AS (SELECT segment, median(portfolio_return) AS segment_median FROM r GROUP BY segment),
d AS (SELECT r.*, m.segment_median, abs(r.portfolio_return - m.segment_median) AS dev
      FROM r JOIN m ON r.segment IS NOT DISTINCT FROM m.segment),
mad AS (SELECT segment, median(dev) AS mad FROM d GROUP BY segment)
SELECT d.customer_id, d.segment, d.portfolio_return, d.segment_median,
       0.6745 * (d.portfolio_return - d.segment_median) / mad.mad AS score
FROM d JOIN mad ON d.segment IS NOT DISTINCT FROM mad.segment
WHERE mad.mad <> 0 AND abs(0.6745 * (d.portfolio_return - d.segment_median) / mad.mad) > 3.5
"""

SEGMENT_FLOW_TRENDS_SQL = WEIGHTED_CTE + r"""
SELECT i.segment, date_trunc('month', f.flow_date)::DATE AS month, count(DISTINCT f.customer_id) AS customers,
       coalesce(sum(f.amount) FILTER (WHERE f.amount > 0), 0.0) AS inflow,
       coalesce(sum(f.amount) FILTER (WHERE f.amount < 0), 0.0) AS outflow,
       coalesce(sum(f.amount) FILTER (WHERE f.amount > 0), 0.0) + coalesce(sum(f.amount) FILTER (WHERE f.amount < 0), 0.0)
         AS net_flow
FROM valid_flows f LEFT JOIN investors i USING (customer_id)
GROUP BY ALL
"""
