import os

import pytest
from frames import assert_same_rows, duckdb_rows

from perfledger import jobs
from perfledger.operators import analytics_sql, attribution_sql, history_sql, quality_sql, returns_sql, statements_sql, summaries_sql
from perfledger.plans import repair_sql
from perfledger.sources import feeds_sql

# The statement NAME_SQL restates what the job name() returns.
STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (analytics_sql, attribution_sql, feeds_sql, history_sql, quality_sql, repair_sql, returns_sql, statements_sql, summaries_sql)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}

# Row keys used to line rows up before comparing; None compares whole rows.
KEYS = {
    "balance_line_check": ["file_id", "line_no", "reason", "customer_id", "balance_date", "amount"],
    "flow_line_check": ["file_id", "line_no", "reason", "customer_id", "flow_date", "amount"],
    "daily_balances": ["customer_id", "balance_date"],
    "account_returns": ["customer_id", "account"],
    "daily_flows": ["customer_id", "flow_date"],
    "period_flows": ["customer_id", "flow_date"],
    "weight_flows": ["customer_id", "flow_date"],
    "customer_activity": ["customer_id", "flow_date"],
    "feed_file_summary": ["file_id"],
    "duplicate_lines": ["feed", "line"],
    "flow_arrival_lag": ["lag_days"],
    "balance_changes": ["customer_id", "balance_date"],
    "interval_flows": ["customer_id", "start_date"],
    "running_flow_totals": ["customer_id", "flow_date"],
    "monthly_flow_summary": ["customer_id", "month"],
    "large_flow_days": ["customer_id", "flow_date"],
    "daily_customer_counts": ["day"],
    "returns_by_segment": ["segment", "region"],
    "top_returns": ["rank"],
    "segment_flow_trends": ["segment", "month"],
    "segment_time_weighted_returns": ["segment", "month"],
    "monthly_statements": ["customer_id", "month"],
    "account_period_coverage": ["account_no", "month"],
    "annual_income_statements": ["customer_id", "year", "currency"],
    "return_contributions": ["customer_id", "account"],
    "allocation_changes": ["customer_id", "balance_date", "holding"],
    "average_daily_balances": ["customer_id", "quarter"],
    "currency_mismatch_lines": ["feed", "file_id", "line_no"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, tables_dir, name):
    job = getattr(jobs, name)
    result = job(spark, tables_dir)
    spark_rows = [r.asDict() for r in result.collect()]
    columns, sql_rows = duckdb_rows(tables_dir, STATEMENTS[name])
    assert set(columns) == set(result.columns), (columns, result.columns)
    assert_same_rows(result.columns, spark_rows, sql_rows, KEYS.get(name, ["customer_id"]))
