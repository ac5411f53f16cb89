import datetime as dt
import os

import pytest
from frames import assert_same_rows, same_value

from perfledger import jobs
from perfledger.plans import incremental

REPORT = jobs.returns.REPORT_MEASURES


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_as_of_after_last_load_equals_report(spark, tables):
    late = jobs.returns_as_of_delivery(spark, tables, dt.datetime(2100, 1, 1))
    full = jobs.portfolio_returns(spark, tables)
    assert_same_rows(full.columns, _rows(late), _rows(full), ["customer_id"])


def test_report_changes_matches_two_reports_compared_by_hand(spark, tables):
    a_at, b_at = dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)
    a = {r["customer_id"]: r for r in _rows(jobs.returns_as_of_delivery(spark, tables, a_at))}
    b = {r["customer_id"]: r for r in _rows(jobs.returns_as_of_delivery(spark, tables, b_at))}
    expected = {}
    for c in set(a) | set(b):
        if c not in b:
            expected[c] = "removed"
        elif c not in a:
            expected[c] = "added"
        elif any(not same_value(a[c][k], b[c][k], abs_tol=0.0) for k in REPORT):
            expected[c] = "restated"
    got = {r["customer_id"]: r["change"] for r in _rows(jobs.report_changes(spark, tables, a_at, b_at))}
    assert got == expected


@pytest.mark.parametrize(
    "old,new,changed",
    [(1.0, 1.0 + 1e-12, False), (1.0, 1.1, True), (float("inf"), 5.0, True), (float("nan"), 5.0, True), (5.0, float("nan"), True)]
    + [(float("inf"), float("-inf"), True), (float("inf"), float("inf"), False), (float("nan"), float("nan"), False), (None, 1.0, True), (None, None, False)],
)
def test_report_values_differ_beyond_the_tolerance(spark, old, new, changed):
    row = spark.createDataFrame([(old, new)], "a double, b double")
    assert row.select(incremental._changed(row["a"], row["b"], "double")).first()[0] is changed


def test_moments_do_not_depend_on_the_session_zone(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = spark.range(1).select(incremental._moment(dt.datetime(2025, 1, 1)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == "2025-01-01 00:00:00"
