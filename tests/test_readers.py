import datetime as dt

import pytest
from feedrows import feed_frame
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from perfledger.sources import feeds

D = dt.date(2024, 1, 1)

# Made-up balance lines, some deliberately malformed, each with what the strict reader gives for it.
GOOD = [
    ("c1,,a,x,2024-01-01,x,5", ("c1", D, 5.0)),
    ('"c1",a,x,2024-01-01,x,5', ('"c1"', D, 5.0)),
    ("c1 ,a,x,2024-01-01,x, 1e3", ("c1 ", D, 1000.0)),
    ("c1,a,x,2024-01-01,x,1,000.50", ("c1", D, 1.0)),
    ("c\t1,a,x,2024-01-01,x,5", ("c\t1", D, 5.0)),
    ("c1,a,x,2024-01-01,x,1.250000E+07", ("c1", D, 12500000.0)),
    ("c1,a,x,2024-01-01,x,-25.10", ("c1", D, -25.1)),
]
BAD = [
    ("c1,,x,2024-01-01,x,5", "too_few_fields"),
    ("", "too_few_fields"),
    ("customer,a,b,date,c,amount", "bad_date"),
    ("c1,a,x,2024-01-01,x,abc", "bad_amount"),
    ("c1,a,x,2024-01-01,x,12.3.4", "bad_amount"),
    ("c1,a,x,2023-2-3,x,5", "bad_date"),
    ("c1,a,x,2023-02-30,x,5", "bad_date"),
    ("c1,a,x,20240331,x,5", "bad_date"),
    ("c1,a,x,2024/03/31,x,5", "bad_date"),
    ("c1,a,x,2024-03-31T10:00,x,5", "bad_date"),
    (None, "null_line"),
]


@pytest.mark.parametrize("line,expected", GOOD)
def test_strict_reader_accepts(spark, line, expected):
    rows = feeds.read_balances(feed_frame(spark, [line])).collect()
    assert [tuple(r) for r in rows] == [expected]


@pytest.mark.parametrize("line,reason", BAD)
def test_strict_reader_fails_and_check_names_reason(spark, line, reason):
    feed = feed_frame(spark, [line])
    with pytest.raises(PySparkException):
        feeds.read_balances(feed).collect()
    with pytest.raises(PySparkException):
        feeds.read_balances(feed).count()
    checked = feeds.check_balance_lines(feed).collect()
    assert len(checked) == 1
    assert checked[0].reason == reason and checked[0].valid is False
    assert checked[0].customer_id is None and checked[0].amount is None


def test_flow_layout_takes_date_from_third_token(spark):
    feed = feed_frame(spark, ["CU1,AC1,2024-05-02,DEP,USD, 100.5 ", "CU1,AC1,DEP,2024-05-02,USD,100"])
    rows = feeds.check_flow_lines(feed).orderBy("line_no").collect()
    assert (rows[0].customer_id, rows[0].flow_date, rows[0].amount) == ("CU1", dt.date(2024, 5, 2), 100.5)
    assert rows[1].reason == "bad_date"


def test_valid_rows_equal_strict_read_of_valid_lines(spark):
    lines = [line for line, _ in GOOD] + [line for line, _ in BAD]
    feed = feed_frame(spark, lines)
    lenient = sorted(tuple(r) for r in feeds.valid_balances(feed).collect())
    only_good = feed_frame(spark, [line for line, _ in GOOD])
    strict = sorted(tuple(r) for r in feeds.read_balances(only_good).collect())
    assert lenient == strict


def test_double_loaded_rows_each_count(spark):
    feed = feed_frame(spark, ["c1,a,x,2024-01-01,x,5"]).unionByName(feed_frame(spark, ["c1,a,x,2024-01-01,x,5"]))
    assert feeds.valid_balances(feed).agg(F.sum("amount")).first()[0] == 10.0


def test_building_a_query_starts_no_job(spark):
    feed = spark.createDataFrame([(1, 1, None, "C,A,H,2024-01-01,USD,1")], "file_id long, line_no long, loaded_at timestamp_ntz, line string")
    joined = feed.join(feed.select("file_id").distinct(), "file_id")
    spark.sparkContext.setJobGroup("readers", "readers")
    try:
        feeds.valid_balances(joined)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("readers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
