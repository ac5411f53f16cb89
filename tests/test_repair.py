"""Repaired deliveries on a few hand-made feed rows."""

import datetime as dt
import os
import tempfile

from feedrows import FEED_SCHEMA
from pyspark.sql import functions as F

from perfledger.functions.lines import FLOW_LAYOUT, separated_amount, tokens
from perfledger.operators import statements
from perfledger.plans import repair

FILES_SCHEMA = "file_id long, kind string, file_name string, source_system string, business_date date, delivered_at timestamp_ntz"


def _day(n):
    return dt.datetime(2024, 2, n)


def _files(spark, rows):
    return spark.createDataFrame([(i, kind, name, "S", None, _day(n)) for i, kind, name, n in rows], FILES_SCHEMA)


def _feed(spark, rows):
    return spark.createDataFrame([(i, n, _day(1), line) for i, n, line in rows], FEED_SCHEMA)


# Made-up lines: file 2 replaces file 1, file 3 has no rows, row (2, 1) was loaded twice, file 9 is unknown.
FILES = [(1, "balance", "b.csv", 1), (2, "balance", "b.csv", 2), (3, "balance", "b.csv", 3), (4, "flow", "b.csv", 4), (5, "flow", "f.csv", 4)]
BALANCES = [
    (1, 1, "c1,a,x,2024-01-01,USD,999"),
    (2, 1, "c1,a,x,2024-01-01,USD,1,000.00"),
    (2, 1, "c1,a,x,2024-01-01,USD,1,000.00"),
    (2, 2, ' "C1" ,a,x,2024-01-09,USD,1300'),
    (2, 3, "C1,a,x,2024-01-09,USD"),
    (9, 1, "C1,b,x,2024-01-09,USD,1,234,567.25,free text"),
    (None, None, "C2,b,x,2024-01-09,USD,5"),
    (None, None, "C2,b,x,2024-01-09,USD,5"),
]
FLOWS = [(4, 1, "c1,a,2024-01-05,DEP,USD,200"), (5, 1, "C1,a,2024-01-05,DEP,USD,200")]


def test_repairs_by_hand(spark):
    root = os.path.join(tempfile.mkdtemp(), "out")
    report = repair.repaired_returns(spark, _feed(spark, BALANCES), _feed(spark, FLOWS), _files(spark, FILES), root)
    found = {r["customer_id"]: (r["beginning_balance"], r["ending_balance"], r["flow_sum"]) for r in report.collect()}
    assert found == {"C1": (1000.0, 1300.0 + 1234567.25, 400.0), "C2": (10.0, 10.0, 0.0)}
    repairs = spark.read.parquet(f"{root}/repairs").select("feed", "file_id", "line_no", "outcome", "reason").collect()
    assert sorted(map(tuple, repairs)) == [
        ("balance", 1, 1, "dropped", "file_sent_again"),
        ("balance", 2, 1, "changed", "customer_spelling,thousands_separator"),
        ("balance", 2, 1, "dropped", "row_loaded_again"),
        ("balance", 2, 2, "changed", "customer_spelling"),
        ("balance", 9, 1, "changed", "thousands_separator"),
        ("flow", 4, 1, "changed", "customer_spelling"),
    ]
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert [(r["file_id"], r["line_no"], r["reason"], r["line"]) for r in rejects] == [(2, 3, "too_few_fields", BALANCES[4][2])]


def test_sending_a_file_again_changes_nothing(spark):
    work = tempfile.mkdtemp()
    flows = _feed(spark, FLOWS)
    before = repair.repaired_returns(spark, _feed(spark, BALANCES), flows, _files(spark, FILES), f"{work}/a").collect()
    again = [(7, n, line) for i, n, line in BALANCES if i == 2]
    files = [*FILES, (7, "balance", "b.csv", 8)]
    after = repair.repaired_returns(spark, _feed(spark, BALANCES + again), flows, _files(spark, files), f"{work}/b").collect()
    assert sorted(before) == sorted(after)


def test_amounts_go_on_after_thousands_separators(spark):
    cases = {
        "1,234.56": 1234.56,
        "-28,200.00": -28200.0,
        " +1 ,234,567": 1234567.0,
        "12,345,6789": 12345.0,
        "1,234.5,678": 1234.5,
        "1,23": 1.0,
        "1,abc": 1.0,
        "1234,567": None,
        "7": None,
    }
    rows = spark.createDataFrame([(f"c,a,x,2024-01-01,USD,{text}", text) for text in cases], "line string, text string")
    found = rows.select("text", separated_amount(tokens(F.col("line")), 6).alias("amount")).collect()
    assert {r["text"]: r["amount"] for r in found} == cases


def test_income_is_the_same_after_a_file_was_sent_again(spark):
    """Made-up income lines: a reversal, another currency, other types, the same file twice."""
    lines = ["c1,a,2024-03-01,DIV,USD,1,500.00", "C1,a,2024-04-01,TAX,USD,-5", "C1,a,2024-04-01,TAX,USD,5", "C1,a,2024-05-01,DEP,USD,9", "C1,a,2024-05-01,fee,USD,9", "C1,a,2025-01-01,FEE,EUR,-2", "C1,a,broken,FEE,EUR,-2"]
    once = [(1, n, line) for n, line in enumerate(lines)]
    files = [(1, "flow", "f.csv", 1), (2, "flow", "f.csv", 2)]
    for rows in (once, [*once, *((2, n, line) for _, n, line in once)]):
        repaired = repair.repaired_lines(_feed(spark, rows), _files(spark, files), FLOW_LAYOUT, {"flow_type": 4, "currency": 5})
        found = statements.income_statements(repair.counted_lines(repaired)).orderBy("year").collect()
        assert [tuple(r) for r in found] == [("C1", 2024, "USD", 1500.0, 0.0, 0.0, 0.0, 3), ("C1", 2025, "EUR", 0.0, 0.0, 0.0, -2.0, 1)]
