"""The summary store against full reports over the files that count."""

import datetime as dt
import os
import tempfile

import pytest
from feedrows import FEED_SCHEMA
from frames import assert_same_rows

from perfledger import jobs
from perfledger.operators import returns, summaries
from perfledger.plans import incremental
from perfledger.plans.store import SummaryStore, largest_file, loaded_between
from perfledger.sources import feeds

KEYS = {"daily_balances": ["customer_id", "balance_date"], "daily_flows": ["customer_id", "flow_date"], "report": ["customer_id"]}


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _assert_store_equals(store, balance_feed, flow_feed):
    daily_balances = summaries.daily_balances(feeds.valid_balances(balance_feed))
    daily_flows = summaries.daily_flows(feeds.valid_flows(flow_feed))
    report = returns.portfolio_returns(summaries.balance_periods(daily_balances), daily_flows, method=returns.COMPAT)
    for name, full in (("daily_balances", daily_balances), ("daily_flows", daily_flows), ("report", report)):
        assert_same_rows(full.columns, _rows(store.table(name)), _rows(full), KEYS[name])


def _feed(spark, rows):
    return spark.createDataFrame([(i, n, dt.datetime(2024, 1, i or 1), line) for i, n, line in rows], FEED_SCHEMA)


# Made-up lines.  File 3 alone has c1's last date and all of c3; rows without a file id count as one file.
BALANCES = [
    (1, 1, "c1,a,x,2024-01-01,USD,100.1"),
    (1, 2, "c2,a,x,2024-01-01,USD,50"),
    (3, 1, "c1,a,x,2024-01-09,USD,120"),
    (3, 2, "c1,a,x,2024-01-01,USD,0.2"),
    (3, 3, "c3,a,x,2024-01-01,USD,7"),
    (None, 1, "c2,a,x,2024-01-05,USD,60"),
    (3, 4, "broken"),
]
FLOWS = [(2, 1, "c1,a,2024-01-05,DEP,USD,10"), (4, 1, "c1,a,2024-01-05,WDR,USD,-10"), (4, 2, "c4,a,2024-01-05,DEP,USD,3")]


@pytest.fixture
def root():
    return os.path.join(tempfile.mkdtemp(), "store")


def test_withdrawn_files_leave_no_trace_and_may_come_again(spark, root):
    balances, flows = _feed(spark, BALANCES), _feed(spark, FLOWS)
    store = SummaryStore(spark, root, buckets=3)
    assert store.apply(balances, flows) == 1
    _assert_store_equals(store, balances, flows)
    assert store.withdraw([3, 4, 99]) == 2
    _assert_store_equals(store, balances.filter("file_id is null or file_id <> 3"), flows.filter("file_id <> 4"))
    assert {r["customer_id"]: r["ending_date"] for r in store.table("report").collect()} == {"c1": dt.date(2024, 1, 1), "c2": dt.date(2024, 1, 5)}
    assert store.withdraw([3]) == 2  # a second withdrawal changes nothing
    assert store.apply(balances, flows) == 3
    _assert_store_equals(store, balances, flows)
    assert store.apply(balances, flows) == 3  # nor does a repeated delivery
    assert store.table("report", 1).count() == store.table("report").count() == 4


def test_parts_of_untouched_customers_stay(spark, root):
    store = SummaryStore(spark, root, buckets=8, merge_parts=2)
    lines = [(i, 1, f"c{i},a,x,2024-01-01,USD,{i}") for i in range(1, 7)]
    none = _feed(spark, [(1, 1, None)]).limit(0)
    for i in range(6):
        store.apply(_feed(spark, lines[i : i + 1]), none)
    _assert_store_equals(store, _feed(spark, lines), none)
    held = store._parts(6)
    assert all(len(v) == 1 for (name, _), v in held.items() if name == "report" and v)
    assert len({v[0] for (name, _), v in held.items() if name == "report" and v}) > 1


def test_batches_in_delivery_order_equal_one_build(spark, root, data_root):
    tables = os.path.join(data_root, "sf0.001")
    balances, flows = (feeds.load_table(spark, tables, name) for name in ("balance_feed", "flow_feed"))
    cuts = incremental.delivery_cuts(feeds.load_table(spark, tables, "feed_files"), [0.5, 0.9])
    store = SummaryStore(spark, root, merge_parts=2)
    for start, end in ((None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)):
        store.apply(*(loaded_between(feed, start, end) for feed in (balances, flows)))
    assert store.current_version() == 3
    _assert_store_equals(store, balances, flows)


def test_stopped_change_is_ignored_and_redone(spark, root):
    balances, flows = _feed(spark, BALANCES), _feed(spark, FLOWS)
    store = SummaryStore(spark, root, buckets=3)
    store.apply(balances.filter("file_id = 1"), flows.filter("file_id = 2"))
    # A change that stopped after writing one of its tables.
    spark.range(1).write.parquet(f"{root}/report/v=2")
    assert store.current_version() == 1
    assert store.apply(balances, flows) == 3
    _assert_store_equals(store, balances, flows)


def test_default_withdrawal_takes_the_largest_files(spark, data_root):
    tables = os.path.join(data_root, "odd")
    balances, flows = (feeds.load_table(spark, tables, name) for name in ("balance_feed", "flow_feed"))
    largest = [largest_file(feed) for feed in (balances, flows)]
    daily = summaries.daily_balances(feeds.valid_balances(balances.filter(~(balances.file_id.eqNullSafe(largest[0])))))
    rest = summaries.daily_flows(feeds.valid_flows(flows.filter(~(flows.file_id.eqNullSafe(largest[1])))))
    expected = returns.portfolio_returns(summaries.balance_periods(daily), rest, method=returns.COMPAT)
    assert_same_rows(expected.columns, _rows(jobs.withdraw_deliveries(spark, tables)), _rows(expected), ["customer_id"])
