import datetime as dt
import os
import tempfile

from feedrows import FEED_SCHEMA
from golden import BALANCE_LINES, FLOW_LINES

from perfledger.operators import summaries
from perfledger.sources import feeds
from perfledger.streaming import feeds as streams

# Made-up balance lines arriving in two deliveries; the second moves both
# period ends, adds to an end date and back-dates a line before the start.
FIRST = BALANCE_LINES[:12]
SECOND = BALANCE_LINES[12:] + [
    "c01,a,x,2023-12-20,x,50",
    "c01,c,x,2024-01-09,x,7",
    "c02,a,x,2024-02-01,x,900",
    "c02,a,x,2024-01-05,x,1",
    "bad line",
]


def _write(spark, path, lines, day):
    rows = [(day, i + 1, dt.datetime(2024, 3, day), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(1).write.parquet(path)


def test_stream_periods_survive_restart_and_match_batch(spark):
    work = tempfile.mkdtemp(prefix="perfledger-stream-")
    table = streams.UpsertTable(spark, os.path.join(work, "periods"), ["customer_id"])
    for day, lines in ((1, FIRST), (2, SECOND)):
        _write(spark, os.path.join(work, "source", f"part-{day}"), lines, day)
        source = streams.feed_stream(spark, os.path.join(work, "source", "part-*", "*.parquet"))
        streams.start_balance_periods(source, table, os.path.join(work, "ckpt")).awaitTermination()
    all_lines = spark.read.parquet(os.path.join(work, "source", "part-*"))
    expected = summaries.balance_periods(summaries.daily_balances(feeds.valid_balances(all_lines)))
    got = {r.customer_id: tuple(r) for r in table.current().collect()}
    want = {r.customer_id: tuple(r) for r in expected.collect()}
    assert got == want
    assert got["c01"] == ("c01", dt.date(2023, 12, 20), 50.0, dt.date(2024, 1, 9), 1307.0, 20)


def test_upsert_table_keeps_latest_row_per_key(spark):
    table = streams.UpsertTable(spark, os.path.join(tempfile.mkdtemp(), "t"), ["k"])
    table.write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), 0)
    table.write_batch(spark.createDataFrame([("a", 5.0)], "k string, v double"), 1)
    table.write_batch(spark.createDataFrame([("a", 5.0)], "k string, v double"), 1)
    assert sorted(map(tuple, table.current().collect())) == [("a", 5.0), ("b", 2.0)]


def test_compaction_keeps_latest_rows(spark):
    table = streams.UpsertTable(spark, os.path.join(tempfile.mkdtemp(), "t"), ["k"])
    table.write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), 0)
    table.write_batch(spark.createDataFrame([("a", 5.0)], "k string, v double"), 1)
    table.compact(1)
    table.write_batch(spark.createDataFrame([("b", 7.0), ("c", 1.0)], "k string, v double"), 2)
    assert sorted(map(tuple, table.current().collect())) == [("a", 5.0), ("b", 7.0), ("c", 1.0)]
    assert table.history().count() == 4


def test_daily_flow_stream_quarantines_invalid_lines_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="perfledger-stream-")
    table = streams.UpsertTable(spark, os.path.join(work, "flows"), ["customer_id", "flow_date"])
    quarantine = streams.AppendTable(spark, os.path.join(work, "quarantine"))
    # Made-up malformed lines, one in each delivery.
    for day, lines in ((1, ["c98,a,2024-01-02,x,x,n/a", *FLOW_LINES]), (2, [*FLOW_LINES[:3], None])):
        _write(spark, os.path.join(work, "source", f"part-{day}"), lines, day)
        source = streams.feed_stream(spark, os.path.join(work, "source", "part-*", "*.parquet"))
        for query in streams.start_daily_flows(source, table, quarantine, os.path.join(work, "ckpt")):
            query.awaitTermination()
    rejected = quarantine.current().select("file_id", "line_no", "reason", "line").collect()
    assert sorted(map(tuple, rejected)) == [(1, 1, "bad_amount", "c98,a,2024-01-02,x,x,n/a"), (2, 4, "null_line", None)]
    everything = spark.read.parquet(os.path.join(work, "source", "part-*"))
    expected = summaries.daily_flows(feeds.valid_flows(everything)).collect()
    assert {tuple(r)[:2]: r.cash_flow for r in table.current().collect()} == {tuple(r)[:2]: r.cash_flow for r in expected}


def _many_small_files(spark, work):
    """The made-up lines of both feeds, each in six files, as streams."""
    found = []
    for name, lines in (("balances", FIRST + SECOND), ("flows", FLOW_LINES)):
        rows = [(1, i + 1, dt.datetime(2024, 1, 12), line) for i, line in enumerate(lines)]
        path = os.path.join(work, name)
        spark.createDataFrame(rows, FEED_SCHEMA).repartition(6).write.parquet(path)
        found.append(streams.feed_stream(spark, os.path.join(path, "*.parquet")))
    return found


def _batches(*tables):
    return [sorted(n for n in os.listdir(table.path) if n.startswith("batch_id=")) for table in tables]


def test_small_files_of_a_feed_are_one_batch_of_periods(spark):
    work = tempfile.mkdtemp(prefix="perfledger-stream-")
    balances, _ = _many_small_files(spark, work)
    table = streams.UpsertTable(spark, os.path.join(work, "periods"), ["customer_id"])
    streams.start_balance_periods(balances, table, os.path.join(work, "ckpt")).awaitTermination()
    assert _batches(table) == [["batch_id=0"]]
    assert not os.path.exists(os.path.join(work, "ckpt", "state"))


def test_small_files_of_both_feeds_are_one_batch_of_the_report(spark):
    work = tempfile.mkdtemp(prefix="perfledger-stream-")
    daily = streams.UpsertTable(spark, os.path.join(work, "daily"), ["feed", "customer_id", "day"])
    report = streams.UpsertTable(spark, os.path.join(work, "report"), ["customer_id"])
    quarantine = streams.AppendTable(spark, os.path.join(work, "quarantine"))
    for query in streams.start_returns(*_many_small_files(spark, work), daily, report, quarantine, os.path.join(work, "ckpt")):
        query.awaitTermination()
    assert _batches(daily, report) == [["batch_id=0"]] * 2
    assert not os.path.exists(os.path.join(work, "ckpt", "report", "state"))


def test_rejected_and_late_lines_come_from_the_pass_that_sums(spark):
    work = tempfile.mkdtemp(prefix="perfledger-stream-")
    balances, flows = _many_small_files(spark, work)
    days = ["customer_id", "flow_date"]
    tables = {
        name: streams.UpsertTable(spark, os.path.join(work, name), keys)
        for name, keys in (("sums", ["feed", "customer_id", "day"]), ("report", ["customer_id"]), ("daily", days), ("on-time", days))
    }
    bad, bad_flows, late = (streams.AppendTable(spark, os.path.join(work, name)) for name in ("bad", "bad-flows", "late"))
    started = [
        streams.start_returns(balances, flows, tables["sums"], tables["report"], bad, os.path.join(work, "ckpt", "returns")),
        streams.start_daily_flows(flows, tables["daily"], bad_flows, os.path.join(work, "ckpt", "daily")),
        streams.start_on_time_daily_flows(flows, tables["on-time"], late, os.path.join(work, "ckpt", "on-time")),
    ]
    for queries in started:
        assert len(queries) == 1
        queries[0].awaitTermination()
    lines = [r.line for r in bad.current().filter("feed = 'balance'").collect()]
    assert "bad line" in lines and set(lines) <= set(FIRST + SECOND)
    everything = feeds.valid_flows(spark.read.parquet(os.path.join(work, "flows")), extra=("file_id", "line_no", "loaded_at"))
    expected = everything.filter("loaded_at >= flow_date + INTERVAL 8 DAYS").select("file_id", "line_no", "loaded_at", "customer_id", "flow_date", "amount")
    assert sorted(map(tuple, late.current().collect())) == sorted(map(tuple, expected.collect()))


def test_small_files_of_both_feeds_are_checked_in_one_batch(spark):
    work = tempfile.mkdtemp(prefix="perfledger-stream-")
    tables = [streams.AppendTable(spark, os.path.join(work, name)) for name in ("good-balances", "good-flows", "bad")]
    streams.start_line_check(*_many_small_files(spark, work), *tables, os.path.join(work, "ckpt")).awaitTermination()
    assert _batches(*tables) == [["batch_id=0"]] * 3


def test_flow_sums_need_no_state_beside_their_tables(spark):
    work = tempfile.mkdtemp(prefix="perfledger-stream-")
    _, flows = _many_small_files(spark, work)
    days = ["customer_id", "flow_date"]
    totals, daily, on_time = (
        streams.UpsertTable(spark, os.path.join(work, name), keys)
        for name, keys in (("totals", ["customer_id"]), ("daily", days), ("on-time", days))
    )
    side = [streams.AppendTable(spark, os.path.join(work, name)) for name in ("quarantine", "late")]
    queries = [
        streams.start_flow_totals(flows, totals, os.path.join(work, "ckpt", "totals")),
        *streams.start_daily_flows(flows, daily, side[0], os.path.join(work, "ckpt", "flows")),
        *streams.start_on_time_daily_flows(flows, on_time, side[1], os.path.join(work, "ckpt", "on-time")),
    ]
    for query in queries:
        query.awaitTermination()
    assert _batches(totals, daily, on_time) == [["batch_id=0"]] * 3
    assert not [path for path, _, _ in os.walk(os.path.join(work, "ckpt")) if os.path.basename(path) == "state"]


def test_added_batches_sum_up_and_can_be_replayed(spark):
    table = streams.UpsertTable(spark, os.path.join(tempfile.mkdtemp(), "t"), ["k"])
    schema = "k string, v double, n long"
    table.add_batch(spark.createDataFrame([("a", 1.0, 1), ("b", None, 2), (None, 4.0, 1)], schema), 0)
    for _ in range(2):
        table.add_batch(spark.createDataFrame([("a", None, 5), ("b", 2.5, 1), (None, 1.0, 1)], schema), 1)
        table.compact(1)
    table.add_batch(spark.createDataFrame([("a", 2.0, 1)], schema), 2)
    assert {tuple(r) for r in table.current().collect()} == {("a", 3.0, 7), ("b", 2.5, 3), (None, 5.0, 2)}
    assert [tuple(r) for r in table.batch(2).select("k", "v", "n").collect()] == [("a", 3.0, 7)]


def test_an_added_batch_does_not_read_the_earlier_ones(spark):
    table = streams.UpsertTable(spark, os.path.join(tempfile.mkdtemp(), "t"), ["k"])
    table.add_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), 0)
    os.rename(f"{table.path}/batch_id=0", f"{table.path}/away")
    os.makedirs(f"{table.path}/batch_id=0")  # reading this folder would fail
    table.add_batch(spark.createDataFrame([("a", 5.0)], "k string, v double"), 1)
    os.rmdir(f"{table.path}/batch_id=0")
    os.rename(f"{table.path}/away", f"{table.path}/batch_id=0")
    assert sorted(map(tuple, table.current().collect())) == [("a", 6.0), ("b", 2.0)]
    assert [tuple(r) for r in table.batch(1).collect()] == [("a", 6.0)]
