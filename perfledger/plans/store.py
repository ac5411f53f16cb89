"""Daily tables and the return report, kept current as files are delivered and withdrawn.

The store remembers what each delivered file added to each customer's days.  A
delivery adds such entries and a withdrawal stops those of its files from
counting.  Either way the days and the report rows of the customers involved are
made anew from their entries, so a date can disappear, a period can shrink, and
no remainder of a subtraction is left.  All other rows are carried over.

Every table is laid out by customer, in a fixed number of buckets:

    <root>/<table>/v=<version>/bucket=<bucket>/

A change reads and writes only the buckets of its customers.  ``parts`` says for
each table and bucket which versions hold it, and ``files`` which files count;
they are written last, so a change that stops midway is never read, and applying
it again takes the next version number.  Entries are only added to; a bucket of
entries in many parts is merged into one along with a later change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfledger.functions.lines import BALANCE_LAYOUT, FLOW_LAYOUT, LineLayout
from perfledger.operators import returns, summaries
from perfledger.session import list_names, path_exists, remove_own_path
from perfledger.sources import feeds

ENTRIES = {"balance_entries": BALANCE_LAYOUT, "flow_entries": FLOW_LAYOUT}
REPORT = "report"
_ENTRY = "file_id bigint, applied int, customer_id string, {day} date, amount double"
SCHEMAS = {
    "balance_entries": _ENTRY.format(day="balance_date"),
    "flow_entries": _ENTRY.format(day="flow_date"),
    "daily_balances": "customer_id string, balance_date date, balance double",
    "daily_flows": "customer_id string, flow_date date, cash_flow double",
    REPORT: "customer_id string, beginning_date date, beginning_balance double, ending_date date, ending_balance double, "
    "flow_sum double, gain_or_loss double, average_capital double, portfolio_return double",
    "files": "file_id bigint, applied int, withdrawn int",
    "parts": "name string, bucket int, v int",
}


def loaded_between(feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Feed rows loaded in [start, end), by a filter that reaches the scan; without ``start``, rows without a time too."""

    def moment(value: dt.datetime) -> Column:
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

    loaded = F.col("loaded_at")
    if end is not None:
        feed = feed.filter((loaded < moment(end)) | loaded.isNull() if start is None else loaded < moment(end))
    return feed if start is None else feed.filter(loaded >= moment(start))


def largest_file(feed: DataFrame) -> int | None:
    """The id of the file with the most rows; of several, the smallest id."""
    sizes = feed.filter(F.col("file_id").isNotNull()).groupBy("file_id").count()
    row = sizes.orderBy(F.desc("count"), "file_id").first()
    return row and row["file_id"]


def _of_files(rows: DataFrame, files: DataFrame, how: str, *more: str) -> DataFrame:
    """Rows that have (``left_semi``) or lack (``left_anti``) a row in ``files``; rows without a file id are one file."""
    same = rows["file_id"].eqNullSafe(files["file_id"])
    for column in more:
        same = same & (rows[column] == files[column])
    return rows.join(files, same, how)


class SummaryStore:
    """Versioned tables under ``root``; see the module's description."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, merge_parts: int = 10):
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets, self.merge_parts = buckets, merge_parts

    # --- reading ---

    def _versions(self, name: str) -> list[int]:
        return sorted(int(n[2:]) for n in list_names(self.spark, f"{self.root}/{name}") if n.startswith("v="))

    def current_version(self) -> int:
        """The newest complete version, 0 for an empty store."""
        done = [v for v in self._versions("files") if path_exists(self.spark, f"{self.root}/files/v={v}/_SUCCESS")]
        return max(done, default=0)

    def files(self, version: int | None = None) -> DataFrame:
        """Each file with the version that applied it and the one that withdrew it, if any."""
        version = self.current_version() if version is None else version
        if not version:
            return self.spark.createDataFrame([], SCHEMAS["files"])
        return self.spark.read.schema(SCHEMAS["files"]).parquet(f"{self.root}/files/v={version}")

    def _parts(self, version: int) -> dict[tuple[str, int], list[int]]:
        """The versions that hold each table's buckets: a few numbers for each bucket."""
        parts: dict[tuple[str, int], list[int]] = {}
        if version:
            for row in self.spark.read.schema(SCHEMAS["parts"]).parquet(f"{self.root}/parts/v={version}").collect():
                parts.setdefault((row["name"], row["bucket"]), []).append(row["v"])
        return parts

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of a version, the newest by default."""
        version = self.current_version() if version is None else version
        return self._read(name, self._parts(version)).drop("bucket")

    def _read(self, name: str, parts: dict[tuple[str, int], list[int]], buckets: set[int] | None = None) -> DataFrame:
        paths = [
            f"{self.root}/{name}/v={v}/bucket={bucket}"
            for (table, bucket), versions in parts.items()
            if table == name and (buckets is None or bucket in buckets)
            for v in versions
        ]
        schema = SCHEMAS[name] + ", bucket int"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, v int").option("basePath", f"{self.root}/{name}").parquet(*paths).drop("v")

    # --- changing ---

    def apply(self, balance_feed: DataFrame, flow_feed: DataFrame) -> int:
        """Adds the valid lines of all files in the given rows that do not count yet; returns the new version.

        A file that was withdrawn may come again.  If all files count already,
        nothing changes.
        """
        version = self.current_version()
        counting = self.files(version).filter(F.col("withdrawn").isNull())
        ids = balance_feed.select("file_id").unionByName(flow_feed.select("file_id")).distinct()
        new = _of_files(ids, counting, "left_anti")
        if new.isEmpty():
            return version
        number = self._next()
        added = {
            name: self._entries(_of_files(feed, counting, "left_anti"), layout, number)
            for (name, layout), feed in zip(ENTRIES.items(), (balance_feed, flow_feed))
        }
        logged = self.files(version).unionByName(
            new.select("file_id", F.lit(number).alias("applied"), F.lit(None).cast("int").alias("withdrawn"))
        )
        return self._change(number, version, added, logged, F.col("applied") == number)

    def withdraw(self, file_ids: list[int]) -> int:
        """Takes the lines of files back out; returns the new version.

        Files that do not count, or were withdrawn before, are passed over.
        """
        version = self.current_version()
        going = F.col("file_id").isin(file_ids) & F.col("withdrawn").isNull()
        if self.files(version).filter(going).isEmpty():
            return version
        number = self._next()
        logged = self.files(version).withColumn("withdrawn", F.when(going, F.lit(number)).otherwise(F.col("withdrawn")))
        return self._change(number, version, {}, logged, F.col("file_id").isin(file_ids))

    def _next(self) -> int:
        return max((v for name in SCHEMAS for v in self._versions(name)), default=0) + 1

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")

    def _entries(self, feed: DataFrame, layout: LineLayout, number: int) -> DataFrame:
        records = feeds.valid_records(feed, layout, extra=("file_id",))
        sums = records.groupBy("file_id", "customer_id", layout.date_column).agg(F.sum("amount").alias("amount"))
        return sums.select("file_id", F.lit(number).alias("applied"), "customer_id", layout.date_column, "amount", self._bucket().alias("bucket"))

    def _write(self, name: str, number: int, rows: DataFrame) -> set[int]:
        """Writes buckets of a table, large ones in several files, and returns those that have rows."""
        target = f"{self.root}/{name}/v={number}"
        rows.hint("rebalance", F.col("bucket")).write.mode("errorifexists").partitionBy("bucket").parquet(target)
        return {int(n.split("=")[1]) for n in list_names(self.spark, target) if n.startswith("bucket=")}

    def _change(self, number: int, version: int, added: dict[str, DataFrame], logged: DataFrame, involved: Column) -> int:
        """Writes version ``number``: ``added`` entries, and all rows of the customers with ``involved`` entries anew."""
        logged.write.mode("errorifexists").parquet(f"{self.root}/pending/v={number}")
        logged = self.spark.read.schema(SCHEMAS["files"]).parquet(f"{self.root}/pending/v={number}")
        counting = logged.filter(F.col("withdrawn").isNull())
        parts = self._parts(version)
        for name, entries in added.items():
            split = {bucket for (table, bucket), held in parts.items() if table == name and len(held) >= self.merge_parts}
            if split:
                merged = _of_files(self._read(name, parts, split), counting, "left_semi", "applied")
                entries = entries.unionByName(merged)
            written = self._write(name, number, entries)
            for bucket in written | split:
                kept = [] if bucket in split else parts.get((name, bucket), [])
                parts[name, bucket] = kept + [number] * (bucket in written)

        touched = None
        for name in ENTRIES:
            customers = self._read(name, parts).filter(involved).select("customer_id", "bucket")
            touched = customers if touched is None else touched.unionByName(customers)
        touched.distinct().write.mode("errorifexists").parquet(f"{self.root}/touched/v={number}")
        touched = self.spark.read.schema("customer_id string, bucket int").parquet(f"{self.root}/touched/v={number}")
        buckets = {row["bucket"] for row in touched.select("bucket").distinct().collect()}

        def again(name: str) -> DataFrame:
            rows = self._read(name, parts, buckets).join(touched.select("customer_id"), "customer_id", "left_semi")
            return _of_files(rows, counting, "left_semi", "applied")

        def replace(name: str, fresh: DataFrame) -> DataFrame:
            others = self._read(name, parts, buckets).join(touched.select("customer_id"), "customer_id", "left_anti")
            written = self._write(name, number, others.unionByName(fresh.withColumn("bucket", self._bucket())))
            for bucket in buckets:
                parts[name, bucket] = [number] * (bucket in written)
            return self._read(name, parts, buckets).join(touched.select("customer_id"), "customer_id", "left_semi").drop("bucket")

        daily_balances = replace("daily_balances", summaries.daily_balances(again("balance_entries")))
        daily_flows = replace("daily_flows", summaries.daily_flows(again("flow_entries")))
        periods = summaries.balance_periods(daily_balances)
        replace(REPORT, returns.portfolio_returns(periods, daily_flows, method=returns.COMPAT))

        rows = [(name, bucket, v) for (name, bucket), held in parts.items() for v in held]
        self.spark.createDataFrame(rows, SCHEMAS["parts"]).coalesce(1).write.parquet(f"{self.root}/parts/v={number}")
        logged.write.parquet(f"{self.root}/files/v={number}")
        for name in ("pending", "touched"):  # of use to this change only
            remove_own_path(self.spark, f"{self.root}/{name}/v={number}")
        return number
