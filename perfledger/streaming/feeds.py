"""Structured Streaming jobs over the feeds.

Feed lines arrive as files of feed rows (file_id, line_no, loaded_at, line).
Every job parses lines with the same column expressions as the batch readers
and writes what a micro-batch brings to the batch's own ``batch_id=<n>`` folder
of an upsert table.  A batch that is replayed after a failure rewrites the same
folder with the same rows, so a restart from the checkpoint neither loses nor
doubles a line.  The sums live in the table alone: no executor has to hold them
in memory, and late lines always count.

An upsert table is read as one row per key across batch folders: the latest one,
or the sum of all where batches add to what was there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perfledger.functions.lines import BALANCE_LAYOUT, FLOW_LAYOUT, LineLayout
from perfledger.operators import returns, summaries
from perfledger.session import list_names, path_exists
from perfledger.sources.feeds import check_lines, checked_records, parsed_once

FEED_SCHEMA = "file_id bigint, line_no bigint, loaded_at timestamp_ntz, line string"
ON_TIME_DAYS = 8
BYTES_PER_BATCH = 512 << 20
COMPACT_EVERY = 20
ADDED = "_added"  # a column of tables whose rows add up


def feed_stream(spark: SparkSession, source: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A stream of feed rows from Parquet files appearing under ``source`` (a path or glob).

    Batches are bounded by size, so however many small files a feed is delivered in,
    the number of batches follows the amount of data.
    """
    return spark.readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)


class UpsertTable:
    """A table kept as one Parquet folder per micro-batch.

    A table is filled by ``write_batch``, where the latest row per key wins, or by
    ``add_batch``, where the rows of a key add up.  An added batch costs as much as
    the batch is large, however much the table holds already.

    ``compact`` writes the current rows into a snapshot folder; reads then take
    the newest snapshot plus the batch folders after it, so a long-running
    stream does not re-read every batch it ever wrote.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def add_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Adds ``changes``, one row of numbers per key, to the values held before the batch."""
        self.write_batch(changes.withColumn(ADDED, F.lit(True)), batch_id)

    def written(self, batch_id: int) -> DataFrame:
        """The rows as one batch wrote them."""
        return self.spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of the keys that one batch changed, as they stood after it."""
        rows = self.written(batch_id)
        if ADDED not in rows.columns:
            return rows
        current, changed = self.current(before=batch_id + 1), rows.select(*self.keys)
        return current.join(changed, reduce(Column.__and__, (current[k].eqNullSafe(changed[k]) for k in self.keys)), "left_semi")

    def _snapshot(self, before: int | None = None) -> int | None:
        done = [
            int(n.split("=", 1)[1])
            for n in list_names(self.spark, self.path)
            if n.startswith("snapshot=") and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")
        ]
        return max((n for n in done if before is None or n < before), default=None)

    def history(self, before: int | None = None) -> DataFrame | None:
        """All rows since the newest snapshot, of batches ``before`` one if given; None if there are none."""
        snapshot = self._snapshot(before)
        numbers = [int(n.split("=", 1)[1]) for n in list_names(self.spark, self.path) if n.startswith("batch_id=")]
        batches = [
            n for n in numbers if (snapshot is None or n > snapshot) and (before is None or n < before)
        ]
        paths = [f"{self.path}/snapshot={snapshot}"] if snapshot is not None else []
        frames = [self.spark.read.parquet(path) for path in paths]
        if batches:
            frames.append(
                self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch_id={n}" for n in batches])
            )
        return reduce(DataFrame.unionByName, frames) if frames else None

    def current(self, before: int | None = None) -> DataFrame | None:
        """The row of each key, as of the batches ``before`` one if given; None if there are none."""
        rows = self.history(before)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id", ADDED)]
        if ADDED in rows.columns:
            return rows.groupBy(*self.keys).agg(*(F.sum(c).alias(c) for c in values))
        return rows.groupBy(*self.keys).agg(*(F.max_by(c, "batch_id").alias(c) for c in values))

    def compact_at(self, batch_id: int, every: int) -> None:
        """Compacts the table at every so many batches."""
        if batch_id > 0 and batch_id % every == 0:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Writes the row of every key, as of ``batch_id``, to a snapshot folder."""
        target = f"{self.path}/snapshot={batch_id}"
        if path_exists(self.spark, f"{target}/_SUCCESS"):
            return
        rows = self.current().withColumn("batch_id", F.lit(batch_id).cast("long"))
        if ADDED in self.history().columns:
            rows = rows.withColumn(ADDED, F.lit(True))
        rows.write.mode("overwrite").parquet(target)


class AppendTable(UpsertTable):
    """A table of appended rows, one folder per micro-batch; every row counts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ())

    def current(self, before: int | None = None) -> DataFrame | None:
        rows = self.history(before)
        return rows if rows is None else rows.drop("batch_id")


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _adding(table: UpsertTable, summarised, compact_every: int):
    """A sink that adds the summary of each batch to ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.add_batch(summarised(batch), batch_id)
        table.compact_at(batch_id, compact_every)

    return sink


def _parsed_once(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A sink that hands each batch to several others, which share its parsed rows instead of parsing the lines again."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for each in sinks:
                each(batch, batch_id)
        finally:
            batch.unpersist()

    return sink


def _rejects(table: AppendTable, *columns: str) -> Callable[[DataFrame, int], None]:
    """A sink that writes the invalid lines of each batch to ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.filter("rejected IS NOT NULL").select(*columns, "rejected.*"), batch_id)

    return sink


def start_daily_flows(
    flow_stream: DataFrame,
    table: UpsertTable,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> tuple[StreamingQuery, ...]:
    """Net flow per (customer, day) kept current as lines arrive; zero nets keep their row.

    Invalid lines go to the quarantine table with the reason.
    """

    def daily(batch: DataFrame) -> DataFrame:
        return summaries.daily_flows(batch.filter("rejected IS NULL").withColumnRenamed("day", "flow_date"))

    sink = _parsed_once(_rejects(quarantine), _adding(table, daily, compact_every))
    return (_start(_tagged(flow_stream, FLOW_LAYOUT), sink, f"{checkpoint}/daily", available_now),)


def start_flow_totals(
    flow_stream: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    *,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Running sum of every flow per customer."""

    def totals(batch: DataFrame) -> DataFrame:
        return summaries.flow_totals(checked_records(batch, FLOW_LAYOUT))

    return _start(flow_stream, _adding(table, totals, compact_every), checkpoint, available_now)


def start_balance_periods(
    balance_stream: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    *,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Each customer's period ends and end balances, current as balance lines arrive.

    A later line can only widen a period, add to an end or change nothing.  So the
    ends known before a batch and the ends within the batch are all that the new
    ends follow from, never the days in between.
    """

    def ends(periods: DataFrame) -> DataFrame:
        both = F.array(
            *(
                F.struct(F.col(f"{end}_date").alias("balance_date"), F.col(f"{end}_balance").alias("balance"))
                for end in ("beginning", "ending")
            )
        )
        return periods.select("customer_id", F.inline(F.when(F.col("days") == 0, F.slice(both, 1, 1)).otherwise(both)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = summaries.balance_periods(summaries.daily_balances(checked_records(batch, BALANCE_LAYOUT)))
        known = table.current(before=batch_id)
        if known is None:
            table.write_batch(fresh, batch_id)
        else:
            fresh = fresh.persist()
            try:
                stored = known.join(fresh.select("customer_id"), "customer_id", "left_semi")
                days = ends(fresh).unionByName(ends(stored)).groupBy("customer_id", "balance_date")
                periods = summaries.balance_periods(days.agg(F.sum("balance").alias("balance")))
                table.write_batch(periods.hint("rebalance"), batch_id)
            finally:
                fresh.unpersist()
        table.compact_at(batch_id, compact_every)

    return _start(balance_stream, sink, checkpoint, available_now)


def _tagged(stream: DataFrame, layout: LineLayout) -> DataFrame:
    """A feed's rows: feed, customer_id, day and amount of valid lines, and in ``rejected`` all about an invalid one.

    So few columns make it cheap to keep a batch while it is written to several tables.
    """
    checked = check_lines(stream, layout, keep_line=True)
    rejected = F.when(~F.col("valid"), F.struct("file_id", "line_no", "loaded_at", "reason", "line"))
    checked = checked.select(
        F.lit(layout.kind).alias("feed"),
        rejected.alias("rejected"),
        "customer_id",
        F.col(layout.date_column).alias("day"),
        "amount",
    )
    return parsed_once(checked, checked.columns)


def quarantined(balance_stream: DataFrame, flow_stream: DataFrame) -> DataFrame:
    """Both feeds' rows with parsed fields or what was wrong, as one stream."""
    return _tagged(balance_stream, BALANCE_LAYOUT).unionByName(_tagged(flow_stream, FLOW_LAYOUT))


def start_line_check(
    balance_stream: DataFrame,
    flow_stream: DataFrame,
    balances: AppendTable,
    flows: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Routes valid lines to typed balance and flow tables and invalid ones to a quarantine table."""

    def typed(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("rejected IS NULL")
        for table, layout in ((balances, BALANCE_LAYOUT), (flows, FLOW_LAYOUT)):
            rows = good.filter(F.col("feed") == layout.kind)
            table.write_batch(rows.select("customer_id", F.col("day").alias(layout.date_column), "amount"), batch_id)

    sink = _parsed_once(typed, _rejects(quarantine, "feed"))
    return _start(quarantined(balance_stream, flow_stream), sink, checkpoint, available_now)


def start_on_time_daily_flows(
    flow_stream: DataFrame,
    table: UpsertTable,
    late_lines: AppendTable,
    checkpoint: str,
    *,
    allowance_days: int = ON_TIME_DAYS,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> tuple[StreamingQuery, ...]:
    """Net daily flows of on-time lines, with late lines counted and sent to a side table.

    A line is on time when it is loaded before midnight starting its flow date
    plus ``allowance_days``.
    """

    parsed = check_lines(flow_stream, FLOW_LAYOUT)
    deadline = F.col("flow_date").cast("timestamp_ntz") + F.make_interval(days=F.lit(allowance_days))
    on_time = F.col("loaded_at") < deadline
    classified = parsed_once(parsed, parsed.columns).filter("valid").select(
        on_time.alias("on_time"),
        F.when(~on_time, F.struct("file_id", "line_no", "loaded_at")).alias("late"),
        "customer_id",
        "flow_date",
        "amount",
    )

    def daily(batch: DataFrame) -> DataFrame:
        return batch.groupBy("customer_id", "flow_date").agg(
            F.sum(F.when(F.col("on_time"), F.col("amount"))).alias("cash_flow"),
            F.count_if(F.col("on_time")).alias("on_time_lines"),
            F.count_if(~F.col("on_time")).alias("late_lines"),
        )

    def late(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("late IS NOT NULL").select("late.*", "customer_id", "flow_date", "amount")
        late_lines.write_batch(rows, batch_id)

    sink = _parsed_once(late, _adding(table, daily, compact_every))
    return (_start(classified, sink, f"{checkpoint}/daily", available_now),)


def on_time_result(table: UpsertTable) -> DataFrame:
    """The on-time daily flows: rows with at least one on-time line."""
    return table.current().filter(F.col("on_time_lines") > 0).select(
        "customer_id", "flow_date", "cash_flow", "late_lines"
    )


def start_returns(
    balance_stream: DataFrame,
    flow_stream: DataFrame,
    daily: UpsertTable,
    report: UpsertTable,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> tuple[StreamingQuery, ...]:
    """The compat report kept current from both streams; invalid lines go to quarantine.

    Each batch adds its sums per (feed, customer, day) to the daily table and
    recomputes the report rows of the customers it touched from there; every
    ``compact_every`` batches the daily table is compacted into a snapshot.
    """

    def sums(batch: DataFrame) -> DataFrame:
        return batch.filter("rejected IS NULL").groupBy("feed", "customer_id", "day").agg(F.sum("amount").alias("amount"))

    def recompute(batch_id: int) -> None:
        touched = daily.written(batch_id).select("customer_id").distinct()
        current = daily.current().join(touched, "customer_id", "left_semi")
        daily_bal = current.filter(F.col("feed") == "balance").select(
            "customer_id", F.col("day").alias("balance_date"), F.col("amount").alias("balance")
        )
        daily_flow = current.filter(F.col("feed") == "flow").select(
            "customer_id", F.col("day").alias("flow_date"), F.col("amount").alias("cash_flow")
        )
        periods = summaries.balance_periods(daily_bal)
        report.write_batch(returns.portfolio_returns(periods, daily_flow, method=returns.COMPAT), batch_id)

    parsed = _parsed_once(_rejects(quarantine, "feed"), _adding(daily, sums, compact_every))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed(batch, batch_id)
        recompute(batch_id)

    return (_start(quarantined(balance_stream, flow_stream), sink, f"{checkpoint}/report", available_now),)
