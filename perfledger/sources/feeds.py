"""Readers for the raw balance and cash-flow feeds.

A feed table holds one row per loaded line: ``file_id``, ``line_no``,
``loaded_at`` and the raw ``line``.  The readers here turn it into typed
records.  Three flavours exist, because callers need three behaviours:

* ``check_*_lines`` keeps every row and says why a bad one is bad;
* ``valid_*`` keeps the good rows and skips the rest (reports and analytics);
* ``read_*`` fails the whole read on the first malformed line (the strict
  hand-off a downstream job relies on).

All of them are narrow projections over the feed, so Catalyst prunes the scan
to the columns used and fuses the parsing into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfledger.functions.lines import BALANCE_LAYOUT, FLOW_LAYOUT, LineLayout, parse_lines, token

def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file, or of all files in a folder, as a feed table.

    Every line is a row, blank ones included.  Plain text does not say when a
    line was loaded, nor its number, so those columns are NULL; ``file_id`` is a
    hash of the file's path.
    """
    return spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def check_lines(feed: DataFrame, layout: LineLayout, *, keep_line: bool = False) -> DataFrame:
    """Every feed row with its validity, rejection reason and parsed fields.

    Columns: file_id, line_no, loaded_at, valid, reason, customer_id, account,
    <date column>, amount (and ``line`` when ``keep_line``).  Parsed fields
    are NULL for invalid rows.
    """
    parsed = parse_lines(feed, layout, ("file_id", "line_no", "loaded_at"))
    out = ["file_id", "line_no", "loaded_at", "valid", "reason", "customer_id", "account", layout.date_column, "amount"]
    if keep_line:
        out.append("line")
    return parsed.select(*out)


def check_balance_lines(feed: DataFrame) -> DataFrame:
    """Validation of every balance line: file_id, line_no, valid, reason and parsed values."""
    return check_lines(feed, BALANCE_LAYOUT).select(
        "file_id", "line_no", "valid", "reason", "customer_id", "balance_date", "amount"
    )


def check_flow_lines(feed: DataFrame) -> DataFrame:
    """Validation of every cash-flow line: file_id, line_no, valid, reason and parsed values."""
    return check_lines(feed, FLOW_LAYOUT).select(
        "file_id", "line_no", "valid", "reason", "customer_id", "flow_date", "amount"
    )


def parsed_once(checked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of checked rows, emitted through a one-element generator.

    A filter on parsed fields would otherwise be pushed below the parsing
    projections, with the parse copied into the filter and evaluated twice.
    Catalyst does not push a filter on generated columns below the generator,
    so rows are filtered after a single parse.
    """
    return checked.select(F.inline(F.array(F.struct(*columns))))


def valid_records(feed: DataFrame, layout: LineLayout, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of the valid lines only; malformed lines are skipped.

    Columns: customer_id, <date column>, amount, then ``extra`` (any of
    account, file_id, line_no, loaded_at).
    """
    checked = parsed_once(check_lines(feed, layout), ["valid", "customer_id", layout.date_column, "amount", *extra])
    return checked.filter(F.col("valid")).select("customer_id", layout.date_column, "amount", *extra)


def checked_records(feed: DataFrame, layout: LineLayout, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of every line with its ``valid`` flag; fields are NULL on invalid lines.

    Meant for the summaries, which drop invalid lines after aggregating so
    that each line is parsed once (see ``operators.summaries``).  The records
    come through ``parsed_once`` as well: a join on the customer later in the
    plan makes Catalyst infer a not-null filter on it, which would otherwise
    be pushed down into the parse.
    """
    return parsed_once(check_lines(feed, layout), ["customer_id", layout.date_column, "amount", "valid", *extra])


def records_with(feed: DataFrame, layout: LineLayout, more: dict[str, int]) -> DataFrame:
    """Typed records of the valid lines with further tokens as they stand, by column name and position."""
    extra = {name: lambda toks, position=position: token(toks, position) for name, position in more.items()}
    columns = ["valid", "customer_id", layout.date_column, "amount", *more]
    return parsed_once(parse_lines(feed, layout, (), extra), columns).filter("valid").drop("valid")


def valid_balances(feed: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Balance snapshots (customer_id, balance_date, amount) from the valid balance lines."""
    return valid_records(feed, BALANCE_LAYOUT, extra=extra)


def valid_flows(feed: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cash flows (customer_id, flow_date, amount) from the valid flow lines."""
    return valid_records(feed, FLOW_LAYOUT, extra=extra)


def _fail_on_invalid(checked: DataFrame, layout: LineLayout) -> Column:
    """A filter condition that is true for valid rows and raises for any other row.

    A filter is never pruned away, so the read fails even when the caller only
    counts rows.
    """
    message = F.concat(
        F.lit(f"malformed {layout.kind} line (file_id="),
        F.coalesce(F.col("file_id").cast("string"), F.lit("null")),
        F.lit(", line_no="),
        F.coalesce(F.col("line_no").cast("string"), F.lit("null")),
        F.lit("): "),
        F.col("reason"),
    )
    return F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message))


def read_records(feed: DataFrame, layout: LineLayout) -> DataFrame:
    """Typed records of every line; the read fails on any malformed line."""
    checked = parsed_once(
        check_lines(feed, layout), ["file_id", "line_no", "valid", "reason", "customer_id", layout.date_column, "amount"]
    )
    return checked.filter(_fail_on_invalid(checked, layout)).select(
        "customer_id", layout.date_column, "amount"
    )


def read_balances(feed: DataFrame) -> DataFrame:
    """Balance snapshots (customer_id, balance_date, amount); fails on any malformed line."""
    return read_records(feed, BALANCE_LAYOUT)


def read_flows(feed: DataFrame) -> DataFrame:
    """Cash flows (customer_id, flow_date, amount); fails on any malformed line."""
    return read_records(feed, FLOW_LAYOUT)


def invalid_lines(feed: DataFrame, layout: LineLayout) -> DataFrame:
    """The rejected rows of a feed: feed, file_id, line_no, loaded_at, reason, line."""
    checked = parsed_once(
        check_lines(feed, layout, keep_line=True), ["file_id", "line_no", "loaded_at", "valid", "reason", "line"]
    )
    return checked.filter(~F.col("valid")).select(
        F.lit(layout.kind).alias("feed"), "file_id", "line_no", "loaded_at", "reason", "line"
    )
