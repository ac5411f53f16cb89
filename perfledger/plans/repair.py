"""The return report over repaired deliveries.

The report adds up every loaded row, so a file that is sent or loaded twice
counts twice, a customer id in lower case is another customer, and an amount
with thousands separators loses all but its first digits.  The repair

* drops rows loaded again (same ``file_id`` and ``line_no``),
* drops files that were sent again under the same name, up to the last one,
* brings customer ids into one spelling,
* reads amounts on after thousands separators.

Each feed is parsed once.  Its typed rows are brought together by file and line,
never by file alone, so the size of a file does not matter, and written with what
became of them.  The report and both side tables come from that table:

    <root>/lines     every row by outcome: kept, changed, dropped or rejected
    <root>/repairs   dropped and changed rows with the reason and both readings
    <root>/rejects   malformed lines with the reason
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfledger.functions.lines import BALANCE_LAYOUT, FLOW_LAYOUT, LineLayout, parse_lines, separated_amount, token
from perfledger.operators import returns, summaries
from perfledger.operators.quality import normalized_customer_id
from perfledger.sources.feeds import parsed_once

KEPT, CHANGED, DROPPED, REJECTED = "kept", "changed", "dropped", "rejected"
SENT_AGAIN, LOADED_AGAIN = "file_sent_again", "row_loaded_again"
CUSTOMER_SPELLING, THOUSANDS_SEPARATOR = "customer_spelling", "thousands_separator"


def replaced_files(feed: DataFrame, feed_files: DataFrame, kind: str) -> DataFrame:
    """file_id of every file after which one of the same name was delivered that has rows in the feed.

    Of files delivered at the same moment the one with the largest id is the last.
    """
    loaded = feed.select("file_id").distinct()
    named = feed_files.filter((F.col("kind") == kind) & F.col("file_name").isNotNull())
    files = named.select("file_id", "file_name", "delivered_at").distinct().join(loaded, "file_id", "left_semi")
    latest_first = Window.partitionBy("file_name").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    return files.withColumn("_place", F.row_number().over(latest_first)).filter("_place > 1").select("file_id").distinct()


def repaired_lines(feed: DataFrame, feed_files: DataFrame, layout: LineLayout, more: Mapping[str, int] | None = None) -> DataFrame:
    """Every row of a feed with its outcome, the reasons for it, and both the sent and the repaired values.

    Rows without a file or line number are never taken for one another.  ``more``
    names further columns and the token that each takes as it stands.
    """
    more = more or {}
    whole = {"whole_amount": lambda toks: separated_amount(toks, layout.amount_token)}
    whole |= {name: lambda toks, position=position: token(toks, position) for name, position in more.items()}
    parsed = parse_lines(feed, layout, ("file_id", "line_no", "loaded_at"), whole)
    rows = parsed_once(
        parsed.select(
            "file_id",
            "line_no",
            "loaded_at",
            "valid",
            "reason",
            F.when(~F.col("valid"), F.col("line")).alias("line"),
            F.col("customer_id").alias("sent_customer_id"),
            F.col(layout.date_column).alias("day"),
            F.col("amount").alias("sent_amount"),
            F.coalesce("whole_amount", "amount").alias("amount"),
            *more,
        ),
        ("file_id", "line_no", "loaded_at", "valid", "reason", "line", "sent_customer_id", "day", "sent_amount", "amount", *more),
    )
    replaced = replaced_files(feed, feed_files, layout.kind).withColumn("_replaced", F.lit(True))
    unnumbered = F.col("file_id").isNull() | F.col("line_no").isNull()
    rows = rows.withColumn("_alone", F.when(unnumbered, F.monotonically_increasing_id())).join(replaced, "file_id", "left")
    copies = Window.partitionBy("file_id", "line_no", "_alone").orderBy(
        F.desc("valid"), "loaded_at", "sent_customer_id", "day", "amount", *more
    )
    rows = rows.withColumn("_copy", F.row_number().over(copies)).withColumn(
        "customer_id", normalized_customer_id(F.col("sent_customer_id"))
    )
    changes = F.concat_ws(
        ",",
        F.when(F.col("customer_id") != F.col("sent_customer_id"), CUSTOMER_SPELLING),
        F.when(F.col("amount") != F.col("sent_amount"), THOUSANDS_SEPARATOR),
    )
    reason = (
        F.when(~F.col("valid"), F.col("reason"))
        .when(F.col("_replaced"), SENT_AGAIN)
        .when(F.col("_copy") > 1, LOADED_AGAIN)
        .otherwise(changes)
    )
    outcome = (
        F.when(~F.col("valid"), REJECTED)
        .when(F.col("_replaced") | (F.col("_copy") > 1), DROPPED)
        .otherwise(F.when(changes == "", KEPT).otherwise(CHANGED))
    )
    return rows.select(
        F.lit(layout.kind).alias("feed"), "file_id", "line_no", "loaded_at", outcome.alias("outcome"), reason.alias("reason"),
        "line", "sent_customer_id", "customer_id", "day", "sent_amount", "amount", *more,
    )


def counted_lines(lines: DataFrame) -> DataFrame:
    """The repaired rows that are left after dropping and rejecting."""
    return lines.filter(F.col("outcome").isin(KEPT, CHANGED))


def repaired_returns(
    spark: SparkSession, balance_feed: DataFrame, flow_feed: DataFrame, feed_files: DataFrame, root: str
) -> DataFrame:
    """Writes repairs and rejects under a new ``root`` and returns the compat report over the repaired rows."""
    root = root.rstrip("/")
    lines = repaired_lines(balance_feed, feed_files, BALANCE_LAYOUT).unionByName(
        repaired_lines(flow_feed, feed_files, FLOW_LAYOUT)
    )
    lines.write.mode("errorifexists").partitionBy("outcome").parquet(f"{root}/lines")
    written = spark.read.schema(lines.schema).parquet(f"{root}/lines")
    written.filter(F.col("outcome").isin(CHANGED, DROPPED)).drop("line").write.parquet(f"{root}/repairs")
    written.filter(F.col("outcome") == REJECTED).select(
        "feed", "file_id", "line_no", "loaded_at", "reason", "line"
    ).write.parquet(f"{root}/rejects")

    def records(layout: LineLayout) -> DataFrame:
        return counted_lines(written).filter(F.col("feed") == layout.kind).select("customer_id", F.col("day").alias(layout.date_column), "amount")

    periods = summaries.balance_periods(summaries.daily_balances(records(BALANCE_LAYOUT)))
    return returns.portfolio_returns(periods, summaries.daily_flows(records(FLOW_LAYOUT)), method=returns.COMPAT)
