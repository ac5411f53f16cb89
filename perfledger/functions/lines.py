"""Column expressions that turn one raw feed line into typed fields.

A feed line is comma-separated text sent by a source system.  It is split on
commas and empty pieces are dropped, so an empty field shifts the fields after
it.  The first six remaining tokens carry the record; anything after the sixth
is ignored.  Every expression here is a built-in Spark expression, so the
parsing runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a line is rejected, in the order they are tested.
NULL_LINE = "null_line"
TOO_FEW_FIELDS = "too_few_fields"
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"

MIN_TOKENS = 6

# A date token must be written exactly yyyy-MM-dd and name a real calendar day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An amount token, once surrounding white space is trimmed, is a plain decimal
# number: optional sign, digits, optional point and fraction, optional exponent.
AMOUNT_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
# A number sent with thousands separators, which splitting on commas has cut into
# tokens: one to three digits, then tokens of three digits, the last one perhaps
# with a fraction.
SEPARATED_AMOUNT = r"^\s*([+-]?[0-9]{1,3}\s*(?:,[0-9]{3})*(?:,[0-9]{3}\.[0-9]+)?)(?:,|$)"


@dataclass(frozen=True)
class LineLayout:
    """Where a feed keeps its fields (1-based token positions)."""

    kind: str
    date_column: str
    date_token: int
    customer_token: int = 1
    account_token: int = 2
    amount_token: int = 6


# Balance lines: customer,account,holding,date,currency,amount
BALANCE_LAYOUT = LineLayout(kind="balance", date_column="balance_date", date_token=4)
# Cash-flow lines: customer,account,date,type,currency,amount
FLOW_LAYOUT = LineLayout(kind="flow", date_column="flow_date", date_token=3)

# Positions of fields that only one of the feeds has.
HOLDING_TOKEN = 3
TYPE_TOKEN = 4
# In both feeds.
CURRENCY_TOKEN = 5


def tokens(line: Column) -> Column:
    """Comma tokens of a line with empty pieces removed."""
    return F.array_remove(F.split(line, ","), "")


def token(toks: Column, position: int) -> Column:
    """The 1-based token, or NULL when the line is too short."""
    return F.get(toks, position - 1)


def parse_date(text: Column) -> Column:
    """A strict yyyy-MM-dd date, or NULL for any other spelling or a day that does not exist."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """A decimal amount with surrounding white space trimmed, or NULL when it is not one."""
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast("double"))


def separated_amount(toks: Column, position: int) -> Column:
    """The number that begins at a token and goes on after thousands separators, or NULL when none does."""
    rest = F.array_join(F.slice(toks, position, F.size(toks)), ",")
    digits = F.regexp_replace(F.regexp_extract(rest, SEPARATED_AMOUNT, 1), r"[,\s]", "")
    return F.when(F.size(toks) > position, digits.try_cast("double"))


def parse_lines(
    rows: DataFrame, layout: LineLayout, keep: Sequence[str], extra: Mapping[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """``keep`` columns plus reason, valid and the typed fields of the ``line`` column.

    Columns added: reason, valid, customer_id, account, <date column>, amount;
    the typed fields are NULL unless the line is valid.  ``extra`` names more
    columns, each made from the line's tokens and NULL on invalid lines too.

    The work is staged in successive projections (tokens, then token texts,
    then parsed values, then the validity decision).  Catalyst does not merge a
    projection into the next when that would copy an expensive expression,
    so each line is split, matched and parsed once rather than once per
    output column.
    """
    keep, extra = list(keep), extra or {}
    line = F.col("line")
    staged = rows.select(*keep, line, tokens(line).alias("_tokens"))
    toks = F.col("_tokens")
    staged = staged.select(
        *keep,
        "line",
        *[made(toks).alias(f"_{name}_") for name, made in extra.items()],
        F.size(toks).alias("_n"),
        token(toks, layout.customer_token).alias("_customer"),
        token(toks, layout.account_token).alias("_account"),
        token(toks, layout.date_token).alias("_date_text"),
        token(toks, layout.amount_token).alias("_amount_text"),
    )
    more = [f"_{name}_" for name in extra]
    staged = staged.select(
        *keep,
        "line",
        *more,
        "_n",
        "_customer",
        "_account",
        parse_date(F.col("_date_text")).alias("_date"),
        parse_amount(F.col("_amount_text")).alias("_amount"),
    )
    reason = (
        F.when(F.col("line").isNull(), F.lit(NULL_LINE))
        .when(F.col("_n") < MIN_TOKENS, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_date").isNull(), F.lit(BAD_DATE))
        .when(F.col("_amount").isNull(), F.lit(BAD_AMOUNT))
    )
    staged = staged.select(*keep, "line", *more, "_customer", "_account", "_date", "_amount", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        *keep,
        "line",
        "reason",
        valid.alias("valid"),
        F.when(valid, F.col("_customer")).alias("customer_id"),
        F.when(valid, F.col("_account")).alias("account"),
        F.when(valid, F.col("_date")).alias(layout.date_column),
        F.when(valid, F.col("_amount")).alias("amount"),
        *[F.when(valid, F.col(f"_{name}_")).alias(name) for name in extra],
    )
