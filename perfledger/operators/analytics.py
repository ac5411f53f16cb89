"""Portfolio analytics on top of the return reports and the daily tables.

Ranking, bucketing, segment roll-ups, robust outlier scores, annualisation,
money-weighted rates, approximate sketches and simple forecasts.  Only the
internal rate of return needs per-customer Python (a root search); it runs as
a Pandas UDF over each customer's array of daily flows, which holds at most
one entry per day of the period.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfledger.functions.ieee import null_divide
from perfledger.session import reliable_checkpoint

RETURN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
ROBUST_Z = 0.6745  # scales a median absolute deviation to a normal standard deviation
OUTLIER_SCORE = 3.5
PROFILE_POINTS = 201  # odd, so that the middle one is the median
LEAST_MAD = 0.05  # of log amounts: about 5 % of the usual amount
SPREAD = 32
MEDIAN_ACCURACY = 10000


def _null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def group_medians(df: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group without gathering a group into one task.

    An approximate quantile sketch per group (bounded size) brackets the two
    middle ranks.  All values below the bracket are counted as one row, and those
    inside it once for each distinct value, so ties cost nothing; a running count
    then finds the middle ranks.  Even counts average the two middle values.  NULL
    values are ignored; NULL group keys form a group.
    """
    margin = 3.0 / MEDIAN_ACCURACY
    values = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    ends = F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], MEDIAN_ACCURACY)
    bounds = values.groupBy(*groups).agg(F.count("*").alias("_n"), ends.alias("_q"))
    v, b = values.alias("v"), bounds.alias("b")
    near = v.join(b, _null_safe_on(v, b, groups)).filter(F.col("_v") <= F.col("_q")[1])
    counted = near.groupBy(
        *[F.col(f"v.{g}").alias(g) for g in groups], "_n", F.when(F.col("_v") >= F.col("_q")[0], F.col("_v")).alias("_v")
    ).agg(F.count("*").alias("_times"))
    upto = F.sum("_times").over(Window.partitionBy(*groups).orderBy(F.asc_nulls_first("_v")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_times") < rank), F.col("_v")))

    middle = counted.withColumn("_upto", upto).groupBy(*groups).agg(
        at(F.floor((F.col("_n") + 1) / 2)).alias("_a"), at(F.ceil((F.col("_n") + 1) / 2)).alias("_b")
    )
    missed = F.raise_error(F.lit("median bracket missed the middle ranks"))
    return middle.select(*groups, F.coalesce((F.col("_a") + F.col("_b")) / 2, missed).alias(name))


def with_segment(report: DataFrame, investors: DataFrame, columns: Sequence[str] = ("segment",)) -> DataFrame:
    """Adds customer-master columns by exact customer_id; unmatched customers get NULL."""
    return report.join(investors.select("customer_id", *columns), "customer_id", "left")


def returns_by_segment(standard: DataFrame, investors: DataFrame) -> DataFrame:
    """Pooled standard returns and customer counts per (segment, region)."""
    joined = with_segment(standard, investors, ("segment", "region"))
    measured = F.col("average_capital").isNotNull()
    agg = joined.groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(measured).alias("measured"),
        F.sum(F.when(measured, F.col("gain_or_loss"))).alias("total_gain"),
        F.sum(F.when(measured, F.col("average_capital"))).alias("total_capital"),
    )
    return agg.withColumn("pooled_return", null_divide(F.col("total_gain"), F.col("total_capital")))


def top_returns(standard: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest standard return (ties by customer id)."""
    top = (
        standard.filter(F.col("portfolio_return").isNotNull())
        .orderBy(F.desc("portfolio_return"), F.asc("customer_id"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("portfolio_return"), F.asc("customer_id")))
    return top.select(
        rank.cast("int").alias("rank"), "customer_id", "portfolio_return", "gain_or_loss", "average_capital"
    )


def return_distribution(standard: DataFrame, steps: int = 20) -> DataFrame:
    """Histogram of standard returns in buckets of 1 / ``steps``; those below -1, and those of 1 or more, are pooled.

    Every bucket includes its low edge and excludes its high one.
    """
    r, none = F.col("portfolio_return"), F.lit(None).cast("double")
    width = F.lit(1 / steps)
    k = F.greatest(F.least(F.floor(r / width), F.lit(steps - 1)), F.lit(-steps))  # rounding must not open a bucket beyond
    low = F.when(r < -1, none).when(r >= 1, 1.0).otherwise(k * width)
    high = F.when(r < -1, -1.0).when(r >= 1, none).otherwise(k * width + width)
    return (
        standard.filter(r.isNotNull())
        .groupBy(low.alias("bucket_low"), high.alias("bucket_high"))
        .agg(F.count(F.lit(1)).alias("customers"), F.avg(r).alias("mean_return"))
    )


def nonfinite_returns(compat: DataFrame) -> DataFrame:
    """Customers whose compat return is NaN or infinite, with kind and cause."""
    r = F.col("portfolio_return")
    days = F.datediff("ending_date", "beginning_date").cast("long")
    kind = F.when(F.isnan(r), "nan").when(r == float("inf"), "pos_inf").when(r == float("-inf"), "neg_inf")
    return (
        compat.select("customer_id", kind.alias("kind"), days.alias("days"), "gain_or_loss", "average_capital")
        .filter(F.col("kind").isNotNull())
        .select(
            "customer_id",
            "kind",
            F.when(F.col("days") == 0, "single_date").otherwise("zero_capital").alias("cause"),
            "days",
            "gain_or_loss",
            "average_capital",
        )
    )


def return_outliers(standard: DataFrame, investors: DataFrame) -> DataFrame:
    """Customers whose standard return is far from their segment's median (robust z-score > 3.5).

    The returns are checkpointed, as both medians and the scores read them.
    """
    returns = reliable_checkpoint(
        with_segment(standard.filter(F.col("portfolio_return").isNotNull()), investors).select(
            "customer_id", "segment", "portfolio_return"
        )
    )

    def beside(rows: DataFrame, medians: DataFrame) -> DataFrame:
        r, m = rows.alias("r"), medians.alias("m")
        return r.join(m, _null_safe_on(r, m, ["segment"])).drop(m["segment"])

    deviation = F.col("portfolio_return") - F.col("segment_median")
    measured = beside(returns, group_medians(returns, ["segment"], "portfolio_return", "segment_median"))
    spread = group_medians(measured.withColumn("_dev", F.abs(deviation)), ["segment"], "_dev", "_mad")
    scored = beside(measured, spread).filter(F.col("_mad") != 0)
    return scored.select(
        "customer_id", "segment", "portfolio_return", "segment_median", (ROBUST_Z * deviation / F.col("_mad")).alias("score")
    ).filter(F.abs("score") > OUTLIER_SCORE)


def annualized_returns(standard: DataFrame) -> DataFrame:
    """Standard returns restated per year: (1 + r)^(365 / days) - 1."""
    days = F.datediff("ending_date", "beginning_date").cast("long")
    r = F.col("portfolio_return")
    base = standard.select("customer_id", days.alias("days"), "portfolio_return").filter(
        r.isNotNull() & (F.col("days") > 0) & (1 + r > 0)
    )
    return base.withColumn(
        "annualized_return", F.pow(1 + r, F.lit(365.0) / F.col("days")) - 1
    )


# --- internal rate of return -------------------------------------------------------

def _irr_udf(max_rate: float = 1e6):
    """A rate solver for batches of customers, built as a closure so Spark ships it by value to the Python workers.

    For each customer it finds the u = ln(1 + r) at which
    b0 * e^(u * days / 365) + sum a * e^(u * remaining / 365) - b1 is zero.

    Positive and negative terms both rise with u, so their values at the two ends
    of an interval bound the sum inside it, and likewise its slope.  An interval
    without a root is dropped, one with a slope of one sign holds a root exactly if
    the signs at its ends differ, and any other is halved.  The search begins
    where the terms of the least power outweigh all others, so no root lies
    before it, however near -1 its rate is.  (So near to -1 the rate itself is only
    known to the next representable number.)
    """

    top = math.log1p(max_rate)

    def solve(b0: float, b1: float, days: float, remaining: np.ndarray, amounts: np.ndarray) -> float | None:
        powers = np.concatenate(([days], remaining, [0.0])) / 365.0
        powers, which = np.unique(powers, return_inverse=True)
        coef = np.bincount(which, np.concatenate(([b0], amounts, [-b1])))
        powers, coef = powers[coef != 0], coef[coef != 0]
        signs = np.count_nonzero(np.diff(np.sign(coef)))
        if not signs:
            return None
        powers = powers - powers[0]
        size = np.abs(coef)
        bottom = min(0.0, (math.log(size[0] / size[1:].sum()) - 1) / powers[1])
        above, below = np.where(coef > 0, coef, 0.0), np.where(coef < 0, -coef, 0.0)
        weights = np.stack((above, below, above * powers, below * powers))

        def parts(u: float) -> list[float]:
            """The positive and the negative terms, and their slopes."""
            return (weights @ np.exp(u * powers)).tolist()

        found, open_ = [], [(bottom, parts(bottom), top, parts(top))]
        while open_ and len(found) < 2:
            a, at_a, b, at_b = open_.pop()
            if at_a[0] > at_b[1] or at_b[0] < at_a[1]:
                continue
            if signs == 1 or at_a[2] > at_b[3] or at_b[2] < at_a[3]:  # one change of sign allows one root at most
                if at_b[0] == at_b[1] or (at_a[0] - at_a[1]) * (at_b[0] - at_b[1]) < 0:
                    found.append((a, b, at_b[0] >= at_b[1]))
                continue
            middle = (a + b) / 2
            if not a < middle < b or b - a < 1e-13 * max(1.0, abs(a)):
                return None  # the sum touches zero without crossing it
            at_middle = parts(middle)
            open_ += [(a, at_a, middle, at_middle), (middle, at_middle, b, at_b)]
        if len(found) != 1:
            return None
        a, b, rising = found[0]
        u = (a + b) / 2
        for _ in range(200):
            positive, negative, up, down = parts(u)
            value = positive - negative
            if (value >= 0) == rising:
                b = u
            else:
                a = u
            following = u - value / (up - down) if up != down else a
            following = following if a < following < b else (a + b) / 2
            if abs(following - u) <= 1e-16 * max(1.0, abs(u)):
                break
            u = following
        return max(math.expm1(u), math.nextafter(-1.0, 0.0))

    @F.pandas_udf("double")
    def rates(b0: pd.Series, b1: pd.Series, days: pd.Series, remaining: pd.Series, amounts: pd.Series) -> pd.Series:
        out = [
            solve(float(x0), float(x1), float(n), np.asarray(rem, dtype=float), np.asarray(amt, dtype=float))
            for x0, x1, n, rem, amt in zip(b0, b1, days, remaining, amounts)
        ]
        return pd.Series(out, dtype="float64")

    return rates


def internal_rate_of_return(periods: DataFrame, daily_flows: DataFrame) -> DataFrame:
    """Money-weighted annual rate per customer with days > 0 and B0 > 0 (NULL when no unique root).

    Each customer's in-period daily flows are gathered into two arrays (at
    most one entry per calendar day, so bounded by the period length), and
    the rates are solved for whole Arrow batches of customers at a time.
    """
    eligible = periods.filter((F.col("days") > 0) & (F.col("beginning_balance") > 0))
    p, f = eligible.alias("p"), daily_flows.alias("f")
    inside = (
        (F.col("p.customer_id") == F.col("f.customer_id"))
        & (F.col("f.flow_date") > F.col("p.beginning_date"))
        & (F.col("f.flow_date") <= F.col("p.ending_date"))
    )
    joined = p.join(f, inside, "left").select(
        F.col("p.customer_id").alias("customer_id"),
        F.col("p.beginning_balance").alias("b0"),
        F.col("p.ending_balance").alias("b1"),
        F.col("p.days").cast("double").alias("days"),
        F.datediff(F.col("p.ending_date"), F.col("f.flow_date")).cast("double").alias("remaining"),
        F.col("f.cash_flow").alias("cash_flow"),
    )
    gathered = joined.groupBy("customer_id").agg(
        F.max("b0").alias("b0"),
        F.max("b1").alias("b1"),
        F.max("days").alias("days"),
        F.collect_list(F.when(F.col("cash_flow").isNotNull(), F.struct("remaining", "cash_flow"))).alias("_flows"),
    )
    rates = _irr_udf()
    return gathered.select(
        "customer_id",
        rates("b0", "b1", "days", F.col("_flows.remaining"), F.col("_flows.cash_flow")).alias("rate"),
    )


# --- approximate summaries -------------------------------------------------------


def approx_daily_customer_counts(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers with flows per date."""
    return flows.groupBy(F.col("flow_date").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers")
    )


def approx_return_quantiles(standard: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of non-null standard returns (rank error well under 1%)."""
    qs = list(RETURN_QUANTILES)
    values = standard.filter(F.col("portfolio_return").isNotNull()).agg(
        F.percentile_approx("portfolio_return", qs, accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select("p.quantile", "p.value").filter(
        F.col("value").isNotNull()
    )


def approx_flow_quantiles(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate median and 99th percentile of |amount| per month."""
    agg = flows.groupBy(F.trunc("flow_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(F.abs("amount"), [0.5, 0.99], accuracy).alias("q"),
    )
    return agg.select("month", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def top_flow_customers(flows: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most flow lines.

    Counts are combined map-side before the shuffle, so a customer with a
    large share of the lines costs one partial count per task; the top k is
    taken per partition and merged.  The counts are exact, which also meets
    any approximate heavy-hitter bound.
    """
    counts = flows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.orderBy(F.desc("approx_lines"), F.asc("customer_id")).limit(k)


# --- segment trends and forecasts --------------------------------------------------


def segment_flow_trends(flows: DataFrame, investors: DataFrame) -> DataFrame:
    """Monthly inflows, outflows and active customers per client segment."""
    amount = F.col("amount")
    per_customer = flows.groupBy("customer_id", F.trunc("flow_date", "month").alias("month")).agg(
        F.sum(F.when(amount > 0, amount)).alias("inflow"),
        F.sum(F.when(amount < 0, amount)).alias("outflow"),
    )
    joined = with_segment(per_customer, investors)
    agg = joined.groupBy("segment", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("inflow"), F.lit(0.0)).alias("inflow"),
        F.coalesce(F.sum("outflow"), F.lit(0.0)).alias("outflow"),
    )
    return agg.withColumn("net_flow", F.col("inflow") + F.col("outflow"))


def net_flow_forecast(flows: DataFrame, investors: DataFrame, alpha: float = 0.3, window: int = 12) -> DataFrame:
    """Next month's net flow per customer from its monthly history.

    A history runs from the customer's first month with a flow to the last month
    in the data; months without flows in between count as zero.
    ``forecast_net_flow`` is the median of its last ``window`` months, which keeps
    one large deposit or withdrawal from dominating.  A shorter history is topped
    up with zeros: the less is known of a customer, the nearer the forecast is to
    no flow at all, which has the smaller error on months kept out.
    ``smoothed_net_flow`` is the exponentially weighted mean (``alpha``) over the
    whole history, in closed form.  Both are plain aggregates per customer; the
    median looks at no more than ``window`` values per customer.
    """
    monthly = flows.groupBy("customer_id", F.trunc("flow_date", "month").alias("month")).agg(
        F.sum("amount").alias("net_flow")
    )
    last_month = flows.agg(F.trunc(F.max("flow_date"), "month")).scalar()
    decay = 1.0 - alpha
    aged = monthly.withColumn("last_month", last_month).withColumn(
        "age", F.months_between("last_month", "month").cast("int")
    )
    age = F.col("age")
    per_customer = aged.groupBy("customer_id").agg(
        F.max("last_month").alias("last_month"),
        F.sum(F.pow(F.lit(decay), age) * F.col("net_flow")).alias("_num"),
        (F.max(age) + 1).alias("months"),
        F.sum(F.when(age == 0, F.col("net_flow"))).alias("last_net_flow"),
        F.collect_list(F.when(age < window, F.col("net_flow"))).alias("_recent"),
    )
    recent = F.sort_array(F.concat("_recent", F.array_repeat(F.lit(0.0), F.lit(window) - F.size("_recent"))))
    middle = (F.get(recent, F.lit((window - 1) // 2)) + F.get(recent, F.lit(window // 2))) / 2
    weights = (1 - F.pow(F.lit(decay), F.col("months"))) / F.lit(alpha)
    return with_segment(per_customer, investors).select(
        "customer_id",
        "segment",
        F.add_months("last_month", 1).alias("forecast_month"),
        F.col("months").cast("long").alias("history_months"),
        F.coalesce("last_net_flow", F.lit(0.0)).alias("last_net_flow"),
        (F.col("_num") / weights).alias("smoothed_net_flow"),
        middle.alias("forecast_net_flow"),
    )


def flow_anomaly_scores(flows: DataFrame, periods: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Robust score of each flow line's size against its customer's usual flow sizes.

    score = 0.6745 * |log1p|amount| - median| / MAD over the customer's lines.
    Median and MAD come from PROFILE_POINTS quantiles of each customer's sizes,
    so one partial aggregate finds both.  The MAD counts as LEAST_MAD at least:
    a customer who always moves the same amount gets finite scores.
    balance_ratio relates the amount to the customer's latest period balance.

    Lines meet their customer's profile in SPREAD parts, so those of a very
    busy customer do not all go to one task.
    """
    points = F.array(*(F.lit((i + 0.5) / PROFILE_POINTS) for i in range(PROFILE_POINTS)))
    sized = flows.withColumn("_x", F.log1p(F.abs("amount")))
    sizes = sized.groupBy("customer_id").agg(F.percentile_approx("_x", points, accuracy).alias("_sizes"))
    medians = sizes.withColumn("_m", F.get("_sizes", F.lit(PROFILE_POINTS // 2)))
    deviations = F.array_sort(F.transform("_sizes", lambda x: F.abs(x - F.col("_m"))))
    profiles = medians.select(
        "customer_id", "_m", F.greatest(F.get(deviations, F.lit(PROFILE_POINTS // 2)), F.lit(LEAST_MAD)).alias("_mad")
    ).join(periods.select("customer_id", "ending_balance"), "customer_id", "left")
    parts = profiles.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("file_id", "line_no"), F.lit(SPREAD)).cast("int")
    scored = sized.withColumn("_part", part).join(parts, ["customer_id", "_part"])
    score = F.lit(ROBUST_Z) * F.abs(F.col("_x") - F.col("_m")) / F.col("_mad")
    return scored.select(
        "file_id",
        "line_no",
        "customer_id",
        "flow_date",
        "amount",
        score.alias("score"),
        null_divide(F.abs("amount"), F.col("ending_balance")).alias("balance_ratio"),
        (score > OUTLIER_SCORE).alias("flagged"),
    )
