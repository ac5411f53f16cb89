import datetime as dt

from feedrows import feed_frame
from frames import assert_same_rows
from golden import BALANCE_LINES, FLOW_LINES
from pyspark.sql import functions as F

from perfledger.operators import analytics, returns, summaries
from perfledger.sources import feeds

KEYS = ("customer_id", "account")


def _rekeyed(lines):
    """The same lines with the customer token replaced by customer and account joined."""
    out = []
    for line in lines:
        parts = line.split(",")
        out.append(",".join([parts[0] + "|" + parts[1]] + parts[1:]))
    return out


def test_account_report_equals_customer_report_on_rekeyed_lines(spark):
    b = feeds.valid_balances(feed_frame(spark, BALANCE_LINES), extra=("account",))
    f = feeds.valid_flows(feed_frame(spark, FLOW_LINES), extra=("account",))
    by_account = returns.portfolio_returns(
        summaries.balance_periods(summaries.daily_balances(b, KEYS), KEYS),
        summaries.daily_flows(f, KEYS),
        method="compat",
        keys=KEYS,
    ).select(F.concat_ws("|", "customer_id", "account").alias("customer_id"), *returns.REPORT_MEASURES)
    rb = feeds.valid_balances(feed_frame(spark, _rekeyed(BALANCE_LINES)))
    rf = feeds.valid_flows(feed_frame(spark, _rekeyed(FLOW_LINES)))
    by_customer = returns.portfolio_returns(
        summaries.balance_periods(summaries.daily_balances(rb)), summaries.daily_flows(rf), method="compat"
    )
    left = [r.asDict() for r in by_account.collect()]
    right = [r.asDict() for r in by_customer.collect()]
    assert_same_rows(by_customer.columns, left, right, ["customer_id"])
    assert {r["customer_id"] for r in left} >= {"c01|a", "c01|b"}


def test_anomaly_score_flags_a_planted_outlier(spark):
    # Made-up history: one customer with steady small deposits and one huge one.
    lines = [f"cx,a,2024-01-{d:02d},DEP,USD,{100 + d}" for d in range(1, 29)]
    lines.append("cx,a,2024-01-29,DEP,USD,250000")
    flows = feeds.valid_flows(feed_frame(spark, lines), extra=("file_id", "line_no"))
    periods = spark.createDataFrame(
        [("cx", dt.date(2024, 1, 1), 1000.0, dt.date(2024, 1, 31), 5000.0, 30)],
        "customer_id string, beginning_date date, beginning_balance double, ending_date date, "
        "ending_balance double, days bigint",
    )
    scored = {r.line_no: r for r in analytics.flow_anomaly_scores(flows, periods).collect()}
    assert len(scored) == len(lines)
    assert scored[len(lines)].flagged and scored[len(lines)].score > 10
    assert not any(r.flagged for n, r in scored.items() if n != len(lines))
    assert scored[len(lines)].balance_ratio == 50.0


def test_anomaly_scores_stay_finite_for_a_customer_with_one_usual_amount(spark):
    # Made-up history: the same deposit every day, then one slightly and one much larger.
    lines = [f"cx,a,2024-01-{d:02d},DEP,USD,100" for d in range(1, 20)]
    lines += ["cx,a,2024-01-20,DEP,USD,101", "cx,a,2024-01-21,DEP,USD,5000"]
    flows = feeds.valid_flows(feed_frame(spark, lines), extra=("file_id", "line_no"))
    periods = spark.createDataFrame([], "customer_id string, ending_balance double")
    scored = {r.line_no: r for r in analytics.flow_anomaly_scores(flows, periods).collect()}
    assert len(scored) == 21 and scored[1].score == 0.0
    assert 0 < scored[20].score < 1 and not scored[20].flagged
    assert 10 < scored[21].score < 100 and scored[21].flagged
