from datetime import datetime

from feedrows import feed_frame
from pyspark.sql import functions as F

from perfledger.operators import quality
from perfledger.operators.quality import normalized_customer_id


def test_normalized_customer_id(spark):
    # Made-up raw ids as different senders spell them.
    raw = ["CU0000000001", "cu0000000001", "CU0000000001 ", '"CU0000000001"', ' " cu0000000001 " ', " CU0000000001"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.n for r in df.select(normalized_customer_id(F.col("raw")).alias("n")).collect()]
    assert got == ["CU0000000001"] * len(raw)


def test_duplicate_lines_counts_rows_and_files_of_each_feed(spark):
    early, late = datetime(2024, 2, 1), datetime(2024, 2, 9)
    balances = feed_frame(spark, ["a,1", "a,1", "A,1", " ", " ", None, None], 1, early).unionByName(
        feed_frame(spark, ["a,1", "b,2"], 2, late)
    )
    flows = feed_frame(spark, ["b,2", "c,3"], 3, early).unionByName(feed_frame(spark, ["c,3"], None, late))
    found = sorted(map(tuple, quality.duplicate_lines(balances, flows).collect()))
    assert found == [("balance", "a,1", 3, 2, early, late), ("flow", "c,3", 2, 1, early, late)]
