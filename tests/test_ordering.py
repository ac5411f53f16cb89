from perfledger.operators.ordering import with_position


def test_positions_follow_binary_order_across_partitions(spark):
    # Made-up ids: digits that sort as text, case, quotes, trailing spaces and non-ASCII.
    ids = [str(i) for i in range(1, 300)] + ['"CU1"', "CU1 ", "CU1", "cu1", "Überweisung", "a", "B"]
    df = spark.createDataFrame([(c, float(i)) for i, c in enumerate(ids)], "customer_id string, v double")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        rows = with_position(df.repartition(5), ["customer_id"], "seq").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert [r.seq for r in rows] == list(range(1, len(ids) + 1))
    assert [r.customer_id for r in rows] == expected
    assert {r.customer_id: r.v for r in rows} == {c: float(i) for i, c in enumerate(ids)}
