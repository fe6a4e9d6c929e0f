"""Version history, dense keys and global positions against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stratum.operators.history import close_validity, latest_per_key
from stratum.operators.keys import dense_key, row_number_key
from stratum.operators.ranking import global_positions
from stratum.plans.silver import newest_customer_rows


def test_newest_row_per_customer_null_date_wins(spark):
    rows = [(1, "a", dt.date(2020, 1, 1)), (1, "b", dt.date(2021, 1, 1)), (2, "c", dt.date(2021, 1, 1)),
            (2, "d", None), (None, "e", dt.date(2020, 1, 1)), (None, "f", dt.date(2022, 1, 1))]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_create_date date").select(
        "cst_id", "cst_key", F.lit(None).cast("string").alias("cst_firstname"),
        F.lit(None).cast("string").alias("cst_lastname"), F.lit(None).cast("string").alias("cst_marital_status"),
        F.lit(None).cast("string").alias("cst_gndr"), "cst_create_date")
    got = {r.cst_id: r.cst_key for r in newest_customer_rows(df).collect()}
    assert got == {1: "b", 2: "d", None: "f"}


def test_rebuilt_end_dates(spark):
    rows = [("K", 1, dt.date(2020, 1, 1)), ("K", 2, dt.date(2020, 3, 1)),
            ("E", 3, dt.date(2021, 1, 1)), ("E", 4, dt.date(2021, 1, 1)),
            ("N", 5, None), ("N", 6, dt.date(2019, 5, 5))]
    df = spark.createDataFrame(rows, "k string, id bigint, s date")
    out = close_validity(df, ["k"], "s", "e", [F.col("id")])
    got = {r.id: r.e for r in out.collect()}
    assert got == {1: dt.date(2020, 2, 29), 2: None, 3: dt.date(2020, 12, 31), 4: None, 5: None, 6: None}


def test_latest_per_key_keeps_one_row(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    got = {r.k: r.v for r in latest_per_key(df, ["k"], F.col("v").desc()).collect()}
    assert got == {k: max(v for v in range(1000) if v % 7 == k) for k in range(7)}


def test_dense_key_equals_plain_row_number(spark):
    random.seed(3)
    rows = [(random.randint(0, 50), random.choice(["a", "b", None]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(13)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("c").asc_nulls_last()]
    fast = {(r.a, r.b, r.c): r.key for r in dense_key(df, order, "key").collect()}
    plain = {(r.a, r.b, r.c): r.key for r in row_number_key(df, order, "key").collect()}
    assert fast == plain
    assert sorted(fast.values()) == list(range(1, 3001))


def test_global_positions_running_sums(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, w long").repartition(7)
    out = global_positions(df, [F.col("w").desc(), F.col("id").asc()], weight="w", position="pos",
                           before="before", total="total").collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    expect, acc = {}, 0
    for pos, (i, w) in enumerate(ordered, start=1):
        expect[i] = (pos, acc)
        acc += w
    assert {r.id: (r.pos, r.before) for r in out} == expect
    assert {r.total for r in out} == {acc}


def test_rows_strictly_before_a_value(spark):
    vals = [5, 3, 3, 9, 1, 5, 5]
    counts = spark.createDataFrame([(v,) for v in vals], "v int").groupBy("v").agg(F.count("*").alias("n"))
    for order, earlier in ((F.col("v").asc(), lambda x, v: x < v), (F.col("v").desc(), lambda x, v: x > v)):
        got = {r.v: (r.worse, r.total) for r in global_positions(counts, [order], weight="n", before="worse", total="total").collect()}
        assert got == {v: (sum(earlier(x, v) for x in vals), len(vals)) for v in set(vals)}
