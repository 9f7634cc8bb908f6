from pyspark.sql import functions as F

from shopscope.functions import expressions as X
from shopscope.operators.cleaning import DELIVERY_EDGES, DELIVERY_LABELS


def test_rnd_half_to_even_after_scaling(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (8.345,)], "x double")
    got = [r[0] for r in df.select(X.rnd("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.68, 8.35]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("2.7",), ("x",), (None,), (" 12 ",), ("1,299.00",), ("-1e2",), ("two",)], "s string")
    rows = df.select(X.lenient_int("s").alias("i"), X.lenient_double("s").alias("d")).collect()
    assert [r.i for r in rows] == [2, 0, 0, 12, 0, -100, 0]
    assert [r.d for r in rows] == [2.7, None, None, 12.0, None, -100.0, None]


def test_only_plain_numbers_count(spark):
    texts = ["NaN", "Infinity", "1d", "2F", "0x10", "1 2", "", " ", ".", "+", "1e", ".5", "5.", "+3", "\t7\n", "1E+2"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(X.lenient_double("s")).collect()]
    assert got == [None] * 11 + [0.5, 5.0, 3.0, 7.0, 100.0]


def test_lenient_timestamps_and_flags(spark):
    df = spark.createDataFrame([("2023-02-30", "yes"), ("2023-02-28", "TRUE"), ("0000-00-00", "no"),
                                ("2023-02-28 13:05:09", " 1 "), ("N/A", None), ("", "")], "s string, f string")
    rows = df.select(X.lenient_timestamp("s").cast("string").alias("t"), X.lenient_flag("f").alias("b")).collect()
    assert [r.t for r in rows] == [None, "2023-02-28 00:00:00", None, "2023-02-28 13:05:09", None, None]
    assert [r.b for r in rows] == [True, True, False, True, False, False]


def test_right_closed_buckets(spark):
    df = spark.createDataFrame([(0,), (4,), (5,), (10,), (11,), (1000,), (None,)], "d int")
    got = [r[0] for r in df.select(X.right_closed_bucket("d", DELIVERY_EDGES, DELIVERY_LABELS)).collect()]
    assert got == [None, "Fast", "Normal", "Normal", "Slow", None, None]


def test_elapsed_days_counts_whole_days(spark):
    df = spark.createDataFrame([("2022-01-01 12:00:00", "2022-01-03 11:00:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(X.elapsed_days("a", "b")).first()[0] == 1


def test_month_label(spark):
    df = spark.createDataFrame([(2022 * 12 + 0,), (2023 * 12 + 11,)], "m int")
    assert [r[0] for r in df.select(X.month_label("m")).collect()] == ["2022-01", "2023-12"]
