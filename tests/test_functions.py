import datetime as dt

from pyspark.sql import functions as F

from portflow.functions import parse_month, share_band, share_of
from portflow.functions.dates import utc_date


def test_parse_month_accepts_only_three_letter_month_and_four_digit_year(spark):
    texts = ["Jan 2024", "JAN 2024", " feb 2024 ", "Sep 1999", "2024-01", "January 2024", "Jan 24",
             "Jan  2024", "Foo 2024", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r.m for r in df.select(parse_month("date").alias("m")).collect()]
    d = dt.date
    assert got == [d(2024, 1, 1), d(2024, 1, 1), d(2024, 2, 1), d(1999, 9, 1), None, None, None,
                   None, None, None, None]


def test_share_bands_follow_inclusive_edges(spark):
    shares = [0.0, 0.2, 0.2000001, 0.4, 0.6, 0.8, 1.0, 1.0000001, -0.0000001, None]
    df = spark.createDataFrame([(s,) for s in shares], "s double")
    got = [r.b for r in df.select(share_band("s").alias("b")).collect()]
    assert got == ["0-20%", "0-20%", "20-40%", "20-40%", "40-60%", "60-80%", "80-100%", "N/A", "N/A", "N/A"]


def test_share_of_is_null_for_zero_or_missing_total(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 4), (1, None), (20000001, 100000000)], "p long, t long")
    got = [r.s for r in df.select(share_of("p", "t").alias("s")).collect()]
    assert got[:4] == [0.25, None, None, None]
    assert got[4] == 20000001 / 100000000 and got[4] > 0.2


def test_utc_date_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1_704_067_200_000_000,)], "us long")  # 2024-01-01 00:00 UTC
        got = df.select(utc_date(F.timestamp_micros("us")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.date(2024, 1, 1)
