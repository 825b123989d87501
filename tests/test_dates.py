import datetime

from pyspark.sql import functions as F

from sparkmine.functions.dates import utc_date, within_utc_day
from sparkmine.sources.parsers import DIGITS, PLAIN_DECIMAL, RATING_TOKEN
from sparkmine.sources.sinks import result_path


def test_utc_days_in_another_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_seconds(1772409600 + n * 86399) AS at FROM VALUES (0), (1), (-1) AS t(n)")
        second = datetime.date(2026, 3, 2)
        found = times.select(utc_date("at").alias("day"), within_utc_day("at", second).alias("inside")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(row["day"], row["inside"]) for row in found] == [(second, True), (second, True), (datetime.date(2026, 3, 1), False)]


def test_tokens_do_not_end_in_a_carriage_return(spark):
    one = spark.range(1)
    for pattern, good in ((DIGITS, "7"), (PLAIN_DECIMAL, "2.5"), (RATING_TOKEN, "2")):
        assert one.select(F.lit(good).rlike(pattern), F.lit(good + "\r").rlike(pattern)).first()[:] == (True, False)


def test_inputs_of_one_name_have_their_own_results(spark):
    assert result_path(spark, "/a/tables", "x") != result_path(spark, "/b/tables", "x")
