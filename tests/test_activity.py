import datetime as dt

from pyspark.sql import functions as F

from idweave.functions.columns import count_before, hour_start, seconds_between


def test_hours_and_seconds_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-31 01:30:00.5' AS a, timestamp_ntz'2024-03-31 02:45:10' AS b")
        row = df.select(seconds_between("a", "b").alias("s"), seconds_between("b", "a").alias("r"), hour_start("b").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.s, row.r, row.h) == (4509, -4510, dt.datetime(2024, 3, 31, 2))


def test_starts_before_a_time_are_counted(spark):
    starts = [dt.datetime(2024, 1, day) for day in (2, 3, 3, 7)]
    times = [None, *[dt.datetime(2024, 1, day) for day in (1, 2, 3, 4, 7, 8)]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz").orderBy("i")
    assert [r[0] for r in df.select(count_before(F.col("t"), starts)).collect()] == [0, 0, 0, 1, 3, 3, 4]
    assert df.select(count_before(F.col("t"), [])).first()[0] == 0
