"""Instants fall into the interval that starts at or before them, whatever the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.timefmt import batch_id_instant, format_batch_id, parse_instant
from fleetlake.operators.batches import assign_batches

UTC = dt.timezone.utc


@pytest.mark.parametrize("width", [7, 90, 900, 1800])
def test_intervals_tile_the_day(spark, width):
    leap_day = dt.datetime(2028, 2, 29, tzinfo=UTC)
    instants = [leap_day + dt.timedelta(seconds=s, microseconds=u) for s in range(3, 86_400, 4_999) for u in (0, 1, 999_999)]
    rows = assign_batches(spark.createDataFrame([(t,) for t in instants], "ts timestamp").withColumn("us", F.unix_micros("ts")),
                          "ts", width, "epoch").select("us", F.unix_micros("batch_start").alias("a"), F.unix_micros("batch_end").alias("b"))
    for r in rows.collect():
        assert r["a"] <= r["us"] < r["b"] and r["b"] - r["a"] == width * 10 ** 6 and r["a"] % (width * 10 ** 6) == 0


def test_hour_anchor_restarts_every_hour(spark):
    at = dt.datetime(2031, 7, 4, 6, 59, 30, tzinfo=UTC)  # 50 minutes do not divide an hour
    row = assign_batches(spark.createDataFrame([(at,)], "ts timestamp"), "ts", 3000, "hour").first()
    assert row["batch_id"] == "20310704T065000Z"


def test_batch_ids_and_times_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        ids = ["20280229T233000Z", "20280230T000000Z", "20280229T233000Z\n", None]
        found = spark.createDataFrame([(i,) for i in ids], "id string").select(format_batch_id(batch_id_instant(F.col("id"))).alias("x"))
        assert [r["x"] for r in found.collect()] == ["20280229T233000Z", None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_time_ends_where_its_text_ends(spark):
    texts = ["2028-02-29T10:00:00Z", "2028-02-29T10:00:00Z\n", "2028-02-29T10:00:00", "2028-02-29T10:00:00\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t")).isNotNull().alias("ok"))
    assert [r["ok"] for r in found.collect()] == [True, False, True, False]
