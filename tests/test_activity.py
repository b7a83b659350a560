"""Driving stints, driver hours, company silences and batch incidents on made-up rows with hand-written answers."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import driving as D
from fleetlake.operators.incidents import batch_incidents, batch_problems
from fleetlake.operators.logs import normalize_logs
from tests.rows import lines

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(text, days=0):
    hour, minute = map(int, text.split(":"))
    return DAY + dt.timedelta(days=days, hours=hour, minutes=minute)


def _silver(spark, rows):
    return spark.createDataFrame(rows, "driver_id string, company_id string, event_type string, timestamp timestamp")


def _utc(rows):
    return [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


def test_stints_pair_starts_with_the_next_stop(spark):
    go, stop, drop = "start driving", "stopped driving", "delivered"
    silver = _silver(spark, [
        ("a", "c1", stop, at("01:00")), ("a", "c1", drop, at("01:30")),                             # stray: no stint is open
        ("a", "c1", go, at("22:00")), ("a", "c2", go, at("23:00")), ("a", "c1", drop, at("23:30")),  # a second start joins in
        ("a", "c1", stop, at("02:00", 1)), ("a", "c1", stop, at("03:00", 1)), ("a", "c1", drop, at("03:10", 1)),
        ("a", "c3", go, at("04:00", 1)), ("a", "c3", drop, at("05:00", 1)),                          # still open
        ("b", "c1", go, at("23:00")), ("b", "c1", stop, at("00:00", 1)), ("A", "c1", drop, at("09:00"))])
    stints = D.driving_stints(silver.repartition(3))
    assert stints.orderBy("driver_id", "started_at").select("driver_id", "company_id", "seconds", "starts", "deliveries").collect() == [
        ("a", "c1", 14_400.0, 2, 1), ("a", "c3", None, 1, 1), ("b", "c1", 3_600.0, 1, 0)]
    hours = D.driver_day_hours(stints).orderBy("driver_id", "date").select(
        "driver_id", F.dayofmonth("date"), "driving_seconds", "parts", (F.unix_seconds("last_end") / 3600 % 24)).collect()
    assert hours == [("a", 1, 7_200.0, 1, 0.0), ("a", 2, 7_200.0, 1, 2.0), ("b", 1, 3_600.0, 1, 0.0)]


def test_silences_lie_between_events_and_the_ends_of_the_watched_time(spark):
    silver = _silver(spark, [("d", "busy", "delivered", at(t)) for t in ("00:30", "01:30", "03:00", "03:59", "05:00")])
    companies = spark.createDataFrame([("busy", at("00:00")), ("quiet", at("02:00")), ("new", at("05:30")), ("later", at("07:00")),
                                       ("undated", None)], "company_id string, created_at timestamp")
    start, end = F.lit(at("00:10")).cast("timestamp"), F.lit(at("06:00")).cast("timestamp")
    got = D.company_silences(silver, companies, start, end).orderBy("company_id", "silent_from").select(
        "company_id", "silent_from", "silent_until", "seconds", "ongoing").collect()
    assert _utc(got) == [("busy", at("01:30"), at("03:00"), 5_400.0, False), ("busy", at("03:59"), at("05:00"), 3_660.0, False),
                         ("quiet", at("02:00"), at("06:00"), 14_400.0, True)]


def test_a_log_entry_counts_for_every_batch_it_is_near(spark):
    quarter = dt.timedelta(minutes=15)
    counted = spark.createDataFrame([("f", str(k), at("10:00") + k * quarter, at("10:15") + k * quarter, 5, 1) for k in range(4)],
                                    "feed string, batch_id string, interval_start timestamp, interval_end timestamp, "
                                    "event_count bigint, corrupted_count bigint")
    stored = spark.createDataFrame(
        [("f", "1", 5, 1, at("10:30"), at("10:31")), ("f", "2", 5, 2, at("10:45"), at("10:47")), ("f", "3", 5, 1, at("11:00"), at("11:01")),
         ("f", "3", 4, 1, at("11:00"), at("11:00")), ("g", "0", 5, 1, at("10:15"), at("10:15"))],
        "feed string, batch_id string, event_count bigint, corrupted_count bigint, interval_end timestamp, generation_time timestamp")
    entry = lambda clock, level, text: {"timestamp": f"2024-01-01T{clock}Z", "level": level, "message": text}
    log = lines(spark, [entry("09:59:59", "ERROR", "too early"), entry("10:00:00", "WARN", "w"), entry("11:10:00", "ERROR", "one"),
                        entry("11:10:00", "CRITICAL", "two"), entry("11:15:00", "ERROR", "after the first"), entry("11:20:00", "INFO", "-")],
                path="logs/f/2024-01-01/generator.log.jsonl")
    other = lines(spark, [entry("10:10:00", "ERROR", "another feed")], path="logs/g/2024-01-01/generator.log.jsonl", first_id=50)
    found = batch_incidents(batch_problems(counted, stored), normalize_logs(log.union(other)))
    assert found.orderBy("batch_id").select("batch_id", "problems", "warnings", "errors", "last_error").collect() == [
        ("0", ["no_metadata"], 1, 2, "two"), ("2", ["counts_differ", "late"], 0, 3, "after the first"),
        ("3", ["counts_differ"], 0, 3, "after the first")]
