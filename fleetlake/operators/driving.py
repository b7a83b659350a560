"""Reports over silver events: driving stints, driver hours and silent companies.

Silver has one row per driver and instant, so a driver's events have a clear order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.contracts import EVENT_TYPES
from fleetlake.functions.timefmt import MICROS_PER_DAY, MICROS_PER_SECOND, floor_div, seconds_between

START, STOP, DELIVERED = EVENT_TYPES


def driving_stints(silver: DataFrame) -> DataFrame:
    """One row per stint: ``driver_id, company_id, started_at, ended_at, seconds, starts, deliveries``.

    A start opens a stint unless one is open, and the next stop closes it. Further starts and deliveries in
    between belong to it; stops and deliveries outside a stint are ignored. The last stint may be open,
    without ``ended_at`` and ``seconds``. Stints run over batches, feeds and midnight.

    All of it takes one shuffle by driver: whether a driver is driving before an event is the kind of their
    last start or stop, and the stints are numbered by a running count of openings.
    """
    order = Window.partitionBy("driver_id").orderBy("timestamp")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.when(F.col("event_type") != DELIVERED, F.col("event_type") == START)
    marked = silver.select("driver_id", "company_id", "event_type", "timestamp",
                           F.coalesce(F.last(turns, ignorenulls=True).over(earlier), F.lit(False)).alias("driving"))
    opens = (F.col("event_type") == START) & ~F.col("driving")
    numbered = marked.withColumn("stint", F.count_if(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stints = numbered.where((F.col("event_type") == START) | F.col("driving")).groupBy("driver_id", "stint").agg(
        F.min_by("company_id", "timestamp").alias("company_id"), F.min("timestamp").alias("started_at"),
        F.max(F.when(F.col("event_type") == STOP, F.col("timestamp"))).alias("ended_at"),
        F.count_if(F.col("event_type") == START).alias("starts"), F.count_if(F.col("event_type") == DELIVERED).alias("deliveries"))
    return stints.select("driver_id", "company_id", "started_at", "ended_at",
                         seconds_between(F.col("ended_at"), F.col("started_at")).alias("seconds"), "starts", "deliveries")


def driver_day_hours(stints: DataFrame) -> DataFrame:
    """Driving time per driver and UTC date, from closed stints cut at midnight.

    Columns: ``driver_id, date, driving_seconds, parts, longest_seconds, first_start, last_end``. A part that
    is cut ends or starts at midnight itself.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    days = F.sequence(floor_div(start, MICROS_PER_DAY), floor_div(end - 1, MICROS_PER_DAY))
    parts = stints.where("ended_at > started_at").select("driver_id", start.alias("start"), end.alias("end"), F.explode(days).alias("day"))
    midnight = F.col("day") * MICROS_PER_DAY
    parts = parts.select("driver_id", F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
                         F.greatest("start", midnight).alias("start"), F.least("end", midnight + MICROS_PER_DAY).alias("end"))
    length = F.col("end") - F.col("start")
    seconds = lambda micros: micros / F.lit(float(MICROS_PER_SECOND))
    return parts.groupBy("driver_id", "date").agg(
        seconds(F.sum(length)).alias("driving_seconds"), F.count("*").alias("parts"), seconds(F.max(length)).alias("longest_seconds"),
        F.timestamp_micros(F.min("start")).alias("first_start"), F.timestamp_micros(F.max("end")).alias("last_end"))


def company_silences(silver: DataFrame, companies: DataFrame, start: Column, end: Column, limit_seconds: int = 3600) -> DataFrame:
    """Stretches longer than ``limit_seconds`` in which an onboarded company has no silver event.

    Companies (``company_id, created_at``) are watched from their creation, but not before ``start``, until
    ``end``. Columns: ``company_id, silent_from, silent_until, seconds, ongoing``; a stretch that reaches
    ``end`` is ongoing.

    Events are first brought down to the earliest and latest of each company and slot of the limit's
    length. No gap within a slot is too long, and a company's slots are few however many events it has.
    """
    watched = companies.where(F.col("created_at") < end).select("company_id", F.greatest("created_at", start).alias("since"))
    slot = floor_div(F.unix_micros("timestamp"), limit_seconds * MICROS_PER_SECOND)
    inside = silver.where((F.col("timestamp") >= start) & (F.col("timestamp") <= end))
    slots = inside.groupBy("company_id", slot.alias("slot")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    slots = slots.join(watched, "company_id").where("last >= since").select(
        "company_id", F.greatest("first", "since").alias("first"), "last")
    ends = watched.select("company_id", F.explode(F.array("since", end)).alias("first")).withColumn("last", F.col("first"))
    order = Window.partitionBy("company_id").orderBy("first", "last")
    gaps = slots.union(ends).select("company_id", F.col("last").alias("silent_from"), F.lead("first").over(order).alias("silent_until"))
    length = seconds_between(F.col("silent_until"), F.col("silent_from"))
    return gaps.withColumn("seconds", length).where(F.col("seconds") > limit_seconds).withColumn(
        "ongoing", F.col("silent_until") == end)
