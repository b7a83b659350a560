"""Batches that are missing, late or miscounted, beside what their feed logged around that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlake.functions.arrays import string_set
from fleetlake.functions.timefmt import MICROS_PER_SECOND, add_seconds, floor_div, seconds_between
from fleetlake.sources.bronze import feed_of_path

LATE_SECONDS = 60  # after the interval's end
LOG_SECONDS = 3_600  # after the interval's end, in which log entries still count
SLOT_SECONDS = 900


def batch_problems(counted: DataFrame, stored: DataFrame) -> DataFrame:
    """``feed, batch_id, interval_start, interval_end, problems`` of every batch that has one.

    ``counted`` has a row per expected batch with its recounted lines, ``stored`` the metadata that feeds
    wrote, perhaps several rows for a batch. Problems: ``no_metadata``, ``late`` and ``counts_differ``.
    """
    told = stored.select("feed", "batch_id", F.col("event_count").alias("_valid"), F.col("corrupted_count").alias("_corrupt"),
                         (seconds_between(F.col("generation_time"), F.col("interval_end")) > LATE_SECONDS).alias("_late"))
    differs = (F.col("_valid") != F.col("event_count")) | (F.col("_corrupt") != F.col("corrupted_count"))
    joined = counted.join(told, ["feed", "batch_id"], "left").groupBy("feed", "batch_id", "interval_start", "interval_end").agg(
        (F.count("_late") == 0).alias("_missing"), F.bool_or("_late").alias("_late"), F.bool_or(differs).alias("_differs"))
    named = {"_missing": "no_metadata", "_late": "late", "_differs": "counts_differ"}
    problems = string_set(F.array(*[F.when(F.col(column), F.lit(name)) for column, name in named.items()]))
    return joined.select("feed", "batch_id", "interval_start", "interval_end", problems.alias("problems")).where(F.size("problems") > 0)


def batch_incidents(problems: DataFrame, entries: DataFrame) -> DataFrame:
    """``problems`` with the ``warnings``, ``errors`` and ``last_error`` that the feed logged from the batch's start
    until an hour after its end.

    ``entries`` are normalised log entries. One entry may count for several batches. Times are matched by
    slots: a batch asks for the few slots that its time covers, and an entry lies in one of them.
    """
    slot = lambda ts: floor_div(F.unix_micros(ts), SLOT_SECONDS * MICROS_PER_SECOND)
    until = add_seconds(F.col("interval_end"), LOG_SECONDS)
    asked = problems.select("feed", "batch_id", "interval_start", until.alias("until"),
                            F.explode(F.sequence(slot("interval_start"), slot(until))).alias("slot"))
    bad = entries.where(F.col("level").isin("warning", "error", "critical")).select(
        feed_of_path(F.col("path")).alias("feed"), slot("ts").alias("slot"), "ts", "level", "message", "line_id")
    near = asked.join(bad, ["feed", "slot"]).where("ts >= interval_start AND ts < until")
    error = F.col("level") != "warning"
    logged = near.groupBy("feed", "batch_id").agg(
        F.count_if(~error).alias("warnings"), F.count_if(error).alias("errors"),
        F.max(F.when(error, F.struct("ts", "line_id", "message")))["message"].alias("last_error"))
    return problems.join(logged, ["feed", "batch_id"], "left").fillna(0, ["warnings", "errors"])
