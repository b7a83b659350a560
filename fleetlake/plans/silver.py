"""Jobs of the silver layer and the quality views over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.operators import quality as Q
from fleetlake.operators.silver import assess_events, classify, read_quarantine, read_silver, silver_rows, write_silver
from fleetlake.session import scratch_dir
from fleetlake.sources import tables


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return classify(assess_events(tables.event_lines(spark, folder), tables.company_lines(spark, folder)))


def _written(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Writes silver and quarantine of all event lines below the shared checkpoint folder."""
    work = scratch_dir(spark, "silver")
    write_silver(tables.event_lines(spark, folder), tables.company_lines(spark, folder), f"{work}/silver",
                 f"{work}/quarantine")
    return f"{work}/silver", f"{work}/quarantine"


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver and quarantine, and returns the accepted, deduplicated events."""
    return read_silver(spark, _written(spark, folder)[0])


def bronze_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver and quarantine, and returns every line kept out of silver with all its reasons."""
    return read_quarantine(spark, _written(spark, folder)[1])


def quality_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per validity and flag combination, largest first."""
    return Q.quality_breakdown(assess_events(tables.event_lines(spark, folder), tables.company_lines(spark, folder)))


def quality_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and batch hour: lines, silver, quarantined, duplicates and corrupt share."""
    return Q.quality_by_hour(_classified(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per feed and reason with their share of the feed's lines."""
    return Q.quarantine_summary(_classified(spark, folder))


def company_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Silver events per company, feed, date and hour: count, trucks, first and last instant."""
    s = silver_rows(_classified(spark, folder))
    return s.groupBy("company_id", "feed", "date", "hour").agg(
        F.count("*").alias("events"), F.count_distinct("truck_id").alias("trucks"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def quality_examples(spark: SparkSession, folder: str) -> DataFrame:
    """First clean and first corrupt line of events and companies."""
    return Q.quality_examples(tables.event_lines(spark, folder), tables.company_lines(spark, folder))


def silver_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: landed and silver batches and the lag of the latest silver instant."""
    return Q.silver_freshness(_classified(spark, folder))
