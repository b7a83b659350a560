"""Reports on what drivers, companies and feeds did, over silver events, batch metadata and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.operators import driving as D
from fleetlake.operators.batches import batch_metadata
from fleetlake.operators.companies import company_bronze, first_valid_companies
from fleetlake.operators.incidents import batch_incidents as incidents_of, batch_problems
from fleetlake.operators.logs import normalize_logs
from fleetlake.operators.silver import event_checks, to_silver
from fleetlake.session import scratch_dir
from fleetlake.sources import tables


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return to_silver(tables.event_lines(spark, folder), tables.company_lines(spark, folder))


def driving_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's stints behind the wheel, with their length and deliveries."""
    return D.driving_stints(_silver(spark, folder))


def driver_day_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the driver-hours report, a folder for each date, and returns it."""
    report = f"{scratch_dir(spark, 'driver-hours')}/report"
    D.driver_day_hours(driving_stints(spark, folder)).hint("rebalance", "date").write.partitionBy("date").parquet(report)
    return spark.read.parquet(report).select("driver_id", "date", "driving_seconds", "parts", "longest_seconds", "first_start", "last_end")


def company_silences(spark: SparkSession, folder: str, limit_seconds: int = 3600) -> DataFrame:
    """Stretches of more than an hour in which an onboarded company sent no usable event."""
    span = tables.batch_meta(spark, folder).agg(F.unix_micros(F.min("interval_start")), F.unix_micros(F.max("interval_end"))).first()
    start, end = (F.timestamp_micros(F.lit(micros).cast("long")) for micros in span)
    companies = first_valid_companies(company_bronze(tables.company_lines(spark, folder)))
    return D.company_silences(_silver(spark, folder), companies, start, end, limit_seconds)


def batch_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, late and miscounted batches with the warnings and errors that their feed logged around that time."""
    counted = batch_metadata(event_checks(tables.event_lines(spark, folder)), tables.feed_configs(spark, folder))
    problems = batch_problems(counted, tables.batch_meta(spark, folder))
    found = incidents_of(problems, normalize_logs(tables.log_lines(spark, folder)))
    return found.select("feed", "batch_id", "interval_start", "problems", "warnings", "errors", "last_error")
