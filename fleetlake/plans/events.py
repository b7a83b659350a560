"""Jobs over landed event lines: bronze scan, record checks, integrity, duplicates, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.operators import batches as B
from fleetlake.operators.companies import company_bronze, first_valid_companies
from fleetlake.operators.integrity import check_integrity as _check_integrity, mark_duplicates
from fleetlake.operators.quality import quality_profile_events as _profile
from fleetlake.operators.silver import event_checks
from fleetlake.sources import bronze, tables


def read_event_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Event record lines as text fields with the list of absent keys."""
    return bronze.read_event_bronze(tables.event_lines(spark, folder))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient verdict and parsed instant of every non-blank event line."""
    return event_checks(tables.event_lines(spark, folder)).select("line_id", "is_valid", "ts")


def flag_event_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Strict flags of every non-blank event line."""
    df = event_checks(tables.event_lines(spark, folder))
    return df.select("line_id", (F.size("quality_flags") == 0).alias("quality_is_valid"), "quality_flags")


def _companies(spark: SparkSession, folder: str) -> DataFrame:
    return first_valid_companies(company_bronze(tables.company_lines(spark, folder)))


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown-company, onboarding and boundary flags of lenient-valid events."""
    valid = event_checks(tables.event_lines(spark, folder)).where("is_valid")
    return _check_integrity(valid.select("line_id", "company_id", "batch_id", "ts"), _companies(spark, folder))


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient-valid events marked as kept or duplicate per driver and instant."""
    valid = event_checks(tables.event_lines(spark, folder)).where("is_valid")
    marked = mark_duplicates(valid.select("line_id", "event_id", "driver_id", "ts"))
    return marked.select("line_id", "driver_id", "ts", "is_duplicate", "kept_line_id")


def assign_batches(spark: SparkSession, folder: str, width_seconds: int = 900, anchor: str = "epoch") -> DataFrame:
    """Interval of every non-blank line's valid instant (nulls for lines without one)."""
    df = event_checks(tables.event_lines(spark, folder)).select("line_id", "ts")
    return B.assign_batches(df, "ts", width_seconds, anchor)


def event_type_mix_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and UTC day: events by type and distinct drivers, repeats of a driver's instant removed."""
    valid = event_checks(tables.event_lines(spark, folder)).where("is_valid")
    return B.event_type_mix(valid)


def quality_profile_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feed counts of missing fields, nulls, bad enums, bad times and failing lines."""
    return _profile(event_checks(tables.event_lines(spark, folder)))
