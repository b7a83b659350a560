"""Jobs over the companies landing."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.operators import companies as C
from fleetlake.operators.quality import quality_profile_companies as _profile
from fleetlake.session import scratch_dir
from fleetlake.sources import tables

log = logging.getLogger(__name__)

# Cutoff of the eligibility view when no other is given.
DEFAULT_CUTOFF = datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return C.company_bronze(tables.company_lines(spark, folder))


def read_company_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Company record lines with raw text, absent keys, lenient verdict and typed values."""
    return C.read_company_bronze(tables.company_lines(spark, folder))


def validate_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient verdict of every non-blank company line."""
    return _bronze(spark, folder).select("line_id", "is_valid")


def flag_company_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Strict flags of every non-blank company line."""
    return _bronze(spark, folder).select("line_id", (F.size("quality_flags") == 0).alias("quality_is_valid"),
                                         "quality_flags")


def company_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the typed company table, one row per stored id, and returns it."""
    return tables.stored(C.company_dimension(_bronze(spark, folder)), scratch_dir(spark, "companies"))


def append_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the companies landing to an empty store and returns the lines written."""
    path = scratch_dir(spark, "company-lines")
    counts = C.write_companies(_bronze(spark, folder), path)
    log.info("company lines written: %(written)d, discarded: %(discarded)d", counts)
    return spark.read.parquet(path)


def company_roster_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids landed on two or more lines."""
    return C.roster_conflicts(_bronze(spark, folder))


def eligible_companies(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Valid companies created strictly before the cutoff."""
    c = C.first_valid_companies(_bronze(spark, folder))
    return C.eligible_at(c, F.lit(cutoff).cast("timestamp")).select("company_id", "created_at", "active", "line_id")


def eligible_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible and newly eligible companies at every stored interval start."""
    return C.eligible_counts(C.first_valid_companies(_bronze(spark, folder)), tables.batch_meta(spark, folder))


def onboarding_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Companies per onboarding wave and the gap between waves against the hourly schedule."""
    return C.onboarding_waves(C.company_dimension(_bronze(spark, folder)))


def quality_profile_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of company lines missing fields, with nulls, bad values or any issue."""
    return _profile(_bronze(spark, folder))
