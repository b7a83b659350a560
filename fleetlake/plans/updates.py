"""Jobs that bring stored silver up to date after the first load: later files, repairs, later companies.

Each builds its tables below the shared checkpoint folder and returns what the update did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.operators import silver as S
from fleetlake.operators.companies import company_bronze, first_valid_companies
from fleetlake.session import scratch_dir
from fleetlake.sources import tables


def _stores(spark: SparkSession, name: str) -> tuple[str, str, str]:
    work = scratch_dir(spark, name)
    return f"{work}/silver", f"{work}/quarantine", f"{work}/changes"


def silver_changes(spark: SparkSession, folder: str, cutoff: str = "2024-01-02T00:00:00Z") -> DataFrame:
    """Silver rows added or changed by the files that landed after ``cutoff``.

    Silver is written from the earlier files first. Only the later lines are then parsed, and only the hours
    they touch are rewritten.
    """
    lines, companies = tables.event_lines(spark, folder), tables.company_lines(spark, folder)
    early = tables.landing_files(spark, folder).where(F.col("modified_at") <= F.lit(cutoff).cast("timestamp")).select("path")
    silver, quarantine, changes = _stores(spark, "silver-changes")
    S.write_silver(lines.join(early, "path", "left_semi"), companies, silver, quarantine)
    S.write_silver(lines.join(early, "path", "left_anti"), companies, silver, quarantine, changes_path=changes)
    return S.read_changes(spark, changes).select("change", *S.SILVER_COLUMNS)


def recover_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines that a plain repair brings into silver, with the repaired fields."""
    silver, quarantine, recovered = _stores(spark, "silver-recovery")
    S.write_silver(tables.event_lines(spark, folder), tables.company_lines(spark, folder), silver, quarantine)
    return S.recover_quarantined(spark, silver, quarantine, recovered)


def admit_late_companies(spark: SparkSession, folder: str, cutoff: str = "2023-12-30T00:00:00Z") -> DataFrame:
    """Event lines that reach silver once the companies created from ``cutoff`` on have landed."""
    companies = tables.company_lines(spark, folder)
    known = company_bronze(companies)
    late = first_valid_companies(known).where(F.col("created_at") >= F.lit(cutoff).cast("timestamp")).select("company_id")
    early = companies.join(known.join(late, "company_id").select("line_id"), "line_id", "left_anti")
    silver, quarantine, changes = _stores(spark, "late-companies")
    S.write_silver(tables.event_lines(spark, folder), early, silver, quarantine)
    S.admit_late_companies(companies, silver, quarantine, changes)
    return S.read_changes(spark, changes).select("line_id", *S.SILVER_COLUMNS, "replaced_event_id")
