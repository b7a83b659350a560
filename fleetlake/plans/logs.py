"""Jobs over generator log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import logs as L
from fleetlake.sources import tables


def normalize_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log entries with normalised levels."""
    e = L.normalize_logs(tables.log_lines(spark, folder))
    return e.select("line_id", "ts", "raw_level", "level", "message", "source", "context")


def dropped_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that normalisation drops, with the reason."""
    return L.dropped_log_lines(tables.log_lines(spark, folder))


def query_logs(spark: SparkSession, folder: str, limit=50, since: str | None = "2024-01-02T00:00:00Z",
               level: str | None = "error") -> DataFrame:
    """A page of the newest error entries after the start of 2 January 2024 by default."""
    return L.query_logs(L.normalize_logs(tables.log_lines(spark, folder)), limit, since, level)


def log_pages_before(spark: SparkSession, folder: str) -> DataFrame:
    """Page and position of every entry when paging backwards 1,000 at a time."""
    return L.log_pages(L.normalize_logs(tables.log_lines(spark, folder)))


def log_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and runs per feed, source, level and hour."""
    return L.log_level_summary(L.normalize_logs(tables.log_lines(spark, folder)))
