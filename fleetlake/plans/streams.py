"""Streaming jobs over the stored tables, run to completion and read back.

Each job reads a stored table as a stream (``availableNow``), writes below a fresh folder in the
shared checkpoint root, and returns the final result. A micro-batch takes all files that have landed, so that
every core has lines to check and an hour of silver is written once. The same functions of
:mod:`fleetlake.streaming.jobs` run unbounded against a live landing zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.silver import read_silver
from fleetlake.session import scratch_dir
from fleetlake.sources import tables
from fleetlake.streaming import jobs


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row and corrupt counts per feed and batch from the event lines read as a stream."""
    work = scratch_dir(spark, "quality-stream")
    q = jobs.start_quality_metrics(jobs.read_line_stream(spark, _table_path(folder, "event_lines")),
                                   f"{work}/sink", f"{work}/checkpoint")
    q.awaitTermination()
    return jobs.read_quality_metrics(spark, f"{work}/sink").select(
        "feed", "batch_id", "interval_start", "row_count", "corrupt_count", "corrupt_pct")


def stream_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows produced by the streaming ingestion of the event lines."""
    work = scratch_dir(spark, "silver-stream")
    q = jobs.start_silver(jobs.read_line_stream(spark, _table_path(folder, "event_lines")),
                          tables.company_lines(spark, folder), f"{work}/silver", f"{work}/quarantine",
                          f"{work}/metrics", f"{work}/checkpoint")
    q.awaitTermination()
    return read_silver(spark, f"{work}/silver")
