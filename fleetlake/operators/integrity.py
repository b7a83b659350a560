"""Referential and time checks of events, and duplicate marking.

* ``unknown_company``: no valid company has the event's id.
* ``not_onboarded``: the company has no stored creation time, or was created at or after the start
  of the event's batch interval.
* ``boundary_violation:timestamp``: the event's instant is outside ``[start, start + width)`` of
  the batch named in its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.functions.arrays import string_set
from fleetlake.functions.timefmt import add_seconds, batch_id_instant

DEFAULT_WIDTH_SECONDS = 900


def with_interval(df: DataFrame, width_seconds: int = DEFAULT_WIDTH_SECONDS) -> DataFrame:
    """Adds ``interval_start`` and ``interval_end`` from the ``batch_id`` column."""
    start = batch_id_instant(F.col("batch_id"))
    return df.withColumns({"interval_start": start, "interval_end": add_seconds(start, width_seconds)})


def join_companies(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join of events to the company set on the exact id.

    The company side holds an id and a time for each company, about 100 bytes, so it is broadcast. Left to its
    estimates, Spark may shuffle all event lines for this join.
    """
    c = companies.select(F.col("company_id").alias("_c_id"), F.col("created_at").alias("company_created_at"))
    return events.join(F.broadcast(c), events["company_id"] == c["_c_id"], "left")


def company_reasons(known: Column, created_at: Column, start: Column) -> list[Column]:
    return [F.when(~known, F.lit("unknown_company")),
            F.when(known & (created_at.isNull() | (created_at >= start)), F.lit("not_onboarded"))]


def boundary_reason(ts: Column, start: Column, end: Column) -> Column:
    outside = start.isNull() | (ts < start) | (ts >= end)
    return F.when(outside, F.lit("boundary_violation:timestamp"))


def integrity_flags() -> Column:
    """Sorted integrity reasons for a joined row with ``ts`` and interval bounds."""
    known = F.col("_c_id").isNotNull()
    parts = company_reasons(known, F.col("company_created_at"), F.col("interval_start"))
    parts.append(boundary_reason(F.col("ts"), F.col("interval_start"), F.col("interval_end")))
    return string_set(F.array(*parts))


def check_integrity(valid_events: DataFrame, companies: DataFrame,
                    width_seconds: int = DEFAULT_WIDTH_SECONDS) -> DataFrame:
    """Integrity flags of lenient-valid events (``line_id, company_id, batch_id, ts``)."""
    j = join_companies(with_interval(valid_events, width_seconds), companies)
    return j.select("line_id", "company_id", "batch_id", integrity_flags().alias("integrity_flags"))


def mark_duplicates(df: DataFrame, keys: tuple[str, ...] = ("driver_id", "ts"),
                    order: tuple[Column, ...] | None = None) -> DataFrame:
    """Adds ``kept_line_id`` and ``is_duplicate``: per key group the lowest ``event_id`` wins
    (a null id sorts last), then the lowest ``line_id``.

    One shuffle on the keys; groups are one driver at one instant, so a hot company spreads over
    many groups. Rows with a null key are never merged.
    """
    order = order or (F.col("event_id").asc_nulls_last(), F.col("line_id").asc())
    w = Window.partitionBy(*keys).orderBy(*order)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    kept = F.when(has_key, F.first("line_id").over(w)).otherwise(F.col("line_id"))
    return df.withColumn("kept_line_id", kept).withColumns({"is_duplicate": F.col("kept_line_id") != F.col("line_id")})
