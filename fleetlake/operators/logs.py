"""Generator log lines: normalisation, audit of dropped lines, paging and summaries.

A log line is a JSON object with ``timestamp``, ``component``, ``run_id``, ``level``, ``message``
and ``metadata``. It is usable when its timestamp is a real time (zone optional, zone-less read
as UTC). Levels are normalised: ``WARN`` and ``WARNING`` in any case become ``warning``, others
are lower-cased, and an absent or null level becomes ``none``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.contracts import Contract, Field
from fleetlake.functions import jsonfields as J
from fleetlake.functions.timefmt import parse_instant, utc_hour_start
from fleetlake.operators.ranking import global_row_number
from fleetlake.sources.bronze import feed_of_path, kind_col, parse_records, settle

LOG = Contract(entity="log", fields=(
    Field("timestamp", json_type="timestamp"), Field("component"), Field("run_id"), Field("level"),
    Field("message"), Field("metadata"),
))

DEFAULT_LIMIT, MAX_LIMIT = 100, 1000
# Level names a caller may filter on.
LEVEL_NAMES = ("debug", "info", "warning", "error")


def parse_logs(lines: DataFrame) -> DataFrame:
    """Every log line parsed, with ``ts`` for usable ones and ``drop_reason`` for the rest."""
    p = parse_records(lines, LOG)
    tk = F.col(kind_col("timestamp"))
    p = p.withColumn("ts", F.when(tk == J.STRING, parse_instant(F.col("timestamp"))))
    reason = (F.when(F.col("is_blank"), F.lit("blank"))
              .when(~F.col("is_object"), F.lit("unparseable_json"))
              .when(tk.isin(J.ABSENT, J.NULL), F.lit("missing_timestamp"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp")))
    return settle(p.withColumn("drop_reason", reason))


def normalize_level(raw: Column) -> Column:
    up = F.upper(raw)
    return F.when(raw.isNull(), F.lit("none")).when(up.isin("WARN", "WARNING"), F.lit("warning")).otherwise(F.lower(raw))


def normalize_logs(lines: DataFrame) -> DataFrame:
    """Typed entries ``line_id, ts, raw_level, level, message, source, context`` (plus ``path``, ``run_id``)."""
    p = parse_logs(lines).where(F.col("drop_reason").isNull())
    return p.select("line_id", "path", "ts", F.col("level").alias("raw_level"), normalize_level(F.col("level")).alias("level"),
                    "message", F.col("component").alias("source"),
                    F.coalesce(F.col("metadata"), F.lit("{}")).alias("context"), "run_id")


def dropped_log_lines(lines: DataFrame) -> DataFrame:
    """Lines normalisation drops, with the reason."""
    return parse_logs(lines).where(F.col("drop_reason").isNotNull()).select("line_id", "path",
                                                                           F.col("drop_reason").alias("reason"))


def clamp_limit(limit) -> int:
    """``limit`` clamped to 1..1000; 100 when it is not a number."""
    try:
        return max(1, min(MAX_LIMIT, int(limit)))
    except (TypeError, ValueError):
        return DEFAULT_LIMIT


def query_logs(entries: DataFrame, limit=DEFAULT_LIMIT, since: str | None = None, level: str | None = None) -> DataFrame:
    """One page of the newest entries after ``since`` and of ``level``.

    ``since`` that is not a real time and an unknown ``level`` are ignored. The level filter
    matches the upper-cased name against the stored level as written. The page is a distributed
    top-k; ``cursor`` is the oldest time of a full page, else null.
    """
    n = clamp_limit(limit)
    df = entries
    if since is not None:
        cut = parse_instant(F.lit(since))
        df = df.where(cut.isNull() | (F.col("ts") > cut))
    if isinstance(level, str) and level.lower() in LEVEL_NAMES:
        df = df.where(F.col("raw_level") == level.upper())
    page = df.orderBy(F.col("ts").desc(), F.col("line_id").desc()).limit(n)
    w = Window.orderBy(F.col("ts").desc(), F.col("line_id").desc())
    everything = Window.partitionBy(F.lit(1))
    return page.select(
        F.row_number().over(w).alias("rank"), "line_id", "ts", "level", "message", "source",
        F.when(F.count("*").over(everything) == n, F.min("ts").over(everything)).alias("cursor"))


def log_pages(entries: DataFrame, page_size: int = 1000) -> DataFrame:
    """Every entry's page and position when paging newest first with a ``(ts, line_id)`` keyset.

    Keyset pages of a total order are consecutive runs of it, so page and position follow from
    the global row number: no entry is lost or repeated across a page break, whatever the ties.
    """
    ranked = global_row_number(entries.select("line_id", "ts"), [F.col("ts").desc(), F.col("line_id").desc()], "_rn")
    i = F.col("_rn") - 1
    return ranked.select("line_id", "ts", (F.floor(i / page_size) + 1).cast("int").alias("page"),
                         (F.pmod(i, F.lit(page_size)) + 1).cast("int").alias("pos"))


def log_level_summary(entries: DataFrame) -> DataFrame:
    """Entries and distinct runs per feed, source, level and UTC hour."""
    return (entries.groupBy(feed_of_path(F.col("path")).alias("feed"), "source", "level",
                            utc_hour_start(F.col("ts")).alias("hour"))
            .agg(F.count("*").alias("entries"), F.count_distinct("run_id").alias("runs")))
