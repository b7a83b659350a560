"""Batch bookkeeping: interval spines, batch metadata, manifests, feed health and audits.

Batch metadata has one row per feed interval, so it grows with feeds x time, not with events.
Window functions over it partition by feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.contracts import EVENT_TYPE_WEIGHTS, EVENT_TYPES
from fleetlake.functions.arrays import string_set
from fleetlake.functions.timefmt import (MICROS_PER_HOUR, MICROS_PER_SECOND, add_seconds, format_batch_id,
                                         seconds_between, utc_date)

DEFAULT_INTERVALS = 192


def assign_batches(df: DataFrame, ts: str, width_seconds: int, anchor: str = "epoch") -> DataFrame:
    """Adds ``batch_start``, ``batch_end`` and ``batch_id`` of the half-open interval holding ``ts``.

    ``epoch`` floors to a multiple of the width since 1970-01-01 UTC; ``hour`` floors within the
    hour, counting from its minute 0. Null instants keep their row with nulls.
    """
    if anchor not in ("epoch", "hour"):
        raise ValueError("anchor must be 'epoch' or 'hour'")
    w = width_seconds * MICROS_PER_SECOND
    m = F.unix_micros(F.col(ts))
    if anchor == "epoch":
        start = m - F.pmod(m, F.lit(w))
    else:
        hour = m - F.pmod(m, F.lit(MICROS_PER_HOUR))
        off = m - hour
        start = hour + off - F.pmod(off, F.lit(w))
    start_ts = F.timestamp_micros(start)
    return (df.withColumn("batch_start", start_ts)
            .withColumn("batch_end", F.timestamp_micros(start + F.lit(w)))
            .withColumn("batch_id", format_batch_id(start_ts)))


def interval_spine(feeds: DataFrame, n_intervals: int = DEFAULT_INTERVALS, first: int = 0) -> DataFrame:
    """One row per feed and interval ``k`` in ``first..first+n-1``: bounds, batch id and seed.

    Bounds come from the feed's origin and width, so a partial range yields the same rows as a
    full one.
    """
    ks = F.explode(F.sequence(F.lit(first), F.lit(first + n_intervals - 1)))
    s = feeds.select("feed", "origin", "interval_seconds", F.col("seed").alias("_feed_seed"), ks.alias("k"))
    start = add_seconds(F.col("origin"), F.col("k") * F.col("interval_seconds"))
    s = s.withColumn("interval_start", start)
    return s.select("feed", "k", format_batch_id(F.col("interval_start")).alias("batch_id"), "interval_start",
                    add_seconds(F.col("interval_start"), F.col("interval_seconds")).alias("interval_end"),
                    (F.col("_feed_seed") + F.col("k")).alias("seed"))


def line_counts(checked: DataFrame) -> DataFrame:
    """Per landed ``(feed, batch_id)``: valid, corrupt and total lines and extra files."""
    return checked.groupBy("feed", "batch_id").agg(
        F.count_if("is_valid").alias("event_count"), F.count_if(~F.col("is_valid")).alias("corrupted_count"),
        F.count("*").alias("total_count"), (F.count_distinct("path") - 1).cast("int").alias("rerun_files"))


def batch_metadata(checked: DataFrame, feeds: DataFrame, n_intervals: int = DEFAULT_INTERVALS) -> DataFrame:
    """Recounted metadata of every spine interval; intervals without lines get zeros."""
    counts = line_counts(checked).drop("rerun_files")
    spine = interval_spine(feeds, n_intervals)
    j = spine.join(counts, ["feed", "batch_id"], "left")
    return j.select("feed", "batch_id", "interval_start", "interval_end", "seed",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("event_count", "corrupted_count", "total_count")])


def cumulative_manifest(meta: DataFrame) -> DataFrame:
    """Running total of valid and corrupt events per feed with the latest batch id and update."""
    w = (Window.partitionBy("feed").orderBy("interval_start", "meta_path")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return meta.select(
        "feed", "batch_id", "interval_start",
        F.sum(F.col("event_count") + F.col("corrupted_count")).over(w).cast("long").alias("running_events"),
        F.col("batch_id").alias("last_batch_id"),
        F.max("generation_time").over(w).alias("last_updated"))


def current_manifest(meta: DataFrame, feeds: DataFrame) -> DataFrame:
    """The manifest of every configured feed; a feed without batches has total 0."""
    agg = meta.groupBy("feed").agg(
        F.max_by("batch_id", F.struct("interval_start", "meta_path")).alias("last_batch_id"),
        F.sum(F.col("event_count") + F.col("corrupted_count")).alias("total_events"),
        F.max("generation_time").alias("last_updated"))
    return (feeds.select("feed").join(agg, "feed", "left")
            .select("feed", "last_batch_id", F.coalesce("total_events", F.lit(0)).cast("long").alias("total_events"),
                    "last_updated"))


def reconcile_batches(checked: DataFrame, meta: DataFrame) -> DataFrame:
    """Stored against recounted counts per batch, with batches found on one side only."""
    landed = line_counts(checked).select("feed", "batch_id", F.col("event_count").alias("landed_valid"),
                                         F.col("corrupted_count").alias("landed_corrupt"), "rerun_files",
                                         F.lit(True).alias("_landed"))
    stored = meta.groupBy("feed", "batch_id").agg(F.sum("event_count").alias("stored_valid"),
                                                  F.sum("corrupted_count").alias("stored_corrupt"))
    stored = stored.withColumn("_stored", F.lit(True))
    j = stored.join(landed, ["feed", "batch_id"], "full_outer")
    both = F.col("_stored").isNotNull() & F.col("_landed").isNotNull()
    status = F.when(both, "both").when(F.col("_stored").isNotNull(), "stored_only").otherwise("landed_only")
    match = both & (F.col("stored_valid") == F.col("landed_valid")) & (F.col("stored_corrupt") == F.col("landed_corrupt"))
    return j.select("feed", "batch_id", F.col("stored_valid").cast("long"), F.col("stored_corrupt").cast("long"),
                    "landed_valid", "landed_corrupt", status.alias("status"),
                    F.coalesce(match, F.lit(False)).alias("counts_match"),
                    F.coalesce("rerun_files", F.lit(0)).cast("int").alias("rerun_files"))


def feed_health(meta: DataFrame, feeds: DataFrame, as_of: Column) -> DataFrame:
    """Per feed as of an instant: batches written, last batch time, last interval end, idle seconds."""
    agg = (meta.where(F.col("generation_time") <= as_of).groupBy("feed")
           .agg(F.count("*").alias("batches"), F.max("generation_time").alias("last_batch_time"),
                F.max("interval_end").alias("last_interval_end")))
    idle = F.round(F.greatest(seconds_between(as_of, F.col("last_batch_time")), F.lit(0.0)), 1)
    return (feeds.select("feed").join(agg, "feed", "left")
            .select("feed", F.coalesce("batches", F.lit(0)).cast("long").alias("batches"), "last_batch_time",
                    "last_interval_end", idle.alias("idle_seconds")))


def expected_per_batch(feeds: DataFrame) -> Column:
    return F.col("number_of_companies") * F.col("drivers_per_company") * F.col("event_rate_per_driver")


def rolling_volume_check(meta: DataFrame, feeds: DataFrame, n: int = 10, tolerance: float = 0.1) -> DataFrame:
    """Mean valid count of each run of ``n`` consecutive batches against the expected count."""
    w = Window.partitionBy("feed").orderBy("interval_start", "meta_path").rowsBetween(-(n - 1), 0)
    exp = feeds.select("feed", expected_per_batch(feeds).cast("double").alias("expected"))
    r = (meta.select("feed", "batch_id", "interval_start", "meta_path",
                     F.count("*").over(w).cast("int").alias("frame"),
                     F.avg("event_count").over(w).alias("rolling_mean"))
         .join(exp, "feed", "left"))
    within = F.when(F.col("frame") >= n, F.abs(F.col("rolling_mean") - F.col("expected")) <= tolerance * F.col("expected"))
    return r.select("feed", "batch_id", "frame", "rolling_mean", "expected", within.alias("within"))


def feed_cadence(meta: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Gap to the feed's previous batch against the schedule, and records per second."""
    w = Window.partitionBy("feed").orderBy("generation_time", "batch_id")
    gap = seconds_between(F.col("generation_time"), F.lag("generation_time").over(w))
    r = meta.select("feed", "batch_id", gap.alias("gap_seconds"),
                    seconds_between(F.col("interval_end"), F.col("interval_start")).alias("schedule_seconds"),
                    (F.col("event_count") + F.col("corrupted_count")).alias("_records"))
    return r.select("feed", "batch_id", "gap_seconds", "schedule_seconds",
                    (F.abs(F.col("gap_seconds") - F.col("schedule_seconds")) <= tolerance_seconds).alias("on_schedule"),
                    F.when(F.col("gap_seconds") != 0, F.col("_records") / F.col("gap_seconds")).alias("records_per_second"))


def batch_lateness(meta: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Batches whose metadata was written more than the threshold after their interval ended."""
    late = seconds_between(F.col("generation_time"), F.col("interval_end"))
    return (meta.select("feed", "batch_id", "interval_end", "generation_time", late.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))


def batch_meta_consistency(meta: DataFrame, feeds: DataFrame) -> DataFrame:
    """Stored metadata against its naming rule, its feed's width, alignment and seed."""
    f = feeds.select("feed", "origin", "interval_seconds", F.col("seed").alias("_feed_seed"), F.lit(True).alias("_cfg"))
    j = meta.join(f, "feed", "left")
    offset_us = F.unix_micros("interval_start") - F.unix_micros("origin")
    width_us = F.col("interval_seconds") * MICROS_PER_SECOND
    whole = F.pmod(offset_us, width_us) == 0
    k = F.floor(offset_us / width_us)
    aligned = whole & (offset_us >= 0)
    return j.select(
        "feed", "batch_id",
        (F.col("batch_id") == format_batch_id(F.col("interval_start"))).alias("id_ok"),
        (F.unix_micros("interval_end") - F.unix_micros("interval_start") == width_us).alias("width_ok"),
        aligned.alias("aligned_ok"),
        (whole & (F.col("seed") == F.col("_feed_seed") + k)).alias("seed_ok"),
        (F.col("generation_time") >= F.col("interval_end")).alias("after_end_ok"))


def implied_defect_share(error_rate: Column, p_missing: Column, p_null: Column, p_timestamp: Column,
                         p_enum: Column) -> Column:
    """Share of rows the defect settings change: the gate times the chance that any step hits."""
    return F.coalesce(error_rate, F.lit(0.0)) * (1 - (1 - p_missing) * (1 - p_null) * (1 - p_timestamp) * (1 - p_enum))


def defect_rate_check(checked: DataFrame, feeds: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Per feed: landed corrupt share against the share its defect settings imply."""
    agg = checked.groupBy("feed").agg(F.count("*").alias("lines"), F.count_if(~F.col("is_valid")).alias("corrupt"))
    exp = implied_defect_share(F.col("error_rate"), F.col("p_missing"), F.col("p_null"), F.col("p_timestamp"),
                               F.col("p_enum"))
    j = feeds.select("feed", exp.alias("expected")).join(agg, "feed", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    observed = F.when(lines > 0, F.col("corrupt") / lines)
    return j.select("feed", lines.alias("lines"), F.coalesce("corrupt", F.lit(0)).cast("long").alias("corrupt"),
                    observed.alias("observed"), "expected",
                    F.when(observed.isNotNull(), F.abs(observed - F.col("expected")) <= tolerance).alias("within"))


def distribution_check(valid: DataFrame, feeds: DataFrame, n_intervals: int = DEFAULT_INTERVALS,
                       share_tolerance: float = 0.02, volume_tolerance: float = 0.1) -> DataFrame:
    """Observed type shares and volume of valid lines per feed against weights and expected mean."""
    weights = F.array(*[F.struct(F.lit(t).alias("event_type"), F.lit(w).alias("expected_share"))
                        for t, w in zip(EVENT_TYPES, EVENT_TYPE_WEIGHTS)])
    counts = valid.groupBy("feed", "event_type").agg(F.count("*").alias("observed"))
    grid = feeds.select("feed", (expected_per_batch(feeds) * n_intervals).cast("double").alias("volume_expected"),
                        F.inline(weights))
    j = grid.join(counts, ["feed", "event_type"], "left").withColumn("observed", F.coalesce("observed", F.lit(0)).cast("long"))
    total = F.sum("observed").over(Window.partitionBy("feed"))
    j = j.withColumn("_total", total)
    share = F.when(F.col("_total") > 0, F.col("observed") / F.col("_total"))
    return j.select("feed", "event_type", "observed", share.alias("share"), "expected_share",
                    (F.abs(share - F.col("expected_share")) <= share_tolerance).alias("share_ok"), "volume_expected",
                    (F.abs(F.col("_total") - F.col("volume_expected")) <= volume_tolerance * F.col("volume_expected"))
                    .alias("volume_ok"))


def validate_feed_configs(feeds: DataFrame) -> DataFrame:
    """Sorted problem codes of each feed's settings; ``ok`` when there are none."""
    def out_of_unit(c: str) -> Column:
        v = F.col(c) if c != "error_rate" else F.coalesce(F.col(c), F.lit(0.0))
        return F.when((v < 0) | (v > 1), F.lit(f"out_of_range:{c}"))
    budget = F.col("budget_enabled")
    parts = [F.when(F.col("extra_keys").isNotNull(), F.lit("unknown_keys"))]
    parts += [F.when(F.col(c) <= 0, F.lit(f"not_positive:{c}"))
              for c in ("number_of_companies", "drivers_per_company", "event_rate_per_driver")]
    parts += [out_of_unit(c) for c in ("error_rate", "p_missing", "p_null", "p_timestamp", "p_enum", "p_duplicate",
                                       "p_boundary")]
    parts += [F.when(budget & ((F.col("companies_per_batch") < 1) | (F.col("companies_per_batch") > 100)),
                     F.lit("out_of_range:companies_per_batch")),
              F.when(budget & (F.col("min_events") < 1), F.lit("out_of_range:min_events")),
              F.when(budget & (F.col("max_events") < F.col("min_events")), F.lit("out_of_range:max_events"))]
    problems = string_set(F.array(*parts))
    return feeds.select("feed", (F.size(problems) == 0).alias("ok"), problems.alias("problems"))


def missing_intervals(feeds: DataFrame, meta: DataFrame, n_intervals: int = DEFAULT_INTERVALS) -> DataFrame:
    """Spine intervals with no stored metadata row of the same feed and batch id."""
    spine = interval_spine(feeds, n_intervals)
    return spine.join(meta.select("feed", "batch_id"), ["feed", "batch_id"], "left_anti")


def event_type_mix(valid: DataFrame) -> DataFrame:
    """Per company and UTC day: events by type and distinct drivers, one event per driver and instant.

    The repeat removal keeps, per driver and instant, the line with the lowest event id (then
    line id); it is an aggregate, so repeats are combined before the shuffle.
    """
    key = F.struct(F.col("event_id").isNull().alias("n"), F.col("event_id").alias("e"), F.col("line_id").alias("l"))
    one = (valid.groupBy("driver_id", "ts")
           .agg(F.min_by(F.struct("company_id", "event_type"), key).alias("r"))
           .select("driver_id", "ts", F.col("r.company_id").alias("company_id"), F.col("r.event_type").alias("event_type")))
    et = F.col("event_type")
    return one.groupBy("company_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("events"), F.count_if(et == EVENT_TYPES[0]).alias("starts"),
        F.count_if(et == EVENT_TYPES[1]).alias("stops"), F.count_if(et == EVENT_TYPES[2]).alias("deliveries"),
        F.count_distinct("driver_id").alias("drivers"))


def landing_inventory(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per expected dataset and feed: present, bytes, files, batches and last modification."""
    per_feed = F.explode(F.array(*[F.lit(d) for d in ("events", "batch_meta", "logs")]))
    companies = F.struct(F.lit("companies").alias("dataset"), F.lit(None).cast("string").alias("feed"))
    expected = (feeds.select(per_feed.alias("dataset"), "feed")
                .unionByName(files.sparkSession.range(1).select(F.inline(F.array(companies)))))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    counted = files.where(~(name.startswith("_") | name.startswith(".")))
    batch = F.when(F.col("dataset") == "events", F.regexp_extract("path", r"batch_id=([^/]+)", 1))
    agg = counted.groupBy("dataset", "feed").agg(
        F.sum("size_bytes").alias("bytes"), F.count("*").alias("files"),
        F.count_distinct(F.when(batch != "", batch)).alias("batches"), F.max("modified_at").alias("last_modified"),
        F.count_if(F.col("size_bytes") > 0).alias("_nonempty"))
    j = expected.join(agg, (expected["dataset"] == agg["dataset"]) & expected["feed"].eqNullSafe(agg["feed"]), "left")
    is_events = expected["dataset"] == "events"
    return j.select(expected["dataset"], expected["feed"],
                    (F.coalesce(F.col("_nonempty"), F.lit(0)) > 0).alias("present"),
                    F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
                    F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
                    F.when(is_events, F.coalesce(F.col("batches"), F.lit(0))).cast("long").alias("batches"),
                    "last_modified")


def rerun_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Batches landed in more than one event file, and whether the copies hold the same lines.

    ``lines`` are physical lines ``(path, line_no, line)``; ``files`` is the landing listing
    ``(path, modified_at)``. Copies are compared as multisets of ``(line_no, line)``: each pair is
    counted per file, and the copies are identical when every pair occurs in every copy equally
    often; ``differing_lines`` counts the pairs that are not. This is exact and linear in the lines
    for any number of copies; no pair of files or of rows is ever formed. Only batches with copies reach the line comparison (a semi join on the
    per-batch file counts, which hold one row per batch).
    """
    from fleetlake.sources.bronze import batch_id_of_path, feed_of_path
    located = lines.select(feed_of_path(F.col("path")).alias("feed"), batch_id_of_path(F.col("path")).alias("batch_id"),
                           "path", "line_no", "line").where(F.col("batch_id").isNotNull())
    per_file = located.groupBy("feed", "batch_id", "path").agg(F.count("*").alias("n"))
    listed = per_file.join(files.select("path", "modified_at"), "path", "left")
    copies = listed.groupBy("feed", "batch_id").agg(
        F.count("*").alias("files"), F.min("n").alias("min_lines"), F.max("n").alias("max_lines"),
        F.min("modified_at").alias("first_modified"), F.max("modified_at").alias("last_modified")
    ).where(F.col("files") > 1)
    keys = ["feed", "batch_id"]
    pairs = (located.join(copies.select(*keys), keys, "left_semi")
             .groupBy("feed", "batch_id", "line_no", "line", "path").agg(F.count("*").alias("c"))
             .groupBy("feed", "batch_id", "line_no", "line").agg(
                 F.count("*").alias("in_files"), F.min("c").alias("c_min"), F.max("c").alias("c_max")))
    differing = (pairs.join(copies.select(*keys, "files"), keys)
                 .groupBy(*keys).agg(F.count_if((F.col("in_files") < F.col("files"))
                                                | (F.col("c_min") != F.col("c_max"))).alias("differing_lines")))
    j = copies.join(differing, keys, "left")
    return j.select("feed", "batch_id", F.col("files").cast("int").alias("files"), "min_lines", "max_lines",
                    F.coalesce("differing_lines", F.lit(0)).alias("differing_lines"),
                    (F.coalesce("differing_lines", F.lit(0)) == 0).alias("identical"),
                    "first_modified", "last_modified",
                    seconds_between(F.col("last_modified"), F.col("first_modified")).alias("copy_lag_seconds"))
