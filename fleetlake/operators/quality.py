"""Quality reports over checked lines: breakdowns, profiles, examples and summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.functions import jsonfields as J
from fleetlake.functions.arrays import string_set
from fleetlake.operators.companies import company_bronze
from fleetlake.operators.silver import event_checks
from fleetlake.sources.bronze import kind_col


def quality_breakdown(assessed: DataFrame) -> DataFrame:
    """Line counts by validity and flag combination, largest first, with a 1-based rank.

    Flags are the strict flags merged with the integrity flags of lenient-valid lines. The
    ranking window runs over the aggregate, one row per distinct combination.
    """
    flags = string_set(F.concat("quality_flags", "integrity_flags"))
    agg = (assessed.select(F.array_join(flags, ",").alias("flags"))
           .groupBy("flags").agg(F.count("*").alias("record_count")))
    w = Window.orderBy(F.col("record_count").desc(), F.col("flags").asc())
    return agg.select(F.row_number().over(w).alias("rank"), (F.col("flags") == "").alias("quality_is_valid"),
                      "flags", "record_count")


def quality_by_hour(classified: DataFrame) -> DataFrame:
    """Per feed and UTC hour of the batch: lines, silver, quarantined and duplicate counts."""
    from fleetlake.functions.timefmt import utc_date, utc_hour
    start = F.col("interval_start")
    g = classified.groupBy("feed", utc_date(start).alias("date"), utc_hour(start).alias("hour")).agg(
        F.count("*").alias("lines"), F.count_if("to_silver").alias("silver"),
        F.count_if(~F.col("to_silver")).alias("quarantined"),
        F.count_if(F.array_contains("reasons", "duplicate") & ~F.col("to_silver")).alias("duplicates"))
    return g.withColumn("corrupt_pct", F.round(100.0 * F.col("quarantined") / F.col("lines"), 2))


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Quarantined lines per feed and reason, with the share of the feed's non-blank lines."""
    totals = classified.groupBy("feed").agg(F.count("*").alias("_all"))
    reasons = (classified.where(~F.col("to_silver")).select("feed", F.explode("reasons").alias("reason"))
               .groupBy("feed", "reason").agg(F.count("*").alias("lines")))
    return (reasons.join(totals, "feed")
            .select("feed", "reason", "lines", F.round(F.col("lines") / F.col("_all"), 4).alias("share")))


def quality_examples(event_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """The lowest-``line_id`` clean and corrupt line of each entity, with its flags.

    The ids are found first, as an aggregate of numbers needs no sort of the lines. Only lines with these ids are
    then looked at for their text.
    """
    cls = F.when(F.size("quality_flags") == 0, F.lit("clean")).otherwise(F.lit("corrupt")).alias("class")

    def firsts(lines: DataFrame, checks: Callable[[DataFrame], DataFrame], entity: str) -> DataFrame:
        ids = checks(lines).groupBy(cls).agg(F.min("line_id").alias("line_id")).select("line_id")
        best = F.min_by(F.struct("line_id", "line", "quality_flags"), F.col("line_id"))
        return (checks(lines.join(F.broadcast(ids), "line_id", "left_semi")).groupBy(cls).agg(best.alias("b"))
                .select(F.lit(entity).alias("entity"), "class", F.col("b.line_id").alias("line_id"),
                        F.col("b.line").alias("line"), F.col("b.quality_flags").alias("flags")))
    return firsts(event_lines, event_checks, "event").unionByName(firsts(company_lines, company_bronze, "company"))


def _count_kind(field: str, k: str):
    return F.count_if(F.col(kind_col(field)) == k)


def quality_profile_events(checked: DataFrame) -> DataFrame:
    """Per feed: totals of lines missing fields, with nulls, bad enums, bad times or any issue."""
    from fleetlake.contracts import EVENT, EVENT_TYPES
    from fleetlake.operators.validate import parsed_time_col
    obj = F.col("is_object")
    any_null = obj & F.array_contains(F.array(*[F.col(kind_col(n)) for n in EVENT.names]), J.NULL)
    et_k = F.col(kind_col("event_type"))
    bad_enum = obj & ((et_k == J.NULL) | ((et_k != J.ABSENT) & ~((et_k == J.STRING) & F.col("event_type").isin(*EVENT_TYPES))))
    ts_k = F.col(kind_col("timestamp"))
    bad_time = obj & ~ts_k.isin(J.ABSENT, J.NULL) & ~((ts_k == J.STRING) & F.col(parsed_time_col("timestamp")).isNotNull())
    g = checked.groupBy("feed").agg(
        F.count("*").alias("total"),
        F.count_if(obj & (F.col(kind_col("event_type")) == J.ABSENT)).alias("missing_event_type"),
        F.count_if(obj & (F.col(kind_col("driver_id")) == J.ABSENT)).alias("missing_driver_id"),
        F.count_if(any_null).alias("with_null"),
        F.count_if(bad_enum).alias("bad_enum"),
        F.count_if(bad_time).alias("bad_time"),
        F.count_if(~obj).alias("unparseable"),
        F.count_if(~F.col("is_valid")).alias("any_issue"))
    return g.withColumn("error_pct", F.round(100.0 * F.col("any_issue") / F.col("total"), 2))


def quality_profile_companies(checked: DataFrame) -> DataFrame:
    """One row: company lines missing each field, with nulls, bad geography, bad times, any issue."""
    from fleetlake.contracts import COMPANY
    from fleetlake.operators.validate import parsed_time_col
    obj = F.col("is_object")
    any_null = obj & F.array_contains(F.array(*[F.col(kind_col(n)) for n in COMPANY.names]), J.NULL)
    g_k = F.col(kind_col("geography"))
    bad_geo = obj & (g_k != J.ABSENT) & ~((g_k == J.STRING) & (F.col("geography") == "US"))
    t_k = F.col(kind_col("created_at"))
    bad_time = obj & (t_k != J.ABSENT) & ~((t_k == J.STRING) & F.col(parsed_time_col("created_at")).isNotNull())
    g = checked.agg(
        F.count("*").alias("total"),
        *[F.count_if(obj & (F.col(kind_col(n)) == J.ABSENT)).alias(f"missing_{n}")
          for n in ("geography", "active", "company_id", "created_at")],
        F.count_if(any_null).alias("with_null"),
        F.count_if(bad_geo).alias("bad_geography"),
        F.count_if(bad_time).alias("bad_time"),
        F.count_if(~obj).alias("unparseable"),
        F.count_if(~F.col("is_valid")).alias("any_issue"))
    return g.withColumn("error_pct", F.round(100.0 * F.col("any_issue") / F.col("total"), 2))


def silver_freshness(classified: DataFrame) -> DataFrame:
    """Per feed: landed batches, batches that reached silver, and how far silver trails landing.

    ``lag_seconds`` is the latest landed interval end minus the latest silver instant; batches
    whose every line was quarantined count in ``batches_without_silver``. One pass over the
    classified lines, reduced per batch (map-side) and then per feed.
    """
    from fleetlake.functions.timefmt import seconds_between
    silver = F.col("to_silver")
    per_batch = (classified.where(F.col("batch_id").isNotNull())
                 .groupBy("feed", "batch_id").agg(
                     F.max("interval_end").alias("interval_end"), F.count_if(silver).alias("silver"),
                     F.max(F.when(silver, F.col("ts"))).alias("last_ts")))
    g = per_batch.groupBy("feed").agg(
        F.count("*").alias("landed_batches"), F.count_if(F.col("silver") > 0).alias("silver_batches"),
        F.max("interval_end").alias("last_landed_end"), F.max("last_ts").alias("last_silver_ts"))
    return g.select("feed", "landed_batches", "silver_batches",
                    (F.col("landed_batches") - F.col("silver_batches")).alias("batches_without_silver"),
                    "last_landed_end", "last_silver_ts",
                    seconds_between(F.col("last_landed_end"), F.col("last_silver_ts")).alias("lag_seconds"))
