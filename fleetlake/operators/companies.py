"""Company operators: the stored company set, eligibility, appends and roster checks.

The company behind an id is its *first valid line*: among the lines of that id that pass the
lenient check, the one with the lowest ``line_id``. Ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.contracts import COMPANY
from fleetlake.functions import jsonfields as J
from fleetlake.operators.validate import with_company_checks
from fleetlake.session import checkpoint_root
from fleetlake.sources.bronze import absent_list, parse_companies, settle
from fleetlake.sources.tables import path_exists


def company_bronze(lines: DataFrame) -> DataFrame:
    """Company lines parsed and checked (blank lines dropped; non-objects kept)."""
    return settle(with_company_checks(parse_companies(lines))).where(~F.col("is_blank"))


def read_company_bronze(lines: DataFrame) -> DataFrame:
    """One row per JSON-object company line with raw text, absent keys, verdict and typed values."""
    df = company_bronze(lines).where("is_object")
    return df.select("line_id", *COMPANY.names, absent_list(COMPANY).alias("absent"), "is_valid",
                     "company_id_v", "geography_v", "active_v", "created_at_v")


def first_valid_companies(bronze: DataFrame) -> DataFrame:
    """``company_id, geography, active, created_at, line_id`` from each id's first valid line.

    An aggregate with ``min_by`` combines map-side, so only one row per id and partition is shuffled.
    """
    v = bronze.where(F.col("is_valid") & F.col("company_id_v").isNotNull())
    best = F.min_by(F.struct("geography_v", "active_v", "created_at_v", "line_id"), F.col("line_id"))
    return (v.groupBy(F.col("company_id_v").alias("company_id")).agg(best.alias("c"))
            .select("company_id", F.col("c.geography_v").alias("geography"), F.col("c.active_v").alias("active"),
                    F.col("c.created_at_v").alias("created_at"), F.col("c.line_id").alias("line_id")))


def eligible_at(companies: DataFrame, cutoff: Column) -> DataFrame:
    """Companies with a stored creation time strictly before the cutoff; ``active`` is not consulted."""
    return companies.where(F.col("created_at").isNotNull() & (F.col("created_at") < cutoff))


def append_companies(incoming: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Lines to append: one per new non-empty id plus every line without a usable id.

    Of valid lines whose id is the empty string only the lowest ``line_id`` counts.

    Per id a lenient-valid line wins over a corrupt one, then the lowest ``line_id``. Ids already
    in ``stored`` (a table with ``company_id``) are skipped, so a rerun writes nothing.
    ``incoming`` is the output of :func:`company_bronze`.
    """
    recs = incoming.where("is_object")
    keyed = recs.where((F.col("company_id__kind") == "string") & (F.col("company_id") != ""))
    keyless = recs.where(~((F.col("company_id__kind") == "string") & (F.col("company_id") != "")))
    pick = F.min_by(F.struct("line_id", "line", "is_valid"),
                    F.struct((~F.col("is_valid")).alias("corrupt"), F.col("line_id").alias("lid")))
    kept = (keyed.groupBy("company_id").agg(pick.alias("k"))
            .select(F.col("k.line_id").alias("line_id"), "company_id", F.col("k.line").alias("line"),
                    F.col("k.is_valid").alias("is_valid")))
    keyless_rows = keyless.select("line_id", "company_id", "line", "is_valid")
    unnamed = (F.col("company_id") == "") & F.col("is_valid")
    first_unnamed = keyless_rows.where(unnamed).groupBy("company_id").agg(
        F.min(F.struct("line_id", "line", "is_valid")).alias("k")).select("k.line_id", "company_id", "k.line", "k.is_valid")
    keyless_rows = keyless_rows.where(~F.coalesce(unnamed, F.lit(False))).union(first_unnamed)
    if stored is not None:
        kept = kept.join(stored.select("company_id").distinct(), "company_id", "left_anti")
        keyless_rows = keyless_rows.join(stored.select("line_id").distinct(), "line_id", "left_anti")
    return kept.select("line_id", "company_id", "line", "is_valid").unionByName(keyless_rows)


def write_companies(bronze: DataFrame, path: str) -> dict:
    """Appends what :func:`append_companies` lets through to the company lines stored at ``path``.

    Returns how many record lines were written and how many were discarded.
    """
    spark = bronze.sparkSession
    checkpoint_root(spark)
    held = None
    if path_exists(spark, path):
        # A stored line whose id is a number, say, must not stand in the way of a company with that text as its id.
        text_id = J.kind(J.field_variant(J.parse_object(F.col("line")), "company_id")) == J.STRING
        held = spark.read.parquet(path).select(F.when(text_id, F.col("company_id")).alias("company_id"), "line_id")
    new = append_companies(bronze, held).checkpoint()  # the table is read before it is appended to
    new.write.mode("append").parquet(path)
    written = new.count()
    return {"written": written, "discarded": bronze.where("is_object").count() - written}


def company_dimension(bronze: DataFrame) -> DataFrame:
    """Typed company table: the kept line of every id when it is valid, defaults applied. An empty id is one of them."""
    return first_valid_companies(bronze).select("company_id", "geography", "active", "created_at", "line_id")


def roster_conflicts(bronze: DataFrame) -> DataFrame:
    """Ids landed on two or more lines: copies, valid copies, distinct texts and the kept line."""
    keyed = bronze.where("is_object").where((F.col("company_id__kind") == "string") & (F.col("company_id") != ""))
    kept = F.min_by(F.col("line_id"), F.struct((~F.col("is_valid")).alias("corrupt"), F.col("line_id").alias("lid")))
    return (keyed.groupBy("company_id")
            .agg(F.count("*").alias("copies"), F.count_if("is_valid").alias("valid_copies"),
                 F.count_distinct("line").alias("distinct_contents"), kept.alias("kept_line_id"))
            .where(F.col("copies") >= 2))


def onboarding_waves(dimension: DataFrame, every_seconds: int = 3600, tolerance: float = 0.05) -> DataFrame:
    """Companies per wave (creation second) and the gap to the previous wave against the schedule."""
    m = F.unix_micros("created_at")
    waves = (dimension.where(F.col("created_at").isNotNull())
             .groupBy(F.timestamp_micros(m - F.pmod(m, F.lit(1_000_000))).alias("wave_start"))
             .agg(F.count("*").alias("companies")))
    # One global order over the (few) distinct waves.
    w = Window.orderBy("wave_start")
    gap = (F.unix_micros("wave_start") - F.unix_micros(F.lag("wave_start").over(w))) / 1e6
    return (waves.withColumn("gap_seconds", gap)
            .withColumn("on_schedule", F.abs(F.col("gap_seconds") - every_seconds) <= every_seconds * tolerance))


def eligible_counts(companies: DataFrame, meta: DataFrame, width_seconds: int = 900) -> DataFrame:
    """Per distinct ``interval_start`` of ``meta``: companies created before it, and in the
    ``width_seconds`` before it.

    A range join done as a bucketed equi-join: creation times and starts are cut into buckets of
    the width; whole earlier buckets are counted with a running sum over the distinct buckets,
    and only the start's own and previous bucket are compared row by row.
    """
    w = width_seconds * 1_000_000
    bucket = lambda c: F.floor(F.unix_micros(c) / F.lit(w)).cast("long")
    created = companies.where(F.col("created_at").isNotNull()).select(
        "created_at", bucket(F.col("created_at")).alias("bucket"))
    starts = meta.select("interval_start").distinct().withColumn("sb", bucket(F.col("interval_start")))
    per_bucket = (created.groupBy("bucket").agg(F.count("*").alias("n"))
                  .unionByName(starts.select(F.col("sb").alias("bucket"), F.lit(0).cast("long").alias("n")))
                  .groupBy("bucket").agg(F.sum("n").alias("n")))
    # One global order over distinct buckets, which grow with the time span, not with the rows.
    prefix = per_bucket.select(
        F.col("bucket").alias("sb"),
        F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"))
    near = starts.select("interval_start", "sb", F.explode(F.array(F.col("sb") - 1, F.col("sb"))).alias("bucket"))
    lo = F.timestamp_micros(F.unix_micros("interval_start") - F.lit(w))
    exact = (near.join(created, "bucket")
             .groupBy("interval_start")
             .agg(F.count_if((F.col("bucket") == F.col("sb")) & (F.col("created_at") < F.col("interval_start")))
                  .alias("same"),
                  F.count_if((F.col("created_at") >= lo) & (F.col("created_at") < F.col("interval_start")))
                  .alias("newly_eligible")))
    return (starts.join(prefix, "sb").join(exact, "interval_start", "left")
            .select("interval_start", (F.col("before") + F.coalesce("same", F.lit(0))).cast("long").alias("eligible"),
                    F.coalesce("newly_eligible", F.lit(0)).cast("long").alias("newly_eligible")))
