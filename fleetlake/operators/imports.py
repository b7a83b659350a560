"""Importing a generator's own output folders: events beside a metadata file, one folder a batch.

Paths are ``<run>/raw/events/<batch_id>/`` and then ``events.jsonl`` or ``batch_meta.json``, where the
metadata is one JSON object over several lines. Other paths are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.functions import jsonfields as J
from fleetlake.functions.timefmt import parse_instant
from fleetlake.operators.silver import event_checks

OUTPUT_PATH = r"^(.+)/raw/events/([^/]+)/(events\.jsonl|batch_meta\.json)\z"
TIMES, WHOLE_NUMBERS = ("interval_start", "interval_end", "generation_time"), ("event_count", "seed")


def _part(n: int) -> Column:
    return F.regexp_extract("path", OUTPUT_PATH, n)


def output_events(lines: DataFrame) -> DataFrame:
    """Every non-blank event line with its ``run``, ``batch_id`` and whether it is valid, corrupt ones too."""
    checked = event_checks(lines.where(_part(3) == "events.jsonl"))
    return checked.select(_part(1).alias("run"), _part(2).alias("batch_id"), "line_id", "line", "is_valid")


def output_metadata(lines: DataFrame) -> DataFrame:
    """``run, batch_id, meta``: the metadata of each batch with a metadata file; null when it is not usable."""
    files = lines.where(_part(3) == "batch_meta.json").groupBy(_part(1).alias("run"), _part(2).alias("batch_id")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line_id", "line")))["line"].alias("lines"))
    names = ("batch_id", *WHOLE_NUMBERS, *TIMES)
    v = files.select("run", "batch_id", J.parse_object(F.array_join("lines", "\n", "")).alias("v"))
    v = v.select("run", "batch_id", *[J.field_variant(F.col("v"), n).alias(f"_{n}") for n in names])
    text = {n: F.when(F.schema_of_variant(f"_{n}") == "STRING", F.try_variant_get(f"_{n}", "$", "string")) for n in ("batch_id", *TIMES)}
    number = {n: F.when(F.schema_of_variant(f"_{n}") == "BIGINT", F.try_variant_get(f"_{n}", "$", "bigint")) for n in WHOLE_NUMBERS}
    values = {"batch_id": text["batch_id"], **number, **{n: parse_instant(text[n]) for n in TIMES}}
    v = v.select("run", "batch_id", F.struct(*[c.alias(n) for n, c in values.items()]).alias("meta"))
    usable = F.lit(True)
    for n in names:
        usable = usable & F.col(f"meta.{n}").isNotNull()
    return v.select("run", "batch_id", F.when(usable, F.col("meta")).alias("meta"))


def checked_batches(lines: DataFrame, events: DataFrame) -> DataFrame:
    """One row per batch with a line in either file: its metadata, its counted ``events``, and how they agree."""
    there = lines.where(_part(3) != "").select(_part(1).alias("run"), _part(2).alias("batch_id")).distinct()
    counts = events.groupBy("run", "batch_id").agg(F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("corrupt"))
    metadata = output_metadata(lines).withColumn("has_file", F.lit(True))
    out = there.join(counts, ["run", "batch_id"], "left").join(metadata, ["run", "batch_id"], "left").fillna(0, ["valid", "corrupt"])
    status = (F.when(F.col("has_file").isNull(), "missing_metadata").when(F.col("meta").isNull(), "bad_metadata")
              .when(F.col("meta.batch_id") != F.col("batch_id"), "wrong_batch")
              .when(F.col("meta.event_count") != F.col("valid"), "count_mismatch").otherwise("ok"))
    return out.select("run", "batch_id", "meta.interval_start", "meta.interval_end", F.col("meta.event_count").alias("declared_count"),
                      "meta.seed", "meta.generation_time", "valid", "corrupt", status.alias("status"))


def import_output(lines: DataFrame, events_path: str, batches_path: str) -> None:
    """Writes the events and the checked batches of every run that ``lines`` (whole runs) hold.

    Both tables are Parquet by ``run_folder``, a copy of ``run``: names of folders are read back as numbers
    or dates where they look like it, a column is not. A run is replaced as a whole, so a rerun changes nothing.
    """
    for rows, path in ((output_events(lines), events_path),
                       (checked_batches(lines, output_events(lines)), batches_path)):
        (rows.withColumn("run_folder", F.col("run")).hint("rebalance", "run").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_folder").parquet(path))
