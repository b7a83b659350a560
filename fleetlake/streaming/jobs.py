"""Streaming jobs. Each one is restartable from its checkpoint and writes idempotently, so a
micro-batch replayed after a failure changes nothing.

* :func:`start_quality_metrics`  live row and corrupt counts per feed and batch
* :func:`start_silver`           landed lines to silver and quarantine under the batch rules
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.timefmt import batch_id_instant
from fleetlake.operators.silver import event_checks, read_silver, write_silver
from fleetlake.operators.integrity import DEFAULT_WIDTH_SECONDS
from fleetlake.sources.tables import path_exists

LINE_SCHEMA = "line_id bigint, path string, line_no bigint, line string"


def _is_file(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stored line table (``line_id, path, line_no, line``) read as a stream of new files.

    ``path`` is a folder of Parquet files, or a single file (read through a glob matching it).
    """
    r = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return r.parquet(path)


# ---------------------------------------------------------------- quality metrics

SLOTS = 32  # micro-batches whose counts are kept apart before they are added up
METRICS_SCHEMA = ("epoch bigint, total boolean, feed string, batch_id string, interval_start timestamp, row_count bigint, "
                  "corrupt_count bigint")


def _current_metrics(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The latest total, and the counts of the micro-batches after it; only those earlier than ``before``, if given."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], METRICS_SCHEMA)
    rows = spark.read.schema(METRICS_SCHEMA).parquet(f"{sink}/*")
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    latest = rows.where("total").agg(F.max("epoch")).first()[0]
    return rows.where("NOT total") if latest is None else rows.where((F.col("total") & (F.col("epoch") == latest))
                                                                     | (~F.col("total") & (F.col("epoch") > latest)))


def start_quality_metrics(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Counts non-blank lines and lenient-corrupt lines per ``(feed, batch_id)``.

    No state is held and no line is too late to count. Micro-batches write their counts to a fixed number of
    slots in turn. Before a slot is used again, all counts so far are added up into one of two totals, in
    turn as well, so the sink stays as small as its result however long the stream runs. A replay writes the same again.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if epoch and epoch % SLOTS == 0:
            so_far = _current_metrics(spark, sink, before=epoch).groupBy("feed", "batch_id", "interval_start").agg(
                F.sum("row_count").alias("row_count"), F.sum("corrupt_count").alias("corrupt_count"))
            put(so_far, epoch - 1, True, f"total-{epoch // SLOTS % 2}")
        checked = event_checks(batch).withColumn("interval_start", batch_id_instant(F.col("batch_id")))
        put(checked.groupBy("feed", "batch_id", "interval_start").agg(
            F.count("*").alias("row_count"), F.count_if(~F.col("is_valid")).alias("corrupt_count")), epoch, False, f"slot-{epoch % SLOTS}")

    def put(counts: DataFrame, epoch: int, total: bool, name: str) -> None:
        counts = counts.select(F.lit(epoch).cast("long").alias("epoch"), F.lit(total).alias("total"), "*")
        counts.coalesce(1).write.mode("overwrite").parquet(f"{sink}/{name}")

    sink = sink.rstrip("/")
    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_quality_metrics(spark: SparkSession, sink: str) -> DataFrame:
    """Total counts per ``(feed, batch_id)`` with the corrupt percentage."""
    total = _current_metrics(spark, sink.rstrip("/")).groupBy("feed", "batch_id", "interval_start").agg(
        F.sum("row_count").alias("row_count"), F.sum("corrupt_count").alias("corrupt_count"))
    return total.withColumn("corrupt_pct", F.round(100.0 * F.col("corrupt_count") / F.col("row_count"), 2))


# ---------------------------------------------------------------- silver

def silver_batch(batch: DataFrame, company_lines: DataFrame, silver: str, quarantine: str, metrics: str,
                 epoch: int, width_seconds: int = DEFAULT_WIDTH_SECONDS) -> None:
    """Brings silver and quarantine up to date with one micro-batch, by the writer of the batch job.

    The number of accepted lines is written under the micro-batch's number, for
    :func:`duplicates_dropped`; a replay writes the same again.
    """
    counts = write_silver(batch, company_lines, silver, quarantine, width_seconds, keep_duplicates=False)
    (batch.sparkSession.createDataFrame([(counts["accepted"],)], "accepted bigint").coalesce(1)
     .write.mode("overwrite").parquet(f"{metrics.rstrip('/')}/epoch={epoch}"))


def duplicates_dropped(spark: SparkSession, silver: str, metrics: str) -> int:
    """How many accepted lines the stream left out of silver as duplicates."""
    accepted = spark.read.parquet(metrics).agg(F.sum("accepted")).first()[0] or 0
    return accepted - read_silver(spark, silver).count()


def start_silver(lines: DataFrame, company_lines: DataFrame, silver: str, quarantine: str, metrics: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Runs :func:`silver_batch` on every micro-batch of a line stream.

    Companies are read as a static table when each micro-batch runs.
    """
    def each(batch: DataFrame, epoch: int) -> None:
        silver_batch(batch, company_lines, silver, quarantine, metrics, epoch)

    w = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
