"""Loading the stored tables of a folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("event_lines", "company_lines", "batch_meta", "log_lines", "landing_files",
                  "feed_configs", "field_contracts")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, in whatever store the session can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Writes ``rows`` as the Parquet table at ``path``, replacing it, and returns the table."""
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spreads an under-split scan over all cores before the expensive per-line parse.

    A large input already has many more scan partitions than cores and is left alone; only a
    table stored in fewer splits than the default parallelism (one large row group, say) is
    hash-partitioned on ``line_id``, which is deterministic under task retries.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "line_id")
    return df


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "event_lines"))


def company_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_lines")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "log_lines"))


def batch_meta(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_meta")


def feed_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_configs")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def budget_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Settings of feeds in budget mode, with the columns of ``feed_configs``."""
    return read_table(spark, folder, "budget_feeds")
