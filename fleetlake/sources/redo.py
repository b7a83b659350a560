"""Replacing hours of several tables so that an interrupted job loses no row.

Spark replaces one table after the other, and the hours of a table one by one. A job that stops in between
leaves rows in no table at all. So the new content of all touched hours is first stored as a whole, beside
the first table. Only then are the old hours emptied and the stored files moved to their tables, and the next
call goes on where that was not finished. One job at a time may write to the same tables.

Tables are Parquet by ``date`` and ``hour``. An hour that was replaced also holds one row of nulls.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlake.sources.tables import path_exists

FOLDER = "_redo"  # Spark skips names with a leading underscore when it reads the table around it
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null
Hour = tuple[dt.date | None, int | None]


def _store(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds ``path``, and the path as it knows it."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), own


def _put(spark: SparkSession, path: str, text: str = "") -> None:
    files, own = _store(spark, path)
    out = files.create(own, True)
    out.write(text.encode())
    out.close()


def _folder(hour: Hour) -> str:
    """The folder of an hour below its table, as Spark names it."""
    return "/".join(f"{name}={NO_VALUE if value is None else value}" for name, value in zip(("date", "hour"), hour))


def replace_hours(rows: DataFrame, hours: list[Hour], home: str, targets: dict[str, str],
                  emptied: dict[str, list[Hour]] | None = None) -> Counter:
    """Replaces ``hours`` of every target by the ``rows`` whose ``target`` column names it.

    ``targets`` maps names to table paths. A target named in ``emptied`` loses its rows in these hours alone, and only
    gets more rows in others. The target ``changes``
    is a log instead of a table by hours: its rows are added in a folder of their own, with ``note`` as ``change``.
    ``home`` is the folder that keeps the stored content. Returns how many rows each ``(target, note)`` has.
    """
    spark, run = rows.sparkSession, f"{home.rstrip('/')}/{FOLDER}/{uuid.uuid4().hex}"
    parts = ("target", "note", "date", "hour")
    rows.write.option("compression", "zstd").partitionBy(*parts).parquet(f"{run}/rows")
    sizes = spark.read.schema("target string, note string").parquet(f"{run}/rows").groupBy("target", "note").count().collect()
    columns = [(f.name, f.dataType.simpleString()) for f in rows.schema if f.name not in parts]
    plan = []
    for name, path in targets.items():
        old = [] if name == "changes" else [h for h in (emptied or {}).get(name, hours) if path_exists(spark, f"{path}/{_folder(h)}")]
        plan.append({"target": name, "path": path, "columns": columns, "old": [(date and date.isoformat(), hour) for date, hour in old]})
    _put(spark, f"{run}/plan.json", json.dumps(plan))
    _put(spark, f"{run}/ready")
    _write_targets(spark, run, plan)
    _put(spark, f"{run}.done")
    files, own = _store(spark, run)
    files.delete(own, True)  # written above, by this very call
    return Counter({(r["target"], r["note"]): r["count"] for r in sizes})


def _write_targets(spark: SparkSession, run: str, plan: list[dict]) -> None:
    for part in plan:
        emptied = f"{run}/emptied-{part['target']}"
        if part["old"] and not path_exists(spark, emptied):
            old = spark.createDataFrame([(date and dt.date.fromisoformat(date), hour) for date, hour in part["old"]], "date date, hour int")
            (old.select(*[F.lit(None).cast(kind).alias(name) for name, kind in part["columns"]], "date", "hour").coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "hour").parquet(part["path"]))
            _put(spark, emptied)
        _move(spark, f"{run}/rows/target={part['target']}", part["path"], run.rsplit("/", 1)[1] if part["target"] == "changes" else None)


def _move(spark: SparkSession, stored: str, table: str, log: str | None) -> None:
    """Moves the stored files of a target to its table, or below ``run=<log>``. Files that were moved before are left alone."""
    if not path_exists(spark, stored):
        return
    files, own = _store(spark, stored)
    found = files.listFiles(own, True)
    moves = []
    while found.hasNext():
        file = found.next().getPath()
        note, date, hour, name = file.toString().rsplit("/", 4)[1:]
        folder = f"{date}/{hour}" if log is None else f"run={log}/{note.replace('note=', 'change=', 1)}/{date}/{hour}"
        # A task gives its files of several notes the same name.
        moves.append((file, f"{table.rstrip('/')}/{folder}", f"{note.partition('=')[2]}-{name}"))
    for folder in {folder for _, folder, _ in moves}:
        files.mkdirs(_store(spark, folder)[1])
    for file, folder, name in moves:
        place = _store(spark, f"{folder}/{name}")[1]
        if not files.rename(file, place) and not files.exists(place):
            raise OSError(f"could not move {file.toString()} to {folder}")


def finish_interrupted(spark: SparkSession, home: str) -> int:
    """Writes what an interrupted :func:`replace_hours` had stored in full but not finished. Returns how many there were.

    Content that was not stored in full is left alone: its call had not changed any table yet.
    """
    folder = f"{home.rstrip('/')}/{FOLDER}"
    if not path_exists(spark, folder):
        return 0
    files, own = _store(spark, folder)
    runs = [str(f.getPath()) for f in files.listStatus(own) if f.isDirectory()]
    open_runs = [r for r in runs if path_exists(spark, f"{r}/ready") and not path_exists(spark, f"{r}.done")]
    for run in open_runs:
        plan = "".join(r["value"] for r in spark.read.text(f"{run}/plan.json").collect())
        _write_targets(spark, run, json.loads(plan))
        _put(spark, f"{run}.done")
    return len(open_runs)
