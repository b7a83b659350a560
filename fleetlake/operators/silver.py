"""Bronze to silver: typed, checked and deduplicated events, with every rejected line quarantined.

A line reaches silver when it is a clean record under the strict check, its company is known
and was onboarded before the batch interval, and its instant lies in the interval named by its
path. Among accepted lines equal in ``driver_id`` and instant, the lowest ``event_id`` (then
``line_id``) is kept; the others are quarantined as ``duplicate``. Every non-blank line ends in
exactly one of the two outputs.

Everything is computed in one pass: one parse, one company join, one shuffle for the
duplicate window.
"""

from __future__ import annotations

from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlake.contracts import EVENT
from fleetlake.functions import jsonfields as J
from fleetlake.functions.arrays import string_set
from fleetlake.functions.timefmt import MICROS_PER_HOUR, batch_id_instant, floor_div, utc_date, utc_hour
from fleetlake.operators.companies import company_bronze, first_valid_companies
from fleetlake.operators.integrity import (DEFAULT_WIDTH_SECONDS, boundary_reason, company_reasons,
                                           integrity_flags, join_companies, with_interval)
from fleetlake.operators.validate import parsed_time_col, with_event_checks
from fleetlake.session import scratch_dir
from fleetlake.sources.bronze import batch_id_of_path, kind_col, parse_events, settle
from fleetlake.sources.redo import Hour, finish_interrupted, replace_hours
from fleetlake.sources.tables import path_exists, stored

SILVER_COLUMNS = ("event_id", "driver_id", "company_id", "truck_id", "event_type", "timestamp", "feed",
                  "batch_id", "date", "hour")
LINE_COLUMNS = ("line_id", "path", "line")
ROWS_PER_TASK = 50_000  # lines of one hour that are settled together
SHARES_PER_TASK = 3  # on average; by chance some tasks get several times as many, which should still fit in memory


def event_checks(lines: DataFrame, *more: str) -> DataFrame:
    """Non-blank event lines parsed, with ``is_valid``, ``ts`` and strict ``quality_flags``. Columns named in ``more`` stay."""
    return settle(with_event_checks(parse_events(lines, *more))).where(~F.col("is_blank"))


def assess_events(lines: DataFrame, company_lines: DataFrame, width_seconds: int = DEFAULT_WIDTH_SECONDS,
                  *more: str) -> DataFrame:
    """Every non-blank event line with all its verdicts.

    Adds ``integrity_flags`` (for lenient-valid lines, else empty), ``reasons`` (the strict flags
    plus company and boundary reasons wherever those fields are usable) and ``accepted``. Columns of ``lines``
    named in ``more`` stay.
    """
    companies = first_valid_companies(company_bronze(company_lines))
    checked = with_interval(event_checks(lines, *more), width_seconds)
    j = join_companies(checked, companies)
    usable_company = F.col(kind_col("company_id")) == J.STRING
    instant = F.when(F.col(kind_col("timestamp")) == J.STRING, F.col(parsed_time_col("timestamp")))
    known = F.col("_c_id").isNotNull()
    comp = [F.when(usable_company, r) for r in company_reasons(known, F.col("company_created_at"),
                                                                  F.col("interval_start"))]
    bound = F.when(instant.isNotNull(), boundary_reason(instant, F.col("interval_start"), F.col("interval_end")))
    reasons = string_set(F.concat(F.col("quality_flags"), F.array(*comp, bound)))
    return (j.withColumns({"integrity_flags": F.when(F.col("is_valid"), integrity_flags())
                           .otherwise(F.array().cast("array<string>")), "reasons": reasons})
            .withColumn("accepted", F.size("reasons") == 0)
            .drop("_c_id"))


def classify(assessed: DataFrame) -> DataFrame:
    """Adds ``to_silver`` and final ``reasons`` (with ``duplicate``) to assessed lines.

    The duplicate window is keyed on driver and instant for accepted lines and on the line itself
    for rejected ones, so rejected lines never pile into one null-keyed group.
    """
    acc = F.col("accepted")
    w = Window.partitionBy(F.when(acc, F.col("driver_id")), F.when(acc, F.col("ts")),
                           F.when(~acc, F.col("line_id"))).orderBy(F.col("event_id").asc_nulls_last(), "line_id")
    first = F.first("line_id").over(w)
    dup = acc & (first != F.col("line_id"))
    return (assessed.withColumn("_dup", dup)
            .withColumns({"to_silver": acc & ~F.col("_dup"),
                          "reasons": F.when(F.col("_dup"), F.array(F.lit("duplicate"))).otherwise(F.col("reasons"))})
            .drop("_dup"))


def _silver_columns() -> list[Column]:
    return [*[F.col(c) for c in EVENT.names if c != "timestamp"], F.col("ts").alias("timestamp"), F.col("feed"),
            F.col("batch_id"), utc_date(F.col("ts")).alias("date"), utc_hour(F.col("ts")).alias("hour")]


def silver_rows(classified: DataFrame) -> DataFrame:
    return classified.where("to_silver").select(*_silver_columns())


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("to_silver")).select(*LINE_COLUMNS, "reasons")


def to_silver(lines: DataFrame, company_lines: DataFrame, width_seconds: int = DEFAULT_WIDTH_SECONDS) -> DataFrame:
    return silver_rows(classify(assess_events(lines, company_lines, width_seconds)))


def to_quarantine(lines: DataFrame, company_lines: DataFrame,
                  width_seconds: int = DEFAULT_WIDTH_SECONDS) -> DataFrame:
    return quarantine_rows(classify(assess_events(lines, company_lines, width_seconds)))


# ---------------------------------------------------------------- stored tables

EVENT_SCHEMA = ("event_id string, driver_id string, company_id string, truck_id string, event_type string, "
                "timestamp timestamp, feed string, batch_id string")
EVENT_COLUMNS = SILVER_COLUMNS[:-2]
STORED_SCHEMA = f"{EVENT_SCHEMA}, line_id bigint, path string, line string, reasons array<string>, date date, hour int"
CHANGE_SCHEMA = f"change string, {EVENT_SCHEMA}, date date, hour int, line_id bigint, replaced_event_id string"


def batch_hour(batch_id: Column) -> list[Column]:
    """UTC ``date`` and ``hour`` in which a batch starts; null without a batch."""
    start = batch_id_instant(batch_id)
    return [utc_date(start).alias("date"), utc_hour(start).alias("hour")]


def batch_hours(lines: DataFrame, width_seconds: int) -> dict[Hour, int]:
    """Date and hour of every hour that the batches of ``lines`` touch, with the number of their lines. A batch may run over
    the end of its first hour.

    The result is no longer than the calendar.
    """
    start = F.unix_micros(batch_id_instant(batch_id_of_path(F.col("path"))))
    batches = lines.groupBy("path").count().groupBy(start.alias("start")).agg(F.sum("count").alias("lines"))
    last = F.col("start") + F.lit(width_seconds * 1_000_000 - 1)
    touched = batches.select("lines", F.explode_outer(F.sequence(floor_div(F.col("start"), MICROS_PER_HOUR),
                                                                 floor_div(last, MICROS_PER_HOUR))).alias("n"))
    instant = F.timestamp_micros(F.col("n") * MICROS_PER_HOUR)
    return {(r[0], r[1]): r[2] for r in touched.groupBy("n").agg(F.sum("lines").alias("lines"))
            .select(utc_date(instant), utc_hour(instant), "lines").collect()}


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table; empty before the first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(path).where("line_id IS NOT NULL")


def _held(spark: SparkSession, path: str, hours: list[Hour]) -> DataFrame:
    """The stored rows of some hours; only the folders of their dates are read."""
    return _of_hours(_stored(spark, path).where(F.col("date").isin({date for date, _ in hours if date}) | F.col("date").isNull()), hours)


def _of_hours(rows: DataFrame, hours: list[Hour]) -> DataFrame:
    touched = F.broadcast(rows.sparkSession.createDataFrame(hours, "date date, hour int"))
    same = F.expr("held.date <=> touched.date AND held.hour <=> touched.hour")
    return rows.alias("held").join(touched.alias("touched"), same, "left_semi")


def _with_contested(held: DataFrame, contested: list[Hour]) -> DataFrame:
    """Stored rows with ``_contested``: whether their hour is one of ``contested``."""
    found = F.broadcast(held.sparkSession.createDataFrame(contested, "_date date, _hour int").withColumn("_found", F.lit(True)))
    same = F.col("date").eqNullSafe(F.col("_date")) & F.col("hour").eqNullSafe(F.col("_hour"))
    return held.join(found, same, "left").withColumn("_contested", F.col("_found").isNotNull()).drop("_date", "_hour", "_found")


def _came_again(held: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored rows with ``_again``, which is true for those under a path and line id of ``lines`` and else null.

    Rows of other files need no look at their line ids, so a load of new files does not move the stored rows for it.
    """
    files = F.broadcast(lines.select("path").distinct())  # one row for each landed file
    again = lines.select("path", "line_id").distinct().withColumn("_again", F.lit(True))
    other = held.join(files, "path", "left_anti").withColumn("_again", F.lit(None).cast("boolean"))
    return held.join(files, "path", "left_semi").join(again, ["path", "line_id"], "left").unionByName(other)


def merge(new: DataFrame, hours: dict[Hour, int], silver_path: str, quarantine_path: str, keep_duplicates: bool = True,
          changes_path: str | None = None, lines: DataFrame | None = None, replaced: Column | None = None,
          contested: list[Hour] | None = None) -> Counter:
    """Brings ``hours`` of both tables up to date with ``new`` lines and their verdicts, as :func:`event_verdicts` gives them.

    Stored rows keep the verdict they got. Only duplicates are settled anew. A stored row under a path and line id
    of ``lines`` gives way, and so does a quarantined one for which ``replaced`` holds. With ``contested``, only these
    hours hold silver rows with the driver and time of a new line; silver rows of other hours stay where they are, and
    so do their duplicates. Returns the number of rows written by ``target`` (``silver``, ``quarantine``, ``dropped`` or ``changes``) and ``note`` (``held``, or the
    verdict of a new line; for changes their kind).

    Rows are shuffled once, by their hour and a share of it. Equal driver and time mean the same hour, so that
    settles duplicates as well as it gathers the rows of a file.
    """
    spark = new.sparkSession
    nothing = F.lit(None).cast("boolean")
    pool = new.select(*EVENT_COLUMNS, *LINE_COLUMNS, "reasons", F.lit(False).alias("_silver"),
                      F.when(F.size("reasons") == 0, "accepted").otherwise("rejected").alias("note"), nothing.alias("_again"))
    first_load = True
    for path, silver in ((silver_path, True), (quarantine_path, False)):
        if path_exists(spark, path):
            first_load = False
            held = _held(spark, path, list(hours) if contested is None or not silver else contested)
            if replaced is not None and not silver:
                held = held.where(~replaced)
            held = held.withColumn("_again", nothing) if lines is None else _came_again(held, lines)
            open_again = F.array_except(F.coalesce("reasons", F.array().cast("array<string>")), F.array(F.lit("duplicate")))
            held = held.where(F.lit(silver) | F.col("_again").isNull())
            if contested is not None and not silver:
                held = _with_contested(held, contested)
                open_again = F.when(F.col("_contested"), open_again).otherwise(F.col("reasons"))
            pool = pool.union(held.select(*EVENT_COLUMNS, *LINE_COLUMNS, open_again, F.lit(silver), F.lit("held"), "_again"))

    usable, gone = F.size("reasons") == 0, F.col("_again").isNotNull()
    day, hour = batch_hour(F.col("batch_id"))
    shares = 1 + max(hours.values(), default=0) // ROWS_PER_TASK
    tasks = sum(hours.values()) // (ROWS_PER_TASK * SHARES_PER_TASK)
    # The session's number of partitions does for small inputs. Larger ones would outgrow it and be sorted on disk.
    number = [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    # Rejected lines are keyed on themselves, so they never pile into one group.
    key = [F.when(usable, F.col("driver_id")), F.when(usable, F.col("timestamp")), F.when(~usable, F.col("line_id"))]
    timed = usable | F.array_contains("reasons", "duplicate")
    pool = pool.withColumns({"date": F.when(timed, utc_date(F.col("timestamp"))).otherwise(day),
                             "hour": F.when(timed, utc_hour(F.col("timestamp"))).otherwise(hour),
                             "_share": F.pmod(F.xxhash64(*key), F.lit(shares))}).repartition(*number, "date", "hour", "_share")
    group = Window.partitionBy("date", "hour", "_share", *key).orderBy(gone, F.col("event_id").asc_nulls_last(), "line_id")
    settled = pool.withColumn("_first", usable & (F.row_number().over(group) == 1))
    stays = F.col("_first") & ~gone
    target = (F.when(~usable, F.lit("quarantine")).when(stays, F.lit("silver"))
              .otherwise(F.lit("quarantine" if keep_duplicates else "dropped")))
    columns = [*EVENT_COLUMNS, *LINE_COLUMNS, F.when(usable & ~stays, F.array(F.lit("duplicate"))).otherwise(F.col("reasons")).alias("reasons"),
               "date", "hour"]
    targets = {"silver": silver_path, "quarantine": quarantine_path}
    emptied = {} if contested is None else {"silver": contested}
    if not changes_path:
        return replace_hours(settled.where(~gone).select(*columns, target.alias("target"), "note"), list(hours), silver_path, targets, emptied)

    values = F.struct(*EVENT_COLUMNS)
    before = F.lit(None).cast(pool.select(values).schema[0].dataType) if first_load else F.max(F.when(F.col("_silver"), values)).over(
        group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    change = (F.when(F.col("_first") & gone, F.lit("delete")).when(stays & F.col("_before").isNull(), F.lit("insert"))
              .when(stays & (F.col("_before") != values), F.lit("update")))
    to = F.array(F.when(~gone, F.struct(target.alias("target"), "note")),
                 F.when(change.isNotNull(), F.struct(F.lit("changes").alias("target"), change.alias("note"))))
    rows = settled.withColumn("_before", before).select(*columns, F.col("_before.event_id").alias("replaced_event_id"), to.alias("_to"))
    rows = rows.withColumn("_to", F.explode("_to")).where("_to IS NOT NULL").select("*", "_to.*").drop("_to")
    return replace_hours(rows, list(hours), silver_path, targets | {"changes": changes_path}, emptied)


def event_verdicts(assessed: DataFrame, *more: str) -> DataFrame:
    """Assessed lines as silver columns, line columns, ``reasons``, which are empty for accepted ones, and ``more``."""
    return assessed.select(*[F.col(c) if c != "timestamp" else F.col("ts").alias(c) for c in EVENT_COLUMNS], *LINE_COLUMNS, "reasons", *more)


def write_silver(lines: DataFrame, company_lines: DataFrame, silver_path: str, quarantine_path: str,
                 width_seconds: int = DEFAULT_WIDTH_SECONDS, keep_duplicates: bool = True,
                 changes_path: str | None = None) -> dict:
    """Brings silver and quarantine, both Parquet by ``date`` and ``hour``, up to date with more lines.

    Accepted lines belong to the hour of their time, rejected ones to that of their batch. Every hour that
    the batches touch is replaced as a whole, so lines may come in any order and number of runs, and a
    rerun changes nothing. A line that comes again under its ``path`` and ``line_id`` replaces itself.
    Stored lines keep their verdict: when companies land late, :func:`admit_late_companies` takes another
    look. With ``keep_duplicates`` false, duplicates are left out of quarantine.

    With ``changes_path``, the silver rows that were added, changed or removed are published there; see
    :func:`read_changes`. A call that was interrupted is finished first; see :mod:`fleetlake.sources.redo`.

    Returns how many non-blank lines came in, how many of them were accepted (duplicates included), and
    the rows that the replaced hours now hold.
    """
    finish_interrupted(lines.sparkSession, silver_path)
    new = event_verdicts(assess_events(lines, company_lines, width_seconds))
    counts = merge(new, batch_hours(lines, width_seconds), silver_path, quarantine_path, keep_duplicates, changes_path, lines=lines)
    total = lambda place, *wanted: sum(n for key, n in counts.items() if key[place] in wanted)
    return {"lines": total(1, "accepted", "rejected"), "accepted": total(1, "accepted"), "silver": total(0, "silver"),
            "quarantine": total(0, "quarantine")}


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver rows written by :func:`write_silver`."""
    return _stored(spark, path).select(*SILVER_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines written by :func:`write_silver`."""
    return _stored(spark, path).select(*LINE_COLUMNS, "reasons")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The silver rows that changed, as published to ``changes_path``; each call adds a folder with its own.

    ``change`` is ``insert``, ``update`` or ``delete`` by ``driver_id`` and ``timestamp``. The other columns
    hold the row after the change (before it, for ``delete``), its ``line_id``, and the ``event_id`` of the row
    it replaces. Rows are removed only where a line came again with other content.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


# ---------------------------------------------------------------- quarantined lines that reach silver later

REPAIRABLE = {"event_type": "invalid_enum:event_type", "timestamp": "malformed_timestamp:timestamp"}


def repaired(lines: DataFrame) -> DataFrame:
    """Quarantined ``lines`` (with ``reasons``) whose only faults have an obvious repair, as silver columns after it.

    An event type loses needless spaces and capital letters; a real time without a zone is read as UTC.
    ``repairs`` lists the repaired fields.
    """
    faults = F.array(*map(F.lit, REPAIRABLE.values()))
    open_lines = lines.where((F.size("reasons") > 0) & (F.size(F.array_except("reasons", faults)) == 0))
    checked = event_checks(open_lines).join(open_lines.select("line_id", "path", "reasons"), ["line_id", "path"])
    kind = F.trim(F.regexp_replace(F.translate("event_type", ascii_uppercase, ascii_lowercase), " +", " "))
    event_type = F.when(F.array_contains("reasons", REPAIRABLE["event_type"]), kind).otherwise(F.col("event_type"))
    repairs = F.array(*[F.when(F.array_contains("reasons", reason), F.lit(name)) for name, reason in REPAIRABLE.items()])
    return (checked.withColumns({"event_type": event_type, "timestamp": F.col(parsed_time_col("timestamp")), "repairs": string_set(repairs)})
            .where(F.col("event_type").isin(*EVENT.get("event_type").allowed) & F.col("timestamp").isNotNull())
            .select(*EVENT_COLUMNS, *LINE_COLUMNS, "repairs"))


def recover_quarantined(spark: SparkSession, silver_path: str, quarantine_path: str, recovered_path: str,
                        width_seconds: int = DEFAULT_WIDTH_SECONDS) -> DataFrame:
    """Moves quarantined lines that :func:`repaired` can mend to silver, and returns their silver rows.

    A line is left where it is when silver holds its driver and time already. Of several lines with the
    same driver and time, the one with the lowest ``event_id``, then ``line_id``, is recovered. The rows,
    with ``line_id`` and ``repairs``, are stored at ``recovered_path``, a new folder.
    """
    finish_interrupted(spark, silver_path)
    first = Window.partitionBy("driver_id", "timestamp").orderBy("event_id", "line_id")
    found = repaired(_stored(spark, quarantine_path)).withColumn("_place", F.row_number().over(first)).where("_place = 1")
    free = found.join(_stored(spark, silver_path).select("driver_id", "timestamp"), ["driver_id", "timestamp"], "left_anti")
    days = [utc_date(F.col("timestamp")).alias("date"), utc_hour(F.col("timestamp")).alias("hour")]
    rows = stored(free.select(*EVENT_COLUMNS, *days, *LINE_COLUMNS, "repairs"), recovered_path)
    if hours := list(batch_hours(rows, width_seconds)):
        # No silver row is displaced, so silver only gets more rows, and the verdicts of the other lines hold.
        columns = [*EVENT_COLUMNS, *LINE_COLUMNS, "reasons", "date", "hour", "target", "note"]
        add = rows.withColumns({"reasons": F.array().cast("array<string>"), "target": F.lit("silver"), "note": F.lit("accepted")})
        rest = _held(spark, quarantine_path, hours).join(rows.select("path", "line_id"), ["path", "line_id"], "left_anti").withColumns(
            {"target": F.lit("quarantine"), "note": F.lit("held")})
        replace_hours(add.repartition("date", "hour").select(*columns).union(rest.select(*columns)), hours, silver_path,
                      {"silver": silver_path, "quarantine": quarantine_path}, {"silver": []})
    return rows.select("line_id", *SILVER_COLUMNS, "repairs")


COMPANY_REASONS = ("unknown_company", "not_onboarded")


def admit_late_companies(company_lines: DataFrame, silver_path: str, quarantine_path: str, changes_path: str,
                         width_seconds: int = DEFAULT_WIDTH_SECONDS) -> Counter:
    """Looks again at the lines that quarantine holds because of their company, now that ``company_lines`` has more.

    Lines that are clean now go to silver, where they may displace a row as a duplicate. Others get their
    new reasons. Hours in which every verdict stays the same are not touched, so a second call changes nothing.
    Silver is only written again in hours where a line meets a stored row of its driver and time; other hours get more rows.
    Returns the numbers that :func:`merge` gives; what changed in silver is added to ``changes_path``.
    """
    spark = company_lines.sparkSession
    finish_interrupted(spark, silver_path)
    company_fault = F.arrays_overlap("reasons", F.array(*map(F.lit, COMPANY_REASONS)))
    waiting = _stored(spark, quarantine_path).where(company_fault).withColumn("_before", F.col("reasons"))
    now = stored(event_verdicts(assess_events(waiting, company_lines, width_seconds, "_before"), "_before"),
                 scratch_dir(spark, "waiting-lines"))
    hours = batch_hours(now.where("reasons <> _before"), width_seconds)
    if not hours:
        return Counter()
    date, hour = batch_hour(F.col("batch_id"))
    touched = _of_hours(now.withColumns({"date": date, "hour": hour}), list(hours))
    meeting = F.xxhash64("driver_id", "timestamp").alias("_key")  # a chance match only rewrites one more hour
    admitted = now.where(F.size("reasons") == 0).select(meeting)
    contested = _held(spark, silver_path, list(hours)).select("date", "hour", meeting).join(admitted, "_key", "left_semi")
    contested = [(r["date"], r["hour"]) for r in contested.select("date", "hour").distinct().collect()]
    return merge(touched, hours, silver_path, quarantine_path, changes_path=changes_path, replaced=company_fault, contested=contested)
