"""Bronze: landed JSON Lines parsed into per-field text and kind columns.

Input is a table of physical lines ``(line_id, path, line)``: the stored line tables, or a
landing folder read with :func:`fleetlake.sources.landing.read_lines`. Each line is parsed
once; every field gets ``<field>`` (text) and ``<field>__kind`` (absent, null, string, ...).
Blank lines and lines that are not one JSON object are kept and marked, so callers can drop
them or send them to quarantine.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.contracts import COMPANY, EVENT, Contract
from fleetlake.functions import jsonfields as J
from fleetlake.functions.arrays import string_set


def kind_col(name: str) -> str:
    return f"{name}__kind"


def feed_of_path(path: Column) -> Column:
    """The feed that landed a file: a ``feed=<name>`` folder, else the folder after ``raw/``
    (events) or ``logs/`` (logs)."""
    named = F.when(path.contains("feed="), F.regexp_extract(path, r"(?:^|/)feed=([^/]+)/", 1))
    return F.when(named != "", named).otherwise(F.regexp_extract(path, r"(?:^|/)(?:raw|logs)/([^/]+)/", 1))


def batch_id_of_path(path: Column) -> Column:
    """The text after ``batch_id=`` in the path, or null."""
    b = F.regexp_extract(path, r"batch_id=([^/]+)", 1)
    return F.when(b != "", b)


def parse_records(lines: DataFrame, contract: Contract, keep: tuple[str, ...] = ("line_id", "path", "line")
                  ) -> DataFrame:
    """Adds ``is_blank``, ``is_object`` and per-field text and kind columns to the line table.

    Most lines hold just the contract's fields, as plain strings, and are read at once. Only the others are taken
    apart field by field, which costs several times as much.
    """
    names = contract.names
    all_text = all(f.json_type != "boolean" for f in contract.fields)
    texts = J.plain_strings(F.col("line"), names) if all_text else F.lit(None).cast(", ".join(f"{n}: string" for n in names).join(("struct<", ">")))
    staged = lines.select(*keep, texts.alias("_texts"))
    plain = F.coalesce(reduce(and_, [F.col("_texts")[n].isNotNull() for n in names]), F.lit(False))
    staged = staged.select(*keep, "_texts", plain.alias("_plain"))
    plain = F.col("_plain")
    staged = staged.select(*keep, "_texts", "_plain", F.when(~plain, J.parse_object(F.col("line"))).alias("_v"))
    staged = staged.select(
        *keep, "_texts", "_plain",
        (~plain & J.blank(F.col("line"))).alias("is_blank"),
        (plain | F.col("_v").isNotNull()).alias("is_object"),
        *[J.field_variant(F.col("_v"), n).alias(f"_fv_{n}") for n in names],
    )
    staged = staged.select(
        *keep, "_texts", "_plain", "is_blank", "is_object",
        *[F.when(plain, F.lit(J.STRING)).otherwise(J.kind(F.col(f"_fv_{n}"))).alias(kind_col(n)) for n in names],
        *[F.col(f"_fv_{n}") for n in names],
    )
    raw = F.col("line") if "line" in keep else None
    return staged.select(
        *keep, "is_blank", "is_object",
        *[F.when(plain, F.col("_texts")[n]).otherwise(J.text(F.col(f"_fv_{n}"), F.col(kind_col(n)), raw, n)).alias(n) for n in names],
        *[kind_col(n) for n in names],
    )


def absent_list(contract: Contract) -> Column:
    """Sorted names of the contract fields whose key is missing."""
    return string_set(F.array(*[F.when(F.col(kind_col(n)) == J.ABSENT, F.lit(n)) for n in contract.names]))


def parse_events(lines: DataFrame, *more: str) -> DataFrame:
    """Event lines with feed and batch id from the path and the six event fields. Columns named in ``more`` stay."""
    df = parse_records(lines, EVENT, ("line_id", "path", "line", *more))
    return df.withColumn("feed", feed_of_path(F.col("path"))).withColumn("batch_id", batch_id_of_path(F.col("path")))


def parse_companies(lines: DataFrame) -> DataFrame:
    return parse_records(lines, COMPANY)


def read_event_bronze(lines: DataFrame, keep_unparseable: bool = False) -> DataFrame:
    """One row per JSON object, fields as text, absent keys listed.

    With ``keep_unparseable``, other lines that are not blank give a row too, without fields, and the column
    ``unparseable`` holds their text; it is null for records.
    """
    df = settle(parse_events(lines)).where(~F.col("is_blank") if keep_unparseable else F.col("is_object"))
    record = F.col("is_object")
    columns = ["line_id", "feed", "batch_id", *EVENT.names, F.when(record, absent_list(EVENT)).alias("absent")]
    return df.select(*columns, *([F.when(~record, F.col("line")).alias("unparseable")] if keep_unparseable else []))


def settle(df: DataFrame) -> DataFrame:
    """Ends a chain of expensive projections so later filters read the computed columns.

    Catalyst pushes a filter below the projections that define its columns by inlining their
    expressions, which here would parse every line a second time inside the scan's filter. A
    one-element ``inline`` is a generator, which filters on its output cannot cross.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
