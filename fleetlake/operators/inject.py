"""Defect injection on records in field form (see :mod:`fleetlake.functions.records`).

Every step is one projection with keyed draws, so injection never shuffles and gives the same
rows on any partitioning. Each applied change appends an entry to ``_issues`` (an array of
structs), which :func:`issue_ledger` turns into one row per issue, including issues a later
step overwrote.

Steps and their ledger codes:

1. missing: remove one eligible present field (``missing_field`` / ``FIELD_OMITTED``)
2. null: set one eligible present field to JSON null (``null_value`` / ``NULL_INJECTION``)
3. time: replace the time with a malformed value (``malformed_timestamp`` / ``TIMESTAMP_MALFORMED``)
4. enum: replace an enum with an invalid value (``invalid_enum`` / ``ENUM_INVALID``)

plus two opt-in steps on typed silver rows: duplicates and boundary shifts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.contracts import EVENT, INVALID_ENUMS, MALFORMED_TIMESTAMPS, Contract
from fleetlake.functions import jsonfields as J
from fleetlake.functions.arrays import present
from fleetlake.functions.draws import bernoulli, pick, uniform
from fleetlake.functions.timefmt import MICROS_PER_SECOND
from fleetlake.sources.bronze import kind_col, settle

ISSUE_TYPE = "struct<step:int,issue_type:string,affected_field:string,original_value:string," \
             "injected_value:string,reason_code:string>"


@dataclass(frozen=True)
class DefectProfile:
    """Odds of the defect steps. ``error_rate`` selects rows; each step is then tried on its own."""
    enabled: bool = True
    error_rate: float = 0.0
    p_missing: float = 0.3
    p_null: float = 0.3
    p_timestamp: float = 0.2
    p_enum: float = 0.1

    def __post_init__(self):
        for name in ("error_rate", "p_missing", "p_null", "p_timestamp", "p_enum"):
            v = getattr(self, name)
            if not 0.0 <= v <= 1.0:
                raise ValueError(f"{name} must lie in [0, 1], got {v}")

    @property
    def changed_share(self) -> float:
        """Expected share of rows changed in at least one way."""
        if not self.enabled:
            return 0.0
        keep = (1 - self.p_missing) * (1 - self.p_null) * (1 - self.p_timestamp) * (1 - self.p_enum)
        return self.error_rate * (1 - keep)


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def with_issue_log(df: DataFrame, contract: Contract, record_id: Column | None = None) -> DataFrame:
    """Starts an empty ``_issues`` log and fixes the ledger ``record_id`` from the clean values."""
    if record_id is None:
        if contract.entity == "event":
            record_id = F.concat(F.lit("driver_event_"), F.coalesce("driver_id", F.lit("None")), F.lit("_"),
                                 F.coalesce("timestamp", F.lit("None")))
        else:
            record_id = F.concat(F.lit("company_"), F.coalesce(F.col("company_id"), F.lit("None")))
    return df.withColumns({"_record_id": record_id, "_issues": F.array().cast(f"array<{ISSUE_TYPE}>")})


def _issue(step: int, issue_type: str, field: Column, original: Column, injected: Column, code: str) -> Column:
    return F.struct(F.lit(step).alias("step"), F.lit(issue_type).alias("issue_type"),
                    field.alias("affected_field"), original.cast("string").alias("original_value"),
                    injected.cast("string").alias("injected_value"), F.lit(code).alias("reason_code"))


def _logged(issue: Column, applied: Column) -> Column:
    """The ``_issues`` log with ``issue`` appended when it was applied."""
    return F.when(applied, F.array_append("_issues", issue)).otherwise(F.col("_issues"))


def _value_of(names, chosen: Column) -> Column:
    return F.coalesce(*[F.when(chosen == n, F.col(n)) for n in names], F.lit(None).cast("string"))


def _present(names) -> Column:
    return present(F.array(*[F.when(F.col(kind_col(n)) != J.ABSENT, F.lit(n)) for n in names]))


def _gate(gate) -> Column:
    return F.lit(True) if gate is None else gate


def inject_missing(df: DataFrame, contract: Contract, p, seed, keys: list[Column], gate: Column | None = None,
                   step: int = 1) -> DataFrame:
    """Removes one eligible present field from rows hit with probability ``p``."""
    names = contract.missing_eligible
    hit = _gate(gate) & bernoulli(p, seed, "missing", *keys)
    df = df.withColumn("_chosen", F.when(hit, pick(_present(names), seed, "missing_field", *keys)))
    ch = F.col("_chosen")
    updates = {"_issues": _logged(_issue(step, "missing_field", ch, _value_of(names, ch), F.lit(None), "FIELD_OMITTED"),
                                  ch.isNotNull())}
    for n in names:
        updates[n] = F.when(ch == n, F.lit(None).cast("string")).otherwise(F.col(n))
        updates[kind_col(n)] = F.when(ch == n, F.lit(J.ABSENT)).otherwise(F.col(kind_col(n)))
    return df.withColumns(updates).drop("_chosen")


def inject_nulls(df: DataFrame, contract: Contract, p, seed, keys: list[Column], gate: Column | None = None,
                 step: int = 2) -> DataFrame:
    """Sets one eligible present field to JSON null in rows hit with probability ``p``."""
    names = contract.null_eligible
    hit = _gate(gate) & bernoulli(p, seed, "null", *keys)
    df = df.withColumn("_chosen", F.when(hit, pick(_present(names), seed, "null_field", *keys)))
    ch = F.col("_chosen")
    updates = {"_issues": _logged(_issue(step, "null_value", ch, _value_of(names, ch), F.lit("null"), "NULL_INJECTION"),
                                  ch.isNotNull()),
               "nulled": ch}
    for n in names:
        updates[n] = F.when(ch == n, F.lit(None).cast("string")).otherwise(F.col(n))
        updates[kind_col(n)] = F.when(ch == n, F.lit(J.NULL)).otherwise(F.col(kind_col(n)))
    return df.withColumns(updates).drop("_chosen")


def _replace(df: DataFrame, field: str, values: tuple[str, ...], p, seed, keys, gate, step: int, tag: str,
             issue_type: str, code: str) -> DataFrame:
    hit = _gate(gate) & bernoulli(p, seed, tag, *keys) & (F.col(kind_col(field)) != J.ABSENT)
    arr = F.array(*[F.lit(v) for v in values])
    df = df.withColumn("_new", F.when(hit, pick(arr, seed, tag + "_value", *keys)))
    new = F.col("_new")
    return df.withColumns({
        "_issues": _logged(_issue(step, issue_type, F.lit(field), F.col(field), new, code), new.isNotNull()),
        f"original_{field}": F.when(new.isNotNull(), F.col(field)),
        field: F.coalesce(new, F.col(field)),
        kind_col(field): F.when(new.isNotNull(), F.lit(J.STRING)).otherwise(F.col(kind_col(field))),
    }).drop("_new")


def inject_bad_timestamps(df: DataFrame, contract: Contract, p, seed, keys: list[Column], gate: Column | None = None,
                          step: int = 3) -> DataFrame:
    """Replaces the time (if its key is present) with one of the six malformed values."""
    return _replace(df, contract.time_field, MALFORMED_TIMESTAMPS, p, seed, keys, gate, step, "timestamp",
                    "malformed_timestamp", "TIMESTAMP_MALFORMED")


def inject_bad_enums(df: DataFrame, contract: Contract, p, seed, keys: list[Column], gate: Column | None = None,
                     step: int = 4) -> DataFrame:
    """Replaces each enum defect field (if present) with one of the five invalid strings."""
    for f in contract.enum_defect_fields:
        df = _replace(df, f, INVALID_ENUMS, p, seed, keys, gate, step, "enum_" + f, "invalid_enum", "ENUM_INVALID")
    return df


def inject_at(df: DataFrame, contract: Contract, error_rate, p_missing, p_null, p_timestamp, p_enum, seed,
              keys: list[Column]) -> DataFrame:
    """The four steps on rows selected with ``error_rate``. The odds may be columns, so that each row has its own."""
    df = df.withColumn("_selected", bernoulli(error_rate, seed, "gate", *keys))
    gate = F.col("_selected")
    df = inject_missing(df, contract, p_missing, seed, keys, gate)
    df = inject_nulls(df, contract, p_null, seed, keys, gate)
    if contract.time_field:
        df = inject_bad_timestamps(df, contract, p_timestamp, seed, keys, gate)
    return inject_bad_enums(df, contract, p_enum, seed, keys, gate).drop("_selected")


def inject_defects(df: DataFrame, contract: Contract, profile: DefectProfile, seed, keys: list[Column]) -> DataFrame:
    """Selects rows with ``error_rate``, then tries the four steps independently and in order.

    A selected row may change in none or several ways; a disabled profile changes nothing.
    Adds ``issue_count``; ``_issues`` holds the ledger entries.
    """
    df = with_issue_log(df, contract)
    if profile.enabled and profile.error_rate > 0:
        df = inject_at(df, contract, profile.error_rate, profile.p_missing, profile.p_null, profile.p_timestamp,
                       profile.p_enum, seed, keys)
    return df.withColumn("issue_count", F.size("_issues"))


def issue_ledger(injected: DataFrame, *carry: str) -> DataFrame:
    """One row per logged issue: ``record_id, step, issue_type, affected_field, original_value,
    injected_value, reason_code`` plus the ``carry`` columns.

    The log is settled first: the optimizer infers ``size(_issues) > 0`` for the expansion and
    would otherwise push it below the injection steps, inlining every step into one filter.
    """
    logged = settle(injected.select(*carry, F.col("_record_id").alias("record_id"), "_issues"))
    return logged.select(*carry, "record_id", F.inline("_issues"))


def issue_summary(ledger: DataFrame) -> DataFrame:
    """Issues per feed, batch and type, and the total per batch (``issue_type`` null)."""
    g = ledger.rollup("feed", "batch_id", "issue_type").agg(F.count("*").alias("issues"),
                                                          F.grouping_id().alias("_gid"))
    return g.where(F.col("_gid").isin(0, 1)).select("feed", "batch_id", "issue_type", "issues")


def detection_recall(injected_flagged: DataFrame, target: float = 0.95) -> DataFrame:
    """Share of logged issues whose record carries a strict flag on the affected field."""
    issues = settle(injected_flagged.select("quality_flags", "_issues")).select("quality_flags", F.inline("_issues"))
    caught = F.exists("quality_flags", lambda fl: fl.endswith(F.concat(F.lit(":"), F.col("affected_field"))))
    g = issues.groupBy("issue_type").agg(F.count("*").alias("injected"), F.count_if(caught).alias("caught"))
    return g.select("issue_type", "injected", "caught", (F.col("caught") / F.col("injected")).alias("recall"),
                    (F.col("caught") / F.col("injected") >= target).alias("target_met"))


def inject_duplicates(silver: DataFrame, p, seed, keys: list[Column]) -> DataFrame:
    """All rows plus, for rows hit with probability ``p``, a copy whose ``event_id`` ends in ``-dup``."""
    hit = bernoulli(p, seed, "duplicate", *keys)
    out = silver.withColumn("_copy", F.explode(F.sequence(F.lit(0), hit.cast("int"))))
    return (out.withColumn("is_copy", F.col("_copy") == 1)
            .withColumn("event_id", F.when(F.col("is_copy"), F.concat(F.col("event_id"), F.lit("-dup")))
                        .otherwise(F.col("event_id")))
            .drop("_copy"))


def inject_boundary_violations(silver: DataFrame, p, seed, keys: list[Column], width_seconds: int = 900) -> DataFrame:
    """Moves the time of rows hit with probability ``p`` by k widths, k in -4..-1 or 1..4."""
    hit = bernoulli(p, seed, "boundary", *keys)
    i = F.floor(uniform(seed, "boundary_shift", *keys) * 8).cast("int")
    k = F.when(i < 4, i - 4).otherwise(i - 3)
    shift = F.when(hit, k).otherwise(F.lit(0))
    return (silver.withColumn("shift", shift)
            .withColumn("timestamp", F.timestamp_micros(F.unix_micros("timestamp")
                                                        + F.col("shift").cast("long") * (width_seconds * MICROS_PER_SECOND))))
