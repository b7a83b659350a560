"""Defect injection: hit shares, field choice, laws of the ledger, reproducibility."""

import math

from pyspark.sql import functions as F

from fleetlake.contracts import COMPANY, EVENT, INVALID_ENUMS, MALFORMED_TIMESTAMPS
from fleetlake.operators import inject as I
from fleetlake.operators.companies import company_bronze
from fleetlake.operators.silver import event_checks
from fleetlake.operators.validate import lenient_valid, quality_flags, with_time_parts
from tests.rows import company, event, lines

N = 4000


def _clean(spark, n=N):
    # Made-up clean events, one driver per line.
    texts = [event(event_id=f"e{i:05d}", driver_id=f"DRV-c1-{i:05d}") for i in range(n)]
    return I.with_issue_log(event_checks(lines(spark, texts)).where("is_valid"), EVENT)


def _within(share, p, n):
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_missing_hits_and_field_choice(spark):
    df = I.inject_missing(_clean(spark), EVENT, 0.3, 7, [F.col("line_id")]).select(
        "line_id", "event_type", "driver_id", "event_type__kind", "driver_id__kind", F.size("_issues").alias("k")).collect()
    hits = [r for r in df if r["k"] == 1]
    assert _within(len(hits) / N, 0.3, N)
    et = sum(1 for r in hits if r["event_type__kind"] == "absent")
    assert abs(et / len(hits) - 0.5) <= 0.05
    assert all((r["event_type"] is None) != (r["driver_id"] is None) for r in hits)


def test_steps_keep_their_laws(spark):
    key = [F.col("line_id")]
    ts = I.inject_bad_timestamps(_clean(spark), EVENT, 0.2, 7, key).collect()
    hit = [r for r in ts if r["original_timestamp"] is not None]
    assert _within(len(hit) / N, 0.2, N) and all(r["timestamp"] in MALFORMED_TIMESTAMPS for r in hit)
    assert all(r["timestamp"] == "2024-01-01T12:05:00Z" for r in ts if r["original_timestamp"] is None)
    en = I.inject_bad_enums(_clean(spark), EVENT, 0.1, 7, key)
    en = with_time_parts(en, EVENT).withColumn("ok", lenient_valid(EVENT)).collect()
    hit = [r for r in en if r["original_event_type"] is not None]
    assert _within(len(hit) / N, 0.1, N) and all(r["event_type"] in INVALID_ENUMS and not r["ok"] for r in hit)
    nu = I.inject_nulls(_clean(spark), EVENT, 0.3, 7, key).collect()
    hit = [r for r in nu if r["nulled"] is not None]
    assert _within(len(hit) / N, 0.3, N)
    for f in ("event_type", "driver_id", "timestamp"):
        share = sum(1 for r in hit if r["nulled"] == f) / len(hit)
        assert abs(share - 1 / 3) <= 0.05
        assert all(r[f] is None and r[f"{f}__kind"] == "null" for r in hit if r["nulled"] == f)


def test_time_nulled_then_malformed_gives_two_ledger_rows_one_flag(spark):
    df = _clean(spark, 1)
    df = I.inject_nulls(df.withColumn("timestamp__kind", F.lit("string")), EVENT, 0.0, 1, [F.col("line_id")])
    df = df.withColumn("timestamp", F.lit(None).cast("string")).withColumn("timestamp__kind", F.lit("null"))
    df = df.withColumn("_issues", F.array(F.struct(F.lit(2).alias("step"), F.lit("null_value").alias("issue_type"),
                                                   F.lit("timestamp").alias("affected_field"),
                                                   F.lit("2024-01-01T12:05:00Z").alias("original_value"),
                                                   F.lit("null").alias("injected_value"),
                                                   F.lit("NULL_INJECTION").alias("reason_code"))))
    df = I.inject_bad_timestamps(df, EVENT, 1.0, 1, [F.col("line_id")])
    df = with_time_parts(df, EVENT).withColumn("quality_flags", quality_flags(EVENT))
    r = df.first()
    assert r["quality_flags"] == ["malformed_timestamp:timestamp"] and I.issue_ledger(df).count() == 2


def test_duplicates_and_boundary_shifts(spark):
    silver = spark.range(3000).select(F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"),
                                      F.concat(F.lit("DRV-"), F.col("id").cast("string")).alias("driver_id"),
                                      F.lit("2024-01-01 12:05:00").cast("timestamp").alias("timestamp"))
    key = [F.col("driver_id"), F.col("timestamp").cast("string")]
    out = I.inject_duplicates(silver, 0.05, 5, key)
    copies = out.where("is_copy")
    assert _within(copies.count() / 3000, 0.05, 3000)
    assert copies.where(~F.col("event_id").endswith("-dup")).count() == 0
    from fleetlake.operators.integrity import mark_duplicates
    marked = mark_duplicates(out.withColumn("line_id", F.monotonically_increasing_id()).withColumnRenamed("timestamp", "ts"))
    kept = {r["event_id"] for r in marked.where("NOT is_duplicate").collect()}
    assert kept == {r["event_id"] for r in silver.collect()}
    sh = I.inject_boundary_violations(silver, 0.05, 5, key).collect()
    hit = [r for r in sh if r["shift"] != 0]
    assert _within(len(hit) / 3000, 0.05, 3000) and {r["shift"] for r in hit} <= {-4, -3, -2, -1, 1, 2, 3, 4}


def test_ledger_plan_keeps_injection_steps_out_of_filters(spark):
    inj = I.inject_defects(_clean(spark, 10), EVENT, I.DefectProfile(error_rate=0.5), 3, [F.col("line_id")])
    plan = I.issue_ledger(inj)._jdf.queryExecution().optimizedPlan().toString()
    filters = [l for l in plan.split("\n") if "Filter" in l]
    assert not any("array_insert" in l for l in filters)


def test_issue_summary_counts_by_type_and_in_all(spark):
    ledger = spark.createDataFrame([("f", "b1", "null_value"), ("f", "b1", "null_value"), ("f", "b1", "invalid_enum"),
                                    ("f", "b2", "invalid_enum"), ("g", "b1", "null_value")], "feed string, batch_id string, issue_type string")
    got = {tuple(r)[:3]: r["issues"] for r in I.issue_summary(ledger).collect()}
    assert got == {("f", "b1", "null_value"): 2, ("f", "b1", "invalid_enum"): 1, ("f", "b1", None): 3, ("f", "b2", "invalid_enum"): 1,
                   ("f", "b2", None): 1, ("g", "b1", "null_value"): 1, ("g", "b1", None): 1}


def test_company_defects_leave_enums_alone(spark):
    companies = company_bronze(lines(spark, [company(f"c{i}") for i in range(200)]))
    profile = I.DefectProfile(error_rate=1.0, p_missing=1.0, p_null=1.0, p_timestamp=1.0, p_enum=1.0)
    ledger = I.issue_ledger(I.inject_defects(companies, COMPANY, profile, 7, [F.col("line_id")]), "line_id").collect()
    assert len(ledger) == 600 and {(r["step"], r["issue_type"]) for r in ledger} == {
        (1, "missing_field"), (2, "null_value"), (3, "malformed_timestamp")}
    assert {r["record_id"] for r in ledger} == {f"company_c{i}" for i in range(200)}
    assert {r["affected_field"] for r in ledger if r["step"] == 1} == {"company_id", "geography", "active"}
