"""Streams restarted from their checkpoints give the batch result, with nothing counted twice."""

import pathlib

from fleetlake.operators.silver import read_quarantine, read_silver, to_silver
from fleetlake.streaming import jobs
from tests.rows import company, event, event_path, lines

B1, B2 = "20240101T120000Z", "20240101T121500Z"


def _inputs(spark):
    first = lines(spark, [
        (event_path(B1), event(event_id="a", company_id="c1")),
        (event_path(B1), event(event_id="a-dup", company_id="c1")),
        (event_path(B1), event(event_id="b", company_id="zz", driver_id="DRV-zz-000")),
        (event_path(B1), "{oops"),
    ])
    second = lines(spark, [
        (event_path(B1, rerun=True), event(event_id="a", company_id="c1")),              # replayed line
        (event_path(B2), event(event_id="c", company_id="c1", timestamp="2024-01-01T12:20:00Z")),
        (event_path(B2), event(event_id="d", company_id="c1", event_type=None, timestamp="2024-01-01T12:21:00Z")),
    ], first_id=10)
    comps = lines(spark, [company("c1", created_at="2024-01-01T00:00:00Z")], path="raw/companies/part-000.jsonl")
    return first, second, comps


def test_silver_stream_restart_equals_batch(spark, work):
    first, second, comps = _inputs(spark)
    src = f"{work}/lines"
    first.write.parquet(f"{src}/part=1")
    args = dict(silver=f"{work}/silver", quarantine=f"{work}/quarantine", metrics=f"{work}/metrics",
                checkpoint=f"{work}/ckpt")
    stream = spark.readStream.schema(jobs.LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    jobs.start_silver(stream, comps, **args).awaitTermination()
    second.write.parquet(f"{src}/part=2")
    stream = spark.readStream.schema(jobs.LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    jobs.start_silver(stream, comps, **args).awaitTermination()
    got = sorted(tuple(r) for r in read_silver(spark, args["silver"]).select("event_id", "timestamp", "batch_id").collect())
    want = sorted(tuple(r) for r in to_silver(first.unionByName(second), comps).select("event_id", "timestamp",
                                                                                         "batch_id").collect())
    assert got == want and [g[0] for g in got] == ["a", "c"]
    q = read_quarantine(spark, args["quarantine"]).select("line_id").collect()
    assert sorted(r["line_id"] for r in q) == [3, 4, 12]
    assert jobs.duplicates_dropped(spark, args["silver"], args["metrics"]) == 2


def test_quality_metrics_restart_counts_once(spark, work):
    first, second, _ = _inputs(spark)
    src = f"{work}/lines"
    first.write.parquet(f"{src}/part=1")
    sink, ckpt = f"{work}/sink", f"{work}/ckpt"
    def read():
        return spark.readStream.schema(jobs.LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    jobs.start_quality_metrics(read(), sink, ckpt).awaitTermination()
    second.write.parquet(f"{src}/part=2")
    jobs.start_quality_metrics(read(), sink, ckpt).awaitTermination()
    jobs.start_quality_metrics(read(), sink, ckpt).awaitTermination()
    got = {r["batch_id"]: (r["row_count"], r["corrupt_count"]) for r in jobs.read_quality_metrics(spark, sink).collect()}
    assert got == {B1: (5, 1), B2: (2, 1)}


def test_quality_metrics_are_added_up_as_the_stream_goes_on(spark, work, monkeypatch):
    monkeypatch.setattr(jobs, "SLOTS", 2)
    src, sink = f"{work}/lines", f"{work}/sink"
    for k in range(7):  # one file, and so one micro-batch, each
        lines(spark, [(event_path(B1), event(event_id=f"e{k}")), (event_path(B2), "{oops")], first_id=10 * k).coalesce(1).write.parquet(
            f"{src}/part={k}")
    stream = (spark.readStream.schema(jobs.LINE_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(src))
    jobs.start_quality_metrics(stream, sink, f"{work}/ckpt").awaitTermination()
    got = {r["batch_id"]: (r["row_count"], r["corrupt_count"]) for r in jobs.read_quality_metrics(spark, sink).collect()}
    assert got == {B1: (7, 0), B2: (7, 7)}
    assert sorted(p.name for p in pathlib.Path(sink).iterdir()) == ["slot-0", "slot-1", "total-0", "total-1"]
