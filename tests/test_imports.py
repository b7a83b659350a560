"""Generator output folders are imported with a verdict on each batch's metadata."""

import json

from fleetlake.operators.imports import import_output
from tests.rows import event, lines


def _meta(batch, count, **other):
    return json.dumps({"batch_id": batch, "interval_start": "2030-01-01T00:00:00", "interval_end": "2030-01-01T00:15:00",
                       "event_count": count, "seed": 9, "generation_time": "2030-01-01T00:16:00.5"} | other, indent=2).split("\n")


def test_each_batch_gets_its_verdict(spark, work):
    good, rows = event(timestamp="2030-01-01T00:01:00Z"), []

    def folder(batch, events, meta):
        rows.extend((f"out/r1/raw/events/{batch}/events.jsonl", e) for e in events)
        rows.extend((f"out/r1/raw/events/{batch}/batch_meta.json", m) for m in meta)

    folder("b1", [good, good, "{cut", ""], _meta("b1", 2))
    folder("b2", [good], _meta("b2", 2))
    folder("b3", [good], _meta("b2", 1))
    folder("b4", [good], _meta("b4", 1)[:-2])
    folder("b5", [good], [])
    folder("b6", [], _meta("b6", 0))
    folder("b7", [good], _meta("b7", "1"))
    rows.append(("out/r1/raw/other/b8/events.jsonl", good))
    for _ in range(2):
        import_output(lines(spark, rows), f"{work}/events", f"{work}/batches")
    found = {r["batch_id"]: r for r in spark.read.parquet(f"{work}/batches").collect()}
    assert {b: r["status"] for b, r in found.items()} == {
        "b1": "ok", "b2": "count_mismatch", "b3": "wrong_batch", "b4": "bad_metadata", "b5": "missing_metadata",
        "b6": "ok", "b7": "bad_metadata"}
    assert (found["b1"]["valid"], found["b1"]["corrupt"], found["b1"]["run"]) == (2, 1, "out/r1")
    assert found["b4"]["seed"] is None and found["b3"]["declared_count"] == 1
    assert spark.read.parquet(f"{work}/events").count() == 8


def test_runs_keep_their_names(spark, work):
    rows = [(f"{run}/raw/events/b/events.jsonl", event()) for run in ("001", "2030-01-01")]
    import_output(lines(spark, rows), f"{work}/events", f"{work}/batches")
    assert sorted(r["run"] for r in spark.read.parquet(f"{work}/batches").collect()) == ["001", "2030-01-01"]
