"""Small line tables built by the tests. All ids, companies and times here are made up for the tests."""

from __future__ import annotations

import json

LINE_SCHEMA = "line_id bigint, path string, line_no bigint, line string"


def event_path(batch_id: str, feed: str = "depot-t", rerun: bool = False) -> str:
    return f"raw/{feed}/events/batch_id={batch_id}/part-00000{'-rerun' if rerun else ''}.jsonl"


def event(event_id="e-1", driver_id="DRV-c1-000", company_id="c1", truck_id="TRK-1-0000",
          event_type="start driving", timestamp="2024-01-01T12:05:00Z", **extra) -> dict:
    d = {"event_id": event_id, "driver_id": driver_id, "company_id": company_id, "truck_id": truck_id,
         "event_type": event_type, "timestamp": timestamp}
    d.update(extra)
    return d


def without(d: dict, *keys) -> dict:
    return {k: v for k, v in d.items() if k not in keys}


def lines(spark, texts, path="raw/depot-t/events/batch_id=20240101T120000Z/part-00000.jsonl", first_id=1):
    rows = []
    for i, t in enumerate(texts):
        p = path
        if isinstance(t, tuple):
            p, t = t
        rows.append((first_id + i, p, i + 1, t if isinstance(t, str) else json.dumps(t, separators=(",", ":"))))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def company(company_id="c1", geography="US", active=True, created_at="2024-01-01T00:00:00Z") -> dict:
    return {"company_id": company_id, "geography": geography, "active": active, "created_at": created_at}
