"""Rerun report and silver freshness on hand-built landings, against brute force."""

import collections
import datetime as dt

from fleetlake.operators.batches import rerun_report
from fleetlake.operators.quality import silver_freshness
from fleetlake.operators.silver import assess_events, classify
from tests.rows import LINE_SCHEMA, company, event, event_path, lines

UTC = dt.timezone.utc


def _brute(rows):
    """Per batch with several files: copies identical as multisets of (line_no, line)?"""
    by_file = collections.defaultdict(collections.Counter)
    for _, path, line_no, line in rows:
        if "batch_id=" in path:
            by_file[path][(line_no, line)] += 1
    batches = collections.defaultdict(list)
    for path, counter in by_file.items():
        batches[path.split("batch_id=")[1].split("/")[0]].append(counter)
    out = {}
    for b, copies in batches.items():
        if len(copies) > 1:
            keys = set().union(*copies)
            differing = sum(1 for k in keys if len({c[k] for c in copies}) > 1)
            out[b] = (len(copies), differing, differing == 0)
    return out


def test_rerun_report_matches_brute_force(spark):
    # Made-up landed lines: batch A has three copies (one differs), batch B one repeated line in
    # both copies, batch C a single file, and one path names no batch.
    a, b, c = "20240101T120000Z", "20240101T121500Z", "20240101T123000Z"
    rows = []
    def add(path, texts):
        for i, t in enumerate(texts):
            rows.append((len(rows) + 1, path, i + 1, t))
    add(event_path(a), ["x", "y", "z"])
    add(event_path(a, rerun=True), ["x", "y", "z"])
    add(event_path(a).replace("part-00000", "part-00001"), ["x", "y", "w"])
    add(event_path(b), ["p", "q"])
    add(event_path(b, rerun=True), ["p", "q"])
    rows.append((len(rows) + 1, event_path(b), 2, "q"))
    rows.append((len(rows) + 1, event_path(b, rerun=True), 2, "q"))
    add(event_path(c), ["only"])
    add("raw/depot-t/events/loose.jsonl", ["stray"])
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    listed = spark.createDataFrame([(event_path(a), dt.datetime(2024, 1, 1, 12, 20, tzinfo=UTC)),
                                    (event_path(a, rerun=True), dt.datetime(2024, 1, 1, 15, 20, tzinfo=UTC))],
                                   "path string, modified_at timestamp")
    got = {r["batch_id"]: r for r in rerun_report(df, listed).collect()}
    want = _brute(rows)
    assert {k: (r["files"], r["differing_lines"], r["identical"]) for k, r in got.items()} == want
    assert want[a] == (3, 2, False) and want[b][2] and c not in want
    assert got[a]["copy_lag_seconds"] == 3 * 3600.0 and got[b]["copy_lag_seconds"] is None


def test_silver_freshness_counts_batches_without_silver(spark):
    # Made-up events: batch 12:00 has one good event, batch 12:15 only an unknown company.
    b1, b2 = "20240101T120000Z", "20240101T121500Z"
    ev = lines(spark, [(event_path(b1), event(timestamp="2024-01-01T12:05:00Z")),
                       (event_path(b2), event(company_id="nobody", timestamp="2024-01-01T12:20:00Z"))])
    comp = lines(spark, [company(created_at="2023-12-31T00:00:00Z")], path="raw/companies/part-000.jsonl")
    r = silver_freshness(classify(assess_events(ev, comp))).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["landed_batches"], r["silver_batches"], r["batches_without_silver"]) == (2, 1, 1)
    assert r["lag_seconds"] == 25 * 60.0
