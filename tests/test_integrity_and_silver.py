"""Company eligibility, integrity flags, appends and the silver/quarantine split on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import companies as C
from fleetlake.operators.silver import (assess_events, classify, quarantine_rows, read_quarantine, read_silver,
                                        silver_rows, write_silver)
from fleetlake.sources.bronze import read_event_bronze
from tests.rows import company, event, event_path, lines

B = "20240101T120000Z"


def _companies(spark):
    return lines(spark, [
        company("early", created_at="2024-01-01T11:59:59.999999Z"),   # 1 us before the interval
        company("at", created_at="2024-01-01T12:00:00Z"),             # exactly at its start
        company("inactive", active=False, created_at="2024-01-01T00:00:00Z"),
        company("nots", created_at=None),                              # corrupt: null time
        {"company_id": "notime", "geography": "US", "active": True},  # valid, no stored time
    ], path="raw/companies/part-000.jsonl", first_id=100)


def test_eligibility_cutoff_is_strict(spark):
    c = C.first_valid_companies(C.company_bronze(_companies(spark)))
    cut = F.lit(dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)).cast("timestamp")
    ids = {r["company_id"] for r in C.eligible_at(c, cut).collect()}
    assert ids == {"early", "inactive"}


def test_integrity_flags(spark):
    ev = lines(spark, [
        (event_path(B), event(event_id="a", company_id="early", timestamp="2024-01-01T12:00:00Z")),   # start: in
        (event_path(B), event(event_id="b", company_id="early", timestamp="2024-01-01T12:15:00Z")),   # end: out
        (event_path(B), event(event_id="c", company_id="at")),
        (event_path(B), event(event_id="d", company_id="nobody")),
        (event_path(B), event(event_id="e", company_id="notime")),
        (event_path(B), event(event_id="f", company_id="nots")),
    ])
    got = {r["event_id"]: r["integrity_flags"] for r in assess_events(ev, _companies(spark)).collect()}
    assert got == {"a": [], "b": ["boundary_violation:timestamp"], "c": ["not_onboarded"], "d": ["unknown_company"],
                   "e": ["not_onboarded"], "f": ["unknown_company"]}


def test_silver_plus_quarantine_is_input_and_duplicates_keep_lowest_id(spark, work):
    texts = [
        (event_path(B), event(event_id="x1", company_id="early")),
        (event_path(B), event(event_id="x1-dup", company_id="early")),                      # same driver and time
        (event_path(B, rerun=True), event(event_id="x1", company_id="early")),              # rerun copy
        (event_path(B), event(event_id="y", company_id="early", driver_id="DRV-early-001",
                              timestamp="2024-01-01T17:40:00+05:30")),                      # offset of 12:10Z
        (event_path(B), event(event_id="z", company_id="early", driver_id="DRV-early-001",
                              timestamp="2024-01-01T12:10:00Z")),                           # same instant as y
        (event_path(B), event(event_id="bad", company_id="early", event_type="NaN")),
        (event_path(B), ""),
        (event_path(B), "[]"),
    ]
    ev = lines(spark, texts)
    cl = classify(assess_events(ev, _companies(spark)))
    silver = {r["event_id"] for r in silver_rows(cl).collect()}
    quarantine = {r["line_id"]: r["reasons"] for r in quarantine_rows(cl).collect()}
    assert silver == {"x1", "y"}
    assert quarantine == {2: ["duplicate"], 3: ["duplicate"], 5: ["duplicate"], 6: ["invalid_enum:event_type"],
                          8: ["unparseable_json"]}
    counts = write_silver(ev, _companies(spark), f"{work}/silver", f"{work}/quarantine")
    assert counts == {"lines": 7, "accepted": 5, "silver": 2, "quarantine": 5}
    again = write_silver(ev, _companies(spark), f"{work}/silver", f"{work}/quarantine")
    assert again == counts
    assert read_silver(spark, f"{work}/silver").count() == 2
    assert read_quarantine(spark, f"{work}/quarantine").count() == 5
    row = read_silver(spark, f"{work}/silver").where("event_id = 'y'").first()
    assert (row["date"], row["hour"]) == (dt.date(2024, 1, 1), 12)


def test_later_runs_keep_what_an_hour_holds(spark, work):
    early, late = "20240101T120000Z", "20240101T121500Z"
    first = lines(spark, [(event_path(early), event(event_id="m", company_id="early")), (event_path(early), "{broken")])
    moved = {"event_id": "n", "company_id": "early", "timestamp": "2024-01-01T12:20:00Z"}
    second = lines(spark, [(event_path(late), event(**moved)),
                           (event_path(early, rerun=True), event(event_id="a", company_id="early")), (event_path(late), "[]")], first_id=10)
    for order, name in (((first, second, first), "forward"), ((second, first), "backward")):
        paths = f"{work}/{name}/silver", f"{work}/{name}/quarantine"
        for part in order:
            write_silver(part, _companies(spark), *paths)
        both = classify(assess_events(first.union(second), _companies(spark)))
        assert sorted(read_silver(spark, paths[0]).collect()) == sorted(silver_rows(both).collect())
        assert {r["line_id"]: r["reasons"] for r in read_quarantine(spark, paths[1]).collect()} == {
            1: ["duplicate"], 2: ["unparseable_json"], 12: ["unparseable_json"]}
    replaced = lines(spark, [(event_path(late), event(**moved | {"event_type": "?"}))], first_id=10)
    alone = f"{work}/alone/silver", f"{work}/alone/quarantine"
    write_silver(second.where("line_id = 10"), _companies(spark), *alone)
    write_silver(replaced, _companies(spark), *alone)
    assert read_silver(spark, alone[0]).count() == 0 and read_quarantine(spark, alone[1]).count() == 1


def test_append_companies(spark):
    incoming = C.company_bronze(lines(spark, [
        company("stored"),                                    # 1 already stored
        company("k", geography="CA"),                         # 2 corrupt copy of k
        company("k"),                                         # 3 valid copy of k wins
        {"geography": "US", "active": "yes"},                 # 4 keyless corrupt
        {"company_id": None, "geography": "US"},              # 5 keyless (null id)
        "",                                                   # blank: skipped
        "{broken",                                            # unparseable: skipped
    ], path="raw/companies/part-001.jsonl"))
    stored = spark.createDataFrame([("stored", 0)], "company_id string, line_id bigint")
    got = {r["line_id"]: r["is_valid"] for r in C.append_companies(incoming, stored).collect()}
    assert got == {3: True, 4: False, 5: False}
    first_run = C.append_companies(incoming).select("company_id", "line_id")
    assert C.append_companies(incoming, first_run).count() == 0


def test_company_store_counts_and_reruns(spark, work):
    incoming = C.company_bronze(lines(spark, [company("k"), company("k"), company(""), company(""), "{broken", "", company("m")],
                                      path="raw/companies/part-002.jsonl"))
    assert C.write_companies(incoming, f"{work}/companies") == {"written": 3, "discarded": 2}
    assert C.write_companies(incoming, f"{work}/companies") == {"written": 0, "discarded": 5}
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{work}/companies").collect()) == [1, 3, 7]


def test_a_stored_number_does_not_block_a_company_with_that_text_as_its_id(spark, work):
    number = C.company_bronze(lines(spark, [{"company_id": 5, "geography": "US"}]))
    assert C.write_companies(number, f"{work}/companies")["written"] == 1
    text = C.company_bronze(lines(spark, [company("5")], first_id=9))
    assert C.write_companies(text, f"{work}/companies")["written"] == 1


def test_unparseable_lines_can_be_kept(spark):
    found = read_event_bronze(lines(spark, [event("a"), "{cut", "", "[1]"]), keep_unparseable=True)
    assert {r["line_id"]: (r["event_id"], r["unparseable"]) for r in found.collect()} == {1: ("a", None), 2: (None, "{cut"), 4: (None, "[1]")}
