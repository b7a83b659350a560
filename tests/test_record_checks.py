"""Lenient and strict checks of event and company lines on hand-written edge rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlake.contracts import EVENT
from fleetlake.functions.jsonfields import plain_strings
from fleetlake.operators.companies import company_bronze
from fleetlake.operators.silver import event_checks
from fleetlake.sources.bronze import read_event_bronze
from tests.rows import company, event, lines, without

UTC = dt.timezone.utc


def _by_id(df, *cols):
    return {r["line_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_event_lines_lenient_and_strict(spark):
    texts = [
        event(),                                                          # 1 clean
        event(timestamp="2024-01-01 12:05:00"),                           # 2 zone-less
        event(timestamp="2024-01-01T17:35:00+05:30"),                     # 3 offset
        event(timestamp="2024-01-01T24:00:00Z"),                          # 4 hour 24
        event(timestamp="2024-02-30T00:00:00Z"),                          # 5 no such day
        event(event_type="Delivered"),                                    # 6 case variant
        event(event_type=123),                                            # 7 number
        event(driver_id=None),                                            # 8 null
        without(event(), "driver_id"),                                    # 9 absent
        without(event(), "event_id"),                                     # 10 optional id absent
        event(event_id=None),                                             # 11 optional id null
        "   ",                                                            # 12 blank
        "[1,2]",                                                          # 13 array
        '{"event_id":"x"} trailing',                                      # 14 text after the object
        '{"event_id":"e-1","driver_id":"DR',                              # 15 truncated
        "{}",                                                             # 16 empty object
        event(_source={"fw": "4.0", "note": "z" * 3000}),                 # 17 unknown key
        event(timestamp="2024-01-01T12:05:00.1234567Z"),                  # 18 seven fraction digits
    ]
    df = event_checks(lines(spark, texts))
    got = _by_id(df, "is_valid", "ts", "quality_flags")
    assert 12 not in got and len(got) == 17
    t = dt.datetime(2024, 1, 1, 12, 5, tzinfo=UTC)
    def ts(x):
        return None if x is None else x.replace(tzinfo=UTC)
    assert (got[1][0], ts(got[1][1]), got[1][2]) == (True, t, [])
    assert (got[2][0], ts(got[2][1]), got[2][2]) == (True, t, ["malformed_timestamp:timestamp"])
    assert (got[3][0], ts(got[3][1]), got[3][2]) == (True, t, [])
    for i in (4, 5, 18):
        assert got[i][0] is False and got[i][2] == ["malformed_timestamp:timestamp"]
    assert got[6][0] is False and got[6][2] == ["invalid_enum:event_type"]
    assert got[7][0] is False and got[7][2] == ["wrong_type:event_type"]
    assert got[8][0] is False and got[8][2] == ["null_value:driver_id"]
    assert got[9][0] is False and got[9][2] == ["missing_field:driver_id"]
    assert got[10][0] is True and got[10][2] == ["missing_field:event_id"]
    assert got[11][0] is True and got[11][2] == ["null_value:event_id"]
    for i in (13, 14, 15):
        assert got[i] == (False, None, ["unparseable_json"])
    assert got[16][0] is False and len(got[16][2]) == 6
    assert got[17] == got[1]


def test_bronze_keeps_absent_apart_from_null(spark):
    texts = [event(driver_id=None), without(event(), "driver_id"), event(truck_id=42), event(truck_id={"b": 1, "a": 2}),
             "[1]", ""]
    got = {r["line_id"]: r for r in read_event_bronze(lines(spark, texts)).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["driver_id"] is None and got[1]["absent"] == []
    assert got[2]["driver_id"] is None and got[2]["absent"] == ["driver_id"]
    assert got[3]["truck_id"] == "42"
    assert got[4]["truck_id"] == '{"b":1,"a":2}'
    assert got[1]["feed"] == "depot-t" and got[1]["batch_id"] == "20240101T120000Z"


def test_company_lines(spark):
    texts = [
        company(),                                        # 1 clean
        {k: v for k, v in company(company_id="c2").items() if k != "active"},   # 2 active absent: default true
        company(company_id="c3", active=None),             # 3 null active: corrupt
        company(company_id="c4", geography="us"),          # 4 case variant
        company(company_id="c5", geography="ＵＳ"),  # 5 full-width letters
        company(company_id="c6", active="true"),           # 6 active as text
        company(company_id="c7", created_at="2024-01-01 00:00:00"),  # 7 zone-less: lenient ok, strict flag
        {"note": "keys the contract does not know"},       # 8 keyless object: valid
        "null",                                            # 9 JSON null line
    ]
    b = company_bronze(lines(spark, texts, path="raw/companies/part-000.jsonl"))
    got = _by_id(b, "is_valid", "quality_flags", "active_v", "geography_v")
    assert got[1] == (True, [], True, "US")
    assert got[2][:1] == (True,) and got[2][2] is True and got[2][1] == ["missing_field:active"]
    assert got[3][0] is False and got[3][1] == ["null_value:active"]
    assert got[4][0] is False and got[4][1] == ["invalid_enum:geography"]
    assert got[5][0] is False and got[5][1] == ["invalid_enum:geography"]
    assert got[6][0] is False and got[6][1] == ["wrong_type:active"]
    assert got[7][0] is True and got[7][1] == ["malformed_timestamp:created_at"]
    assert got[8][0] is True and len(got[8][1]) == 4
    assert got[9] == (False, ["unparseable_json"], None, None)
    assert b.where(F.col("line_id") == 8).select("company_id_v").first()[0] is None


def test_only_whole_single_objects_are_records(spark):
    texts = ['{"event_id": "a"} junk}', '{"event_id": "a"} {"x": 1}', '{"event_id": "a"}, {"x": 1}', '{"event_id": "a"}}',
             ' {"event_id": "} x"} ', '{}']
    found = read_event_bronze(lines(spark, texts)).collect()
    assert sorted((r["line_id"], r["event_id"]) for r in found) == [(5, "} x"), (6, None)]


def test_only_plain_records_are_read_at_once(spark):
    text = lambda record: json.dumps(record, separators=(",", ":"))
    clean = text(event())
    spaced = clean.replace('":', '" :\t').replace(",", " , ") + " "
    others = [  # made up for the test: each is read field by field, or is no record
        *map(text, [event(event_id='quoted " id'), event(event_id=None), event(truck_id=7), event(truck_id={"a": "b"}),
                    without(event(), "event_id"), event(more="x"), without(event(more="x"), "event_id")]),
        clean[:-1] + ',"event_id":"again"}', text(without(event(), "event_id"))[:-1] + ',"truck_id":"again"}',
        clean + "}", clean + clean, clean[:-1], "{}", "", None,
    ]
    texts = [clean, spaced, *others]
    rows = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")
    values = plain_strings(F.col("line"), EVENT.names)
    whole = F.forall(F.array(*[values[n] for n in EVENT.names]), lambda v: v.isNotNull())
    read = {r["line_id"]: r["v"] for r in rows.select("line_id", values.alias("v"), whole.alias("whole")).where("whole").collect()}
    assert sorted(read) == [0, 1]
    assert read[0] == read[1] and read[0].asDict() == json.loads(clean)
