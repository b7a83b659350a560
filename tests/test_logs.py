"""Log entries that spread over a day, with levels and times written in many ways. All made up for the tests."""

from fleetlake.operators import logs as L
from tests.rows import lines

PATH = "logs/depot-t/2030-05-06/writer.log.jsonl"
ENTRIES = [
    {"timestamp": "2030-05-06T22:10:00+05:30", "component": "writer", "level": "Warning", "message": "slow disk",
     "metadata": {"ms": 812, "disk": "b"}},                                                        # 16:40 UTC
    {"timestamp": "2030-05-06T03:15:00.250Z", "component": "writer", "level": "DEBUG", "message": "opened"},
    {"timestamp": "2030-05-06T16:39:59", "component": "reader", "level": "CRITICAL", "message": "gone", "metadata": {}},
    {"timestamp": "2030-05-06T08:00:00+00:00", "component": "reader", "message": "no level", "metadata": None},
    {"timestamp": None, "level": "ERROR", "message": "null time"},
    {"timestamp": "06/05/2030", "level": "ERROR", "message": "slashes"},
    "[1, 2]",
    "",
]


def test_each_line_is_an_entry_or_dropped_with_a_reason(spark):
    raw = lines(spark, ENTRIES, path=PATH)
    kept = {r["message"]: r for r in L.normalize_logs(raw).collect()}
    dropped = {r["line_id"]: r["reason"] for r in L.dropped_log_lines(raw).collect()}
    assert len(kept) + len(dropped) == len(ENTRIES) and set(dropped) == {5, 6, 7, 8}
    assert (dropped[6], dropped[7], dropped[8]) == ("bad_timestamp", "unparseable_json", "blank")
    assert kept["slow disk"]["level"] == "warning" and kept["slow disk"]["raw_level"] == "Warning"
    assert kept["slow disk"]["context"] == '{"ms":812,"disk":"b"}' and kept["no level"]["context"] == "{}"


def test_newest_entries_come_first_and_filters_narrow_them(spark):
    entries = L.normalize_logs(lines(spark, ENTRIES, path=PATH))

    def found(**only):
        return [r["message"] for r in L.query_logs(entries, **only).orderBy("rank").collect()]

    assert found() == ["slow disk", "gone", "no level", "opened"]
    assert found(since="2030-05-06T10:00:00+02:00") == ["slow disk", "gone"]  # strictly after 08:00 UTC
    assert found(level="debug") == ["opened"] and found(level="warning") == []  # only upper-case levels are matched
    assert found(limit=3) == found()[:3]
    assert L.clamp_limit(-4) == 1 and L.clamp_limit(10 ** 6) == 1000


def test_pages_lose_and_repeat_nothing_across_equal_times(spark):
    texts = [{"timestamp": "2024-01-02T00:00:00Z", "level": "INFO", "message": str(i)} for i in range(5)]
    texts += [{"timestamp": "2024-01-02T05:30:00+05:30", "level": "INFO", "message": "same instant"},
              {"timestamp": "2024-01-02T00:00:01+00:00", "level": "INFO", "message": "later"}]
    e = L.normalize_logs(lines(spark, texts, path="logs/depot-t/2024-01-02/gen.log.jsonl"))
    pages = sorted((r["page"], r["pos"], r["line_id"]) for r in L.log_pages(e, page_size=2).collect())
    assert [(p, q) for p, q, _ in pages] == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1)]
    assert pages[0][2] == 7 and [x[2] for x in pages[1:]] == [6, 5, 4, 3, 2, 1]
