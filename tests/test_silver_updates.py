"""Updates of stored silver: batches over an hour's end, interrupted writes, changes, repairs, late companies."""

import pathlib

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import silver as S
from fleetlake.operators.silver import read_changes, read_quarantine, read_silver, write_silver
from fleetlake.sources import redo
from fleetlake.plans import streams
from fleetlake.plans.silver import quality_examples
from tests.rows import company, event, event_path, lines

OLD, NEW = "20240101T125000Z", "20240101T130500Z"  # the first batch ends at 13:05


def _companies(spark, *more):
    return lines(spark, [company("c1", created_at="2024-01-01T00:00:00Z"), *more], path="raw/companies/part-000.jsonl", first_id=900)


def _stores(work):
    return f"{work}/silver", f"{work}/quarantine"


def _ids(df):
    return sorted(r["event_id"] for r in df.collect())


def test_more_lines_are_settled_by_more_tasks(spark, work, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 10)
    rows = [(event_path(NEW), event(f"e{n:03}", driver_id=f"DRV-c1-{n % 790:03}", timestamp="2024-01-01T13:06:00Z")) for n in range(800)]
    write_silver(lines(spark, rows), _companies(spark), *_stores(work))
    files = read_silver(spark, f"{work}/silver").groupBy(F.input_file_name()).count().collect()  # a task writes one for an hour
    assert sum(r["count"] for r in files) == 790 and len(files) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert read_quarantine(spark, f"{work}/quarantine").count() == 10


@pytest.mark.parametrize("backwards", [False, True])
def test_a_batch_over_the_end_of_an_hour_keeps_both_hours(spark, work, backwards):
    late = lines(spark, [(event_path(NEW), event("later", timestamp="2024-01-01T13:06:00Z")),
                         (event_path(NEW), event("b", timestamp="2024-01-01T13:07:00Z"))])
    over = lines(spark, [(event_path(OLD), event("first", timestamp="2024-01-01T12:59:00Z")),
                         (event_path(OLD), event("over", timestamp="2024-01-01T13:01:00Z")),
                         (event_path(OLD), event("over-dup", timestamp="2024-01-01T13:01:00Z")),
                         (event_path(OLD), "{cut")], first_id=10)
    parts = [over, late] if backwards else [late, over]
    for part in [*parts, parts[0]]:
        write_silver(part, _companies(spark), *_stores(work))
    assert _ids(read_silver(spark, f"{work}/silver")) == ["b", "first", "later", "over"]
    assert {r["line_id"]: r["reasons"] for r in read_quarantine(spark, f"{work}/quarantine").collect()} == {
        12: ["duplicate"], 13: ["unparseable_json"]}


def test_a_stop_between_the_two_writes_loses_nothing(spark, work, monkeypatch):
    z = lines(spark, [(event_path(NEW), event("z", timestamp="2024-01-01T13:06:00Z"))])
    a = lines(spark, [(event_path(NEW), event("a", timestamp="2024-01-01T13:06:00Z"))], first_id=5)
    write_silver(z, _companies(spark), *_stores(work))
    write = redo._write_targets

    def stopped(spark, run, plan):
        write(spark, run, plan[:1])
        raise InterruptedError("stopped after the first table")

    monkeypatch.setattr(redo, "_write_targets", stopped)
    with pytest.raises(InterruptedError):
        write_silver(a, _companies(spark), *_stores(work))
    monkeypatch.setattr(redo, "_write_targets", write)
    assert _ids(read_silver(spark, f"{work}/silver")) == ["a"] and read_quarantine(spark, f"{work}/quarantine").count() == 0
    assert redo.finish_interrupted(spark, f"{work}/silver") == 1
    assert redo.finish_interrupted(spark, f"{work}/silver") == 0
    assert [r["line_id"] for r in read_quarantine(spark, f"{work}/quarantine").collect()] == [1]
    write_silver(a, _companies(spark), *_stores(work))
    assert _ids(read_silver(spark, f"{work}/silver")) == ["a"] and read_quarantine(spark, f"{work}/quarantine").count() == 1


def test_changes_say_what_was_added_replaced_and_removed(spark, work):
    at = "2024-01-01T13:0%d:00Z"
    args = [_companies(spark), *_stores(work)]
    write_silver(lines(spark, [(event_path(NEW), event("m", timestamp=at % 6)), (event_path(NEW), event("n", timestamp=at % 7))]), *args)
    more = lines(spark, [(event_path(NEW), event("k", timestamp=at % 6)), (event_path(NEW), event("o", timestamp=at % 8)),
                         (event_path(NEW), event("p", timestamp=at % 7))], first_id=10)
    write_silver(more, *args, changes_path=f"{work}/changes")
    got = {(r["change"], r["event_id"], r["line_id"], r["replaced_event_id"]) for r in read_changes(spark, f"{work}/changes").collect()}
    assert got == {("update", "k", 10, "m"), ("insert", "o", 11, None)}
    write_silver(more, *args, changes_path=f"{work}/changes")
    assert read_changes(spark, f"{work}/changes").count() == 2
    emptied = lines(spark, [(event_path(NEW), ""), (event_path(NEW), "[]")], first_id=11)  # lines 11 and 12 come again
    write_silver(emptied, *args, changes_path=f"{work}/changes")
    assert _ids(read_changes(spark, f"{work}/changes").where("change = 'delete'")) == ["o"]
    assert _ids(read_silver(spark, f"{work}/silver")) == ["k", "n"]


def test_repairs_move_lines_once(spark, work):
    at = "2024-01-01T13:0%d:00"
    texts = [event("typed", event_type="  Start   DRIVING ", timestamp=at % 6 + "Z"),
             event("zoneless", timestamp=at % 7), event("both", event_type="Delivered", timestamp=at % 8),
             event("taken", timestamp=at % 9), event("zz-holds-it", timestamp=at % 9 + "Z"),
             event("twice-b", event_type="DELIVERED", timestamp="2024-01-01T13:10:00Z"),
             event("twice-a", event_type="Delivered", timestamp="2024-01-01T13:10:00Z"),
             event("tab", event_type="\tdelivered", timestamp="2024-01-01T13:11:00Z"),
             event("outside", timestamp="2024-01-01T14:00:00"), event("stranger", company_id="??", timestamp="2024-01-01T13:12:00"),
             event("never", timestamp="2024-13-01T00:00:00Z")]
    write_silver(lines(spark, [(event_path(NEW), t) for t in texts]), _companies(spark), *_stores(work))
    found = S.recover_quarantined(spark, *_stores(work), f"{work}/first")
    assert {r["event_id"]: (r["event_type"], r["repairs"]) for r in found.collect()} == {
        "typed": ("start driving", ["event_type"]), "zoneless": ("start driving", ["timestamp"]),
        "both": ("delivered", ["event_type", "timestamp"]), "twice-a": ("delivered", ["event_type"])}
    assert S.recover_quarantined(spark, *_stores(work), f"{work}/second").count() == 0
    held = read_silver(spark, f"{work}/silver")
    assert held.count() == 5 == held.select("driver_id", "timestamp").distinct().count()
    assert read_quarantine(spark, f"{work}/quarantine").count() == len(texts) - 5


def test_late_companies_release_their_lines(spark, work):
    at = "2024-01-01T13:06:00Z"
    new = company("late", created_at="2024-01-01T13:00:00Z")
    texts = [(event_path(NEW), event("b", company_id="c1", timestamp=at)), (event_path(NEW), event("a", company_id="late", timestamp=at)),
             (event_path(NEW), event("c", company_id="late", timestamp="2024-01-01T13:07:00Z", event_type="?")),
             (event_path(OLD), event("d", company_id="late", timestamp="2024-01-01T12:55:00Z"))]
    write_silver(lines(spark, texts), _companies(spark), *_stores(work))
    assert _ids(read_silver(spark, f"{work}/silver")) == ["b"]
    for _ in range(2):
        S.admit_late_companies(_companies(spark, new), *_stores(work), f"{work}/changes")
        changes = read_changes(spark, f"{work}/changes").select("change", "event_id", "replaced_event_id").collect()
        assert [tuple(r) for r in changes] == [("update", "a", "b")]
        assert {r["line_id"]: r["reasons"] for r in read_quarantine(spark, f"{work}/quarantine").collect()} == {
            1: ["duplicate"], 3: ["invalid_enum:event_type"], 4: ["not_onboarded"]}


def test_late_companies_leave_silver_files_of_other_hours_alone(spark, work):
    """Only the hour from 13:00 has a stored row that a late line displaces."""
    at = "2024-01-01T%s:00Z"
    texts = [(event_path(NEW), event("b", timestamp=at % "13:06")), (event_path(NEW), event("a", company_id="late", timestamp=at % "13:06")),
             (event_path(OLD), event("kept", timestamp=at % "12:55")), (event_path(OLD), event("kept-dup", timestamp=at % "12:55")),
             (event_path(OLD), event("y", company_id="late", timestamp=at % "12:56")),
             (event_path(OLD), event("x", company_id="late", timestamp=at % "12:56"))]
    write_silver(lines(spark, texts), _companies(spark), *_stores(work))
    before = set(pathlib.Path(work, "silver").rglob("hour=12/*.parquet"))
    S.admit_late_companies(_companies(spark, company("late", created_at="2024-01-01T00:00:00Z")), *_stores(work), f"{work}/changes")
    assert before and before < set(pathlib.Path(work, "silver").rglob("hour=12/*.parquet"))
    assert _ids(read_silver(spark, f"{work}/silver")) == ["a", "kept", "x"]
    assert {r["line_id"]: r["reasons"] for r in read_quarantine(spark, f"{work}/quarantine").collect()} == dict.fromkeys((1, 4, 5), ["duplicate"])
    changes = read_changes(spark, f"{work}/changes").select("change", "event_id", "replaced_event_id").collect()
    assert {tuple(r) for r in changes} == {("update", "a", "b"), ("insert", "x", None)}


def test_a_session_without_a_checkpoint_folder_gets_one(spark):
    from fleetlake.session import checkpoint_root, scratch_dir
    assert scratch_dir(spark, "x").startswith(checkpoint_root(spark)) and spark.range(3).checkpoint().select(F.sum("id")).first()[0] == 3


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_lines_are_shuffled_once_on_their_way_to_silver(spark, work, monkeypatch):
    seen, replace_hours = [], S.replace_hours
    monkeypatch.setattr(S, "replace_hours", lambda rows, *args: seen.append(_shuffles(rows)) or replace_hours(rows, *args))
    texts = [(event_path(NEW), event(f"e{k}", timestamp=f"2024-01-01T13:{k:02d}:00Z")) for k in range(5, 15)]
    companies = _companies(spark).coalesce(1)
    no_companies = _shuffles(S.first_valid_companies(S.company_bronze(companies)))
    write_silver(lines(spark, texts), companies, *_stores(work))
    assert seen == [no_companies + 1] and len(_ids(read_silver(spark, f"{work}/silver"))) == 10
    assert not list(pathlib.Path(work).glob("*/_redo/*/rows"))  # moved to the tables, not copied


def test_recovery_leaves_the_stored_silver_files_alone(spark, work):
    texts = [event("plain", timestamp="2024-01-01T13:06:00Z"), event("zoneless", timestamp="2024-01-01T13:07:00")]
    write_silver(lines(spark, [(event_path(NEW), t) for t in texts]), _companies(spark), *_stores(work))
    before = set(pathlib.Path(work, "silver").rglob("*.parquet"))
    S.recover_quarantined(spark, *_stores(work), f"{work}/found")
    assert before < set(pathlib.Path(work, "silver").rglob("*.parquet")) and _ids(read_silver(spark, f"{work}/silver")) == ["plain", "zoneless"]


@pytest.fixture()
def landed(spark, work):
    """A folder of stored tables with event lines in three files."""
    _companies(spark).write.parquet(f"{work}/company_lines.parquet")
    for k in range(3):
        lines(spark, [(event_path(NEW), event(f"e{k}", timestamp=f"2024-01-01T13:0{k + 6}:00Z")), (event_path(NEW), "{cut")],
              first_id=10 * k).coalesce(1).write.mode("append").parquet(f"{work}/event_lines.parquet")
    return work


def test_files_that_have_landed_go_to_silver_in_one_micro_batch(spark, landed, monkeypatch):
    monkeypatch.setattr(streams, "scratch_dir", lambda spark, name: f"{landed}/{name}")
    assert streams.stream_to_silver(spark, landed).count() == 3
    assert [p.name for p in pathlib.Path(landed, "silver-stream/metrics").iterdir()] == ["epoch=0"]


def test_files_that_have_landed_are_counted_in_one_micro_batch(spark, landed, monkeypatch):
    monkeypatch.setattr(streams, "scratch_dir", lambda spark, name: f"{landed}/{name}")
    assert [(r["row_count"], r["corrupt_count"]) for r in streams.stream_quality_metrics(spark, landed).collect()] == [(6, 3)]
    assert [p.name for p in pathlib.Path(landed, "quality-stream/sink").iterdir()] == ["slot-0"]


def test_examples_are_found_without_a_sort_of_all_lines(spark, landed):
    found = quality_examples(spark, landed)
    assert {(r["entity"], r["class"], r["line_id"]) for r in found.collect()} == {
        ("event", "clean", 0), ("event", "corrupt", 1), ("company", "clean", 900)}
    assert found._jdf.queryExecution().executedPlan().toString().count("LeftSemi") >= 2
