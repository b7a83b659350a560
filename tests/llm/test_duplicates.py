import itertools
import random

from fleetlake.llm import exact_dedup, fingerprints, near_dedup
from fleetlake.llm.components import components

SCHEMA = "doc_id long, text string, keep_id string"  # one column clashes with a result's


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "Same Text"), (5, "same text"), (3, "SAME TEXT"), (4, None), (2, ""), (6, "É"), (7, "é"), (None, "same text"), (8, "x"), (8, "x")]
    found = {(r["doc_id"], r["text_sha256"]): r for r in exact_dedup.duplicates(_docs(spark, rows)).collect()}
    by_id = {k[0]: r for k, r in found.items()}
    assert [by_id[i]["keep_id"] for i in (1, 5, 3, None, 4, 2, 6, 7)] == [5, 5, 5, 5, 4, 4, 6, 7]
    assert by_id[1]["group_size"] == 4 and by_id[5]["kept"] and not by_id[None]["kept"]
    kept = exact_dedup.deduplicate(_docs(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 6, 7, 8] and kept.columns == ["doc_id", "text", "keep_id"]
    assert exact_dedup.duplicates(_docs(spark, rows[:0])).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(40))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 102), (102, 100)], "a long, b long")
    assert {(r["node"], r["component"]) for r in components(links).collect()} == {
        *((n, 0) for n in range(40)), *((n, 100) for n in (100, 101, 102))}
    assert components(links.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    draw, rows = random.Random(8), []
    for group in range(6):  # made-up texts, each with copies that differ in a few words
        base = [f"w{draw.randint(0, 60)}" for _ in range(120)]
        for _ in range(8):
            text = [w if draw.random() > 0.04 else f"new{draw.randint(0, 999)}" for w in base]
            rows.append((draw.randint(0, 10 ** 6), " ".join(text)))
    rows += [(10 ** 7, None), (10 ** 7 + 1, ""), (10 ** 7 + 2, "one"), (10 ** 7 + 3, "ONE"), (10 ** 7 + 3, "ONE")]
    sets = [near_dedup.shingles(t, 2) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        common = len(set(sets[i].tolist()) & set(sets[j].tolist()))
        if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    found = near_dedup.near_duplicates(_docs(spark, rows), words=2).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == sorted(
        (rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))
    assert near_dedup.deduplicate(_docs(spark, rows), words=2).count() == len(set(least.values()))


def test_edited_text_is_nearer_than_the_next_one(spark):
    draw = random.Random(1)
    rows = [(i * 3, " ".join(f"t{draw.randint(0, 400)}" for _ in range(150))) for i in range(40)]
    rows += [(200, None), (None, "a b c"), (300, rows[0][1])]
    found = {r["doc_id"]: r for r in fingerprints.fingerprints(_docs(spark, rows), band=(0.0, 1.0)).collect()}
    order = [t or "" for _, t in sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)]
    ids = [i for i, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)]
    for k, i in enumerate(ids):
        text, after = order[k], order[(k + 1) % len(order)]
        assert found[i]["edited"] == text[:len(text) - len(text) // 2] + after[:len(text) // 2]
    assert found[300]["fingerprint"] == found[0]["fingerprint"]
    alike = [len(set(r["fingerprint"]) & set(r["edited_fingerprint"])) for i, r in found.items() if i and i < 120]
    other = [len(set(r["fingerprint"]) & set(r["next_fingerprint"])) for i, r in found.items() if i and i < 120]
    assert sum(alike) > 2 * sum(other)
