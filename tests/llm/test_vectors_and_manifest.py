"""Clustering, exact search and the dataset manifest against plain versions that look at everything."""

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import centroids, merkle, nearest
from fleetlake.llm.text import ascii_lower

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label string, cluster int, distance string, size int"


def _table(spark, rows, partitions=3):
    return spark.createDataFrame([(i, v, "x", 7, "y", 1) for i, v in rows], VECTOR_SCHEMA).repartition(partitions)


def _whole(v):
    return np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int)


def _vectors(n, size, seed):
    values = np.random.default_rng(seed).normal(size=(n, size)) / 4
    values[1::7] = values[1]  # a group of copies
    values[2::9] = np.round(values[2::9] * 4) / 4  # and many ties
    return [(int(i) * 5, [float(x) for x in v]) for i, v in enumerate(values)]


def _plain_clusters(rows, k, rounds, seed=2):
    vectors = {i: _whole(v) for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centers = [list(map(int, vectors[i])) for i in order[:k]]

    def near(v):
        return min((sum((int(a) - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(near(v)[1], []).append(v)
        for j, own in members.items():
            centers[j] = [int(sum(map(int, column))) // len(own) for column in zip(*own)]
    return {i: (near(v)[1], near(v)[0], centers[near(v)[1]]) for i, v in vectors.items()}


def test_clusters_equal_a_plain_search(spark):
    rows = _vectors(160, 6, 1)
    odd = [(9001, None), (9002, [1.0] * 5), (9003, [float("nan")] + [0.0] * 5), (9004, [float("inf")] + [0.0] * 5),
           (9005, [None] + [0.0] * 5), (9006, [])]
    found = centroids.clusters(_table(spark, rows + odd), k=7, rounds=3, dimensions=6).collect()
    want = _plain_clusters(rows, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == want
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in want.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d, _ in want.values() if c == r["cluster"])


def test_clusters_of_few_repeated_missing_and_far_vectors(spark):
    assert centroids.clusters(_table(spark, []), dimensions=2).count() == 0
    few = centroids.clusters(_table(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3e30, -3e30])]), k=40, dimensions=2)
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in few.collect()) == [(0, 0), (1, 0), (1, 0)]


def _plain_products(rows, every, k):
    vectors = {i: _whole(v) for i, v in rows}
    out = set()
    for q in (i for i in vectors if i % every == 0):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in vectors if i != q)[:k]
        out |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    return out


@pytest.mark.parametrize("shard, leaf", [(1_000, 256), (50, 4)])
def test_top_products_equal_a_plain_search(spark, shard, leaf):
    rows = _vectors(240, 5, 3)
    odd = [(100_000, None), (100_050, [float("nan")] * 5), (100_100, [None] * 5), (None, [9.0] * 5), rows[4], rows[10]]
    found = nearest.top_products(_table(spark, rows + odd), every=50, k=5, shard_rows=shard, block_queries=4,
                                 leaf_rows=leaf).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _plain_products(rows, 50, 5)


def test_top_products_with_few_rows_other_lengths_and_great_values(spark):
    assert nearest.top_products(_table(spark, [])).count() == 0
    assert nearest.top_products(_table(spark, [(50, [1.0])])).count() == 0
    rows = [(0, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [2.0, 7.0]), (3, [9.0]), (4, []), (50, [])]
    got = [tuple(r) for r in nearest.top_products(_table(spark, rows)).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 131_072), (0, 2, 2, 131_072), (50, 1, 4, 0)]
    great = nearest.top_products(_table(spark, [(0, [3e5]), (1, [2e5]), (2, [2e5 + 1])]), k=1).first()
    assert tuple(great) == (0, 1, 2, int(256 * 3e5) * int(256 * (2e5 + 1)))


DOC_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, position int"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _plain_tree(nodes):
    """The top of a tree of named digests, and each name's runs on the way there."""
    level, ways = [([name], digest) for name, digest in nodes], {name: [] for name, _ in nodes}
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for k, (names, _) in enumerate(run):
                for name in names:
                    ways[name].append((k, [digest for _, digest in run]))
            above.append((sum((names for names, _ in run), []), _sha("".join(digest for _, digest in run))))
        level = above
    return level[0][1], ways


def _plain_manifest(docs):
    leaves, trees = {}, {}
    for d in docs:
        leaves[d[0]] = _sha("".join(map(_field, d[:5])))
        trees.setdefault(d[2], []).append(d[0])
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    inner = {lang: _plain_tree([(i, leaves[i]) for i in sorted(trees[lang])]) for lang in order}
    root, upper = _plain_tree([(lang, inner[lang][0]) for lang in order])
    out = {}
    for d in docs:
        way = inner[d[2]][1][d[0]] + upper[d[2]]
        text = None if d[4] is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in d[4])
        digest = _sha("".join(map(_field, (*d[:4], text))))
        for k, run in way:
            digest = _sha("".join([*run[:k], digest, *run[k + 1:]]))
        beside = "".join("".join(run[:k] + run[k + 1:]) for k, run in way)
        out[d[0]] = (leaves[d[0]], inner[d[2]][0], root, _sha(beside), digest, digest == root)
    return out


@pytest.mark.parametrize("levels", [4, 1])
def test_manifest_equals_a_plain_tree(spark, levels):
    texts = ["plain", "With Capitals", "ÄÖ only", "", None, "x" * 50_000]
    docs = [(i, None if i % 5 == 0 else "web", "en" if i % 3 else "de", i, texts[i % 6]) for i in range(-20, 140)]
    docs += [(500 + i, "s", lang, None, "A") for i, lang in enumerate([None, "", "é", "zz", "x1", "x2", "x3", "x4", "x5"])]
    table = spark.createDataFrame([(*d, "t", 3) for d in docs], DOC_SCHEMA).repartition(5)
    found = merkle.manifest(table, ascii_lower(F.col("text")), levels).collect()
    assert len(found) == len(docs)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _plain_manifest(docs)


def test_manifest_of_no_one_and_repeated_rows(spark):
    text = F.col("text")
    assert merkle.manifest(spark.createDataFrame([], DOC_SCHEMA), text).count() == 0
    alone = merkle.manifest(spark.createDataFrame([(1, "s", "en", 1, "a", "t", 0)], DOC_SCHEMA), text).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"] and alone["proof_sha256"] == _sha("")
    rows = [(1, "s", "en", 1, "a", "t", 0)] * 3 + [(None, None, None, None, None, None, None)]
    again = merkle.manifest(spark.createDataFrame(rows, DOC_SCHEMA), text).collect()
    assert len(again) == 4 and all(r["verified"] for r in again)
    assert len({r["leaf"] for r in again}) == 2
