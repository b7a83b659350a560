"""Packing documents into sequences of bounded length: length patterns fitted to the histogram.

Only the histogram of piece lengths reaches the driver; it has as many entries as a sequence has
tokens, whatever the number of documents. Patterns of two or three lengths that fill a sequence are
enumerated, how often to use each is fitted to the histogram by non-negative least squares, the
counts are rounded down, and what is left over is packed best-fit, longest first, by length and not
by document. Every document then looks up its place: the n-th piece of a length takes the n-th
place that the plan holds for that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.llm.bpe import ID_BYTES, codec, read_vocabulary
from fleetlake.session import checkpoint_root

PARTNERS = 8  # three-length patterns tried for each longest length
SWEEPS = 20  # of coordinate descent
GROUP_ROWS = 20_000  # pieces of one length numbered together in one task

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def piece_starts(tokens: int, limit: int) -> list[int]:
    """Where a document's pieces start: pieces of ``limit`` tokens, the first one may be shorter."""
    first = tokens % limit
    return [0, *range(first, tokens, limit)] if first and tokens > first else list(range(0, tokens, limit)) or [0]


def pieces(text: Column, vocabulary: str, limit: int, end_id: int) -> Column:
    """The pieces of each document's ids, a closing ``end_id`` included. ``vocabulary``: the file's text."""
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf(PIECES)
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = codec(vocabulary).encode
        for batch in texts:
            out = []
            for text in batch:
                ids = encode(text) + end
                starts = piece_starts(len(ids) // ID_BYTES, limit)
                ends = [*starts[1:], len(ids) // ID_BYTES]
                out.append([{"piece": k, "start": a, "length": b - a,
                             "ids_crc32": zlib.crc32(ids[a * ID_BYTES:b * ID_BYTES])}
                            for k, (a, b) in enumerate(zip(starts, ends, strict=True))])
            yield pd.Series(out)

    return cut(text)


def patterns(lengths: list[int], limit: int) -> list[tuple[int, ...]]:
    """Patterns of one to three of the given lengths that fill a sequence exactly, longest length first."""
    there, found = set(lengths), set()
    for a in sorted(there, reverse=True):
        if a == limit:
            found.add((a,))
            continue
        rest = limit - a
        if rest <= a and rest in there:
            found.add((a, rest))
        least, most = (rest + 1) // 2, min(a, rest - 1)
        for b in np.linspace(least, most, PARTNERS).astype(int).tolist() if most >= least else []:
            if b in there and rest - b in there:
                found.add((a, b, rest - b))
    return sorted(found, key=lambda p: (len(p), [-x for x in p]))


def fit(histogram: dict[int, int], made: list[tuple[int, ...]]) -> list[float]:
    """Non-negative least squares: how often each pattern is used, so that the lengths used match the histogram."""
    rest = dict(histogram)
    uses = [0.0] * len(made)
    columns = [[(x, p.count(x)) for x in set(p)] for p in made]
    for _ in range(SWEEPS):
        moved = 0.0
        for j, column in enumerate(columns):
            step = sum(n * rest[x] for x, n in column) / sum(n * n for _, n in column)
            step = max(step, -uses[j])
            if step:
                uses[j] += step
                moved = max(moved, abs(step))
                for x, n in column:
                    rest[x] -= n * step
        if moved < 0.5:
            break
    return uses


def best_fit(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit, longest first, over lengths with counts: (lengths in a sequence, number of such sequences)."""
    opened: dict[int, list[list]] = defaultdict(list)  # by free room
    rooms: list[int] = []

    def put(held: tuple[int, ...], count: int, free: int) -> None:
        if not opened[free]:
            insort(rooms, free)
        opened[free].append([held, count])

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = limit // length
                full, part = divmod(left, each)
                for count, n in ((full, each), (1, part)):
                    if count and n:
                        put((length,) * n, count, limit - length * n)
                break
            free = rooms[at]
            held, count = opened[free].pop()
            if not opened[free]:
                rooms.pop(at)
            used = min(left, count)
            if count > used:
                put(held, count - used, free)
            put((*held, length), used, free - length)
            left -= used
    return [(held, count) for group in opened.values() for held, count in group]


def plan(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """The sequences to make: (lengths in order, how many such sequences)."""
    made, rest, chosen = patterns(list(histogram), limit), dict(histogram), []
    for pattern, uses in sorted(zip(made, fit(histogram, made), strict=True), key=lambda x: -x[1]):
        count = min([int(uses + 1e-6), *(rest[x] // pattern.count(x) for x in pattern)])
        if count:
            chosen.append((pattern, count))
            for x in pattern:
                rest[x] -= count
    return chosen + best_fit({x: n for x, n in rest.items() if n}, limit)


def places(sequences: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """The plan by length: from which piece of a length on (``key``) which sequences and offsets are taken."""
    rows, taken, first = [], defaultdict(int), 0
    for held, count in sequences:
        offset = 0
        for length in held:
            rows.append((length, taken[length], first, offset))
            taken[length] += count
            offset += length
        first += count
    rows.sort()
    length, rank, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 4).T
    return {"length": length, "rank": rank, "sequence": sequence, "offset": offset}


def pack(docs: DataFrame, vocabulary_path: str, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document and its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Documents of at most ``limit`` tokens (``end_id`` at the end included) stay whole. A null text is
    empty and takes one token. Rows that repeat a document are packed again, each on its own; an
    empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    vocabulary = read_vocabulary(vocabulary_path)
    cut = docs.select("doc_id", F.explode(pieces(F.col("text"), vocabulary, limit, end_id)).alias("p"))
    cut = cut.select("doc_id", "p.*").checkpoint()  # small, and encoding is the costly part
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most `limit` rows
    table = places(plan(histogram, limit))
    # The n-th piece of a length, counted in parallel: within salted groups, plus the groups before.
    salts = 1 + max(histogram.values(), default=0) // GROUP_ROWS
    salted = cut.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("_row", F.row_number().over(within) - 1).join(
        groups.select("length", "_salt", before.alias("_before")), ["length", "_salt"])

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        shift = np.int64(1) << 42
        at = np.searchsorted(table["length"] * shift + table["rank"],
                             length.to_numpy() * shift + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table["sequence"][at] + rank.to_numpy() - table["rank"][at],
                             "offset": table["offset"][at]})

    return ranked.withColumn("_at", place("length", F.col("_before") + F.col("_row"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset")
