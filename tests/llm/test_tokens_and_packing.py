import random

import pytest
from tokenizers import Tokenizer

from fleetlake.llm import bpe, packing

# Made-up texts with the signs that word boundaries depend on.
PIECES = [" ", "  ", "\n", "\t", "\xa0", "à", "é", "'s", ".", "12", "the", "<|endoftext|>", "\r", "\x85", "　", "😀", "中", "ing", "!!"]
ODD = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (4, "word " * 5000), (None, "no id"), (5, " lead  and trail ")]


@pytest.fixture(scope="module")
def codec():
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        return bpe.Codec(file.read())


def test_ids_equal_the_library_and_decode_back(codec):
    library, draw = Tokenizer.from_file(bpe.vocabulary_path()), random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert codec.decode(codec.encode(text)) == text


def test_pieces_cover_a_document():
    assert packing.piece_starts(10, 20) == [0]
    assert packing.piece_starts(20, 20) == [0]
    assert packing.piece_starts(45, 20) == [0, 5, 25]


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    draw = random.Random(seed)
    histogram = {draw.randint(1, 64): draw.randint(1, 400) for _ in range(40)}
    made = packing.plan(histogram, 64)
    used = dict.fromkeys(histogram, 0)
    for lengths, count in made:
        assert sum(lengths) <= 64
        for x in lengths:
            used[x] += count
    assert used == histogram
    least = -(-sum(x * n for x, n in histogram.items()) // 64)
    assert sum(n for _, n in made) <= 1.3 * least + 1


def test_packed_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(*row, "x") for row in ODD], "doc_id long, text string, length string")
    rows = packing.pack(docs, bpe.vocabulary_path(), limit=64).toPandas()
    assert len(rows[rows.doc_id == 2]) == 1 and rows[rows.doc_id == 1].length.tolist() == [1]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 64
    assert packing.pack(docs.limit(0), bpe.vocabulary_path()).count() == 0
