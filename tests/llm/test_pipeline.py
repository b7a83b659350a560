import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_copies_redact_and_pack(spark):
    # Made-up texts and a made-up address.
    draw = random.Random(4)
    base = [f"w{draw.randint(0, 10 ** 6)}" for _ in range(200)]
    near = " ".join([*base[:-1], "other"])
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, near), (4, "Write to ann.lee@mail.example.com now"), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    docs = stages["exact dedup"](spark, docs, "")
    assert sorted(r["doc_id"] for r in docs.collect()) == [2, 3, 4, 6]
    docs = stages["near dedup"](spark, docs, "")
    assert sorted(r["doc_id"] for r in docs.collect()) == [2, 4, 6]
    docs = stages["personal data"](spark, docs, "").cache()
    assert docs.where("doc_id = 4").first()["text"] == "Write to [email] now"
    assert docs.where(F.char_length("text") != F.col("n_chars")).count() == 0
    packed = stages["packing"](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == {2, 4, 6} and all(r["length"] <= corpus_pipeline.SEQUENCE_TOKENS for r in packed)
