"""The compiled array helpers against Spark's lambda-based forms, and their plans."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from fleetlake.functions.arrays import present, string_set

NAMES = st.one_of(st.none(), st.sampled_from(["", "a", "b", "missing_field:x", "null_value:x", "Z", "é"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(NAMES, max_size=6), min_size=1, max_size=20))
def test_string_set_and_present_match_lambda_forms(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, arr array<string>")
    got = df.select("i", string_set(F.col("arr")).alias("s"), present(F.col("arr")).alias("p"),
                    F.array_sort(F.array_distinct(F.array_compact("arr"))).alias("s_ref"))
    for r in got.collect():
        assert r["s"] == r["s_ref"]
        expected, seen = [], set()
        for x in rows[r["i"]]:
            if x is not None and x not in seen:
                seen.add(x)
                expected.append(x)
        assert r["p"] == expected


def test_helpers_stay_in_generated_code(spark):
    df = spark.range(3).select(F.array(F.when(F.col("id") > 0, F.lit("b")), F.lit("a")).alias("arr"))
    plan = df.select(string_set(F.col("arr")), present(F.col("arr")))._jdf.queryExecution().executedPlan().toString()
    assert plan.lstrip().startswith("*")
