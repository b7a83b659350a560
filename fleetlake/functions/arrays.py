"""Array helpers that stay inside whole-stage code generation.

``array_sort`` and ``array_compact`` are lambda functions in Spark (a comparator, a null filter),
and a projection holding one is evaluated row by row outside the generated code of its stage.
``sort_array`` and ``array_except`` give the same result for the sets of names built here and
compile with the rest of the stage, which matters on the per-line paths.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def string_set(arr: Column) -> Column:
    """The distinct non-null strings of ``arr`` in ascending order."""
    return F.sort_array(F.array_except(arr, F.array(F.lit(None).cast("string"))))


def present(arr: Column) -> Column:
    """``arr`` without nulls and repeats, in its own order."""
    return F.array_except(arr, F.array(F.lit(None).cast("string")))
