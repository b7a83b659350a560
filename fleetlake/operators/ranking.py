"""Global row numbers without funnelling all rows through one task.

``row_number()`` over a window with no partition moves every row to a single task. Here the
rows are range-sorted across partitions and checkpointed, which fixes each row's partition and
position; ``monotonically_increasing_id`` then holds (partition, position). Per-partition counts
(one row per partition, a size bounded by the partition count) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.session import checkpoint_root

_POSITION_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbering to be unique.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    with_pos = ordered.select("*", F.shiftright(mid, _POSITION_BITS).alias("_part"),
                              mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"))
    counts = with_pos.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: the running total over partitions is small by construction.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    out = with_pos.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_part", "_pos", "_offset")
