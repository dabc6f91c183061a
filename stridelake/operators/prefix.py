"""Running sums over long ordered groups without a single-task hot spot.

A plain window partitioned by the group key sends a whole group to one task.
Here the ordered rows are cut into fixed-size blocks of the ordering column:
block totals are summed by an ordinary aggregation, a window runs over the
(much smaller) block table, and a second window runs inside each block.
No task ever holds more than one block of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                         block: int = 4096) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` with a smaller ``order``.

    ``order`` must be an integer column, unique within a group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / block))
    totals = blocked.groupBy(*keys, "_blk").agg(F.sum(value).alias("_bt"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_bo", F.coalesce(F.sum("_bt").over(wb), F.lit(0))).drop("_bt")
    wi = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = blocked.withColumn("_bi", F.coalesce(F.sum(value).over(wi), F.lit(0)))
    return (inner.join(offsets, [*keys, "_blk"])
            .withColumn(out, (F.col("_bo") + F.col("_bi")).cast("bigint"))
            .drop("_blk", "_bo", "_bi"))
