"""Positions of rows in a total order, computed without one task sorting everything.

Rows are cut into buckets that follow the order (an hour of time, a block of
offsets).  The bucket sizes form a small table whose running sum gives each
bucket's first position; rows are then numbered inside their bucket, and the
buckets are numbered in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F




def ordered_positions(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within ``part`` in ``order``.

    ``bucket`` must not decrease along ``order`` (for example the hour of the
    first order column), so that every row of a bucket precedes every row of
    a later bucket.
    """
    rows = df.withColumn("_bkt", bucket.cast("bigint"))
    sizes = rows.groupBy(*part, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = rows.join(offsets, [*part, "_bkt"])
    inside = Window.partitionBy(*part, "_bkt").orderBy(*order)
    pos = F.col("_off") + F.row_number().over(inside) - 1
    return joined.withColumn(out_col, pos.cast("bigint")).drop("_bkt", "_off")
