"""Global row numbers without a single-partition sort.

Ranking all rows of a large table with one ``row_number()`` window would
send every row through one task.  Instead rows are ordered by a coarse
bucket key first (a date, or a hash bucket): bucket sizes are counted with
a grouped aggregate, a running total over the small bucket table gives each
bucket's offset, and rows are numbered inside their own bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    out: str = "rank",
) -> DataFrame:
    """1-based position of each row within ``groups`` when ordered by
    ``bucket`` and then ``order`` (which must make the order total)."""
    groups = list(groups)
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = with_bucket.join(offsets, [*groups, "_bucket"]).withColumn(
        out, F.col("_offset") + F.row_number().over(inside)
    )
    return ranked.drop("_bucket", "_offset")


def group_sizes(df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
