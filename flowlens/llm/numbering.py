"""Number the rows of a table in order without passing them through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.storage import written


def numbered(rows: DataFrame, order: Sequence[str], name: str, group: Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the place of each row from 0 in ``order``, counted within ``group``.

    ``order`` starts with the columns of ``group``, which hold no nulls.  Range
    partitions keep the order between them, so a row's place is its place in
    its partition after all rows of earlier ones.  Rows equal in ``order``
    take neighbouring places.
    """
    parts = written(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("rows_here")).select(
        *group, "part", F.coalesce(F.sum("rows_here").over(earlier), F.lit(0)).alias("rows_before")
    )
    within = Window.partitionBy(*group, "part").orderBy(*order)
    return (
        parts.withColumn("place_in_part", F.row_number().over(within) - 1)
        .join(before, [*group, "part"])
        .withColumn(name, F.col("rows_before") + F.col("place_in_part"))
        .drop("part", "place_in_part", "rows_before")
    )
