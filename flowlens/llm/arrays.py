"""Running results over long arrays within one row.

Spark's array functions fold an array but do not keep what the fold has reached
at each element.  Taking these results from blocks of elements costs about the
length times its square root, where starting anew at each element costs the square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is evaluated once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def block_length(values: Column) -> Column:
    """Elements in a block: the square root of the array's length, at least 1."""
    return F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))


def fold_before(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element the fold of all elements before it; ``start`` for the first."""

    def within(items: Column, step: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(items)), step)
        totals = F.transform(begins, lambda at: F.aggregate(F.slice(items, at, step), start, merge))
        heads = lambda blocks: F.transform(blocks, lambda _, k: F.aggregate(F.slice(blocks, F.lit(1), k), start, merge))

        def reached(at: Column, before: Column) -> Column:
            block = (at / step).cast("int")
            return F.aggregate(F.slice(items, block * step + 1, at % step), before[block], merge)

        return once(once(totals, heads), lambda before: F.transform(items, lambda _, at: reached(at, before)))

    return once(values, lambda items: once(block_length(items), lambda step: within(items, step)))
