"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so
it stays inside whole-stage code generation.  Divisions use ``try_divide``:
with ANSI mode on, a plain division by zero fails the job, and an undefined
ratio is meant to be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction codes of the trade registry: 10 is a buy, 20 a sell; other
# codes (30, 40) are transfers that move no market volume.
BUY = 10
SELL = 20

# Sentinels the registry uses for households with undisclosed attributes.
NO_GENDER = "no-gender"
NO_AGE = "no-age"
HOUSEHOLDS = "Households"


# A year-first date, alone or followed by a time of day; there is no year 0.
DATE_AND_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$"


def col(name: str) -> Column:
    """A column by exact name, safe for names with spaces, dots or dashes."""
    return F.col(f"`{name.replace('`', '``')}`")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def simple_return(now: Column, before: Column) -> Column:
    """``now / before - 1``, NULL when ``before`` is 0 or either is NULL."""
    return ratio(now, before) - F.lit(1.0)


def parse_year_first(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text, optionally followed by a time of day.

    Any valid time of day, with or without seconds and fractions, is
    discarded; unparseable text gives NULL.  A cast reads a date several
    times faster than a date pattern.
    """
    return F.when(text.rlike(DATE_AND_TIME), F.substring(text, 1, 10).try_cast("date"))


def parse_day_first(text: Column) -> Column:
    """Parse day-first ``d.M.yyyy`` text; padded and unpadded fields both work."""
    return F.try_to_date(F.trim(text), "d.M.yyyy")


def decimal_comma(text: Column) -> Column:
    """Read a number written with a decimal comma (``9,95``) as a double."""
    return F.regexp_replace(F.trim(text), ",", ".").try_cast("double")


def category(fields: Sequence[str]) -> Column:
    """Join attribute values with one space; NULL if any field is NULL.

    ``concat`` (not ``concat_ws``) is used on purpose: ``concat_ws`` skips
    NULLs and would silently merge distinct categories.
    """
    if not fields:
        raise ValueError("at least one category field is needed")
    parts: list[Column] = []
    for i, name in enumerate(fields):
        if i:
            parts.append(F.lit(" "))
        parts.append(F.col(name))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def buy_volume(type_col: str = "transaction_type", volume_col: str = "volume") -> Column:
    return F.when(F.col(type_col) == BUY, F.col(volume_col)).otherwise(F.lit(0))


def sell_volume(type_col: str = "transaction_type", volume_col: str = "volume") -> Column:
    return F.when(F.col(type_col) == SELL, F.col(volume_col)).otherwise(F.lit(0))


def direction_label(y: Column, threshold: float = 0.0) -> Column:
    """Direction class of a numeric target.

    threshold 0: 1 if y >= 0 else 0 (zero is class 1).  threshold t > 0:
    0 if y < -t, 2 if y > t, else 1 (both bounds are class 1).  NULL or NaN
    y gives NULL.
    """
    defined = y.isNotNull() & ~F.isnan(y)
    if threshold == 0:
        return F.when(defined, (y >= 0).cast("int"))
    if threshold < 0:
        raise ValueError("threshold must be >= 0")
    t = F.lit(float(threshold))
    return F.when(defined, F.when(y < -t, 0).when(y > t, 2).otherwise(1)).cast("int")


def one_hot(label: Column, classes: int) -> Column:
    """Array of ``classes`` doubles, 1.0 at position ``label``; NULL label gives NULL."""
    return F.when(
        label.isNotNull(),
        F.transform(
            F.sequence(F.lit(0), F.lit(classes - 1)),
            lambda k: F.when(k == label, F.lit(1.0)).otherwise(F.lit(0.0)),
        ),
    )


def argmax(values: Column) -> Column:
    """0-based position of the largest value, the first one on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def flatten_window(window: Column, order: str = "time_major") -> Column:
    """Flatten a step x feature window into one vector.

    ``time_major``: all features of step 1, then step 2, ...
    ``feature_major``: all steps of feature 1, then feature 2, ...
    """
    if order == "time_major":
        return F.flatten(window)
    if order == "feature_major":
        n_features = F.size(F.element_at(window, 1))
        return F.flatten(
            F.transform(
                F.sequence(F.lit(1), n_features),
                lambda j: F.transform(window, lambda step: F.element_at(step, j)),
            )
        )
    raise ValueError(f"unknown order {order!r}")


def decode_probability(p: Column) -> tuple[Column, Column]:
    """Class and ``[1 - p, p]`` from a class-1 probability; 0.5 gives class 0."""
    prediction = F.when(p.isNotNull(), (p > 0.5).cast("int"))
    probability = F.when(p.isNotNull(), F.array(F.lit(1.0) - p, p))
    return prediction, probability
