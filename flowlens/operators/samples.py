"""Labelled sliding-window samples from the study panel.

A sample is the trailing ``W`` panel rows of one series (a stock, or a stock
pair) on one split side, laid out step x feature, with a direction label.
Windows are row frames over a series ordered by date; a series holds one
row per day, so every window partition stays small at any data size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import col, direction_label
from flowlens.operators.panel import SPLIT_DATE, time_split


@dataclass(frozen=True)
class SampleSettings:
    """Windowing and labelling settings of a sample set.

    ``window`` is W (rows of history per sample), ``horizon`` is h (return
    horizon and label lead), ``threshold`` 0 gives two classes and a
    positive value three, ``lead_lag`` labels a window by the target h rows
    later instead of the same row.
    """

    window: int = 1
    horizon: int = 1
    threshold: float = 0.0
    lead_lag: bool = False
    split: dt.date = SPLIT_DATE
    overlap: bool = True
    series: tuple[str, ...] = field(default=("stock",))

    @property
    def classes(self) -> int:
        return 2 if self.threshold == 0 else 3


def sliding_windows(
    rows: DataFrame,
    feature_cols: Sequence[str],
    window: int,
    series: Sequence[str] = ("stock", "side"),
    out: str = "window",
    step: Column | None = None,
) -> DataFrame:
    """Trailing windows of ``window`` rows, oldest first; incomplete ones dropped.

    Each step is the row's feature columns as an array, or ``step`` when given.
    """
    if step is None:
        step = F.array(*[col(c).cast("double") for c in feature_cols])
    if window == 1:
        return rows.withColumn(out, F.array(step))
    frame = Window.partitionBy(*series).orderBy("date").rowsBetween(-(window - 1), 0)
    with_window = rows.withColumn(out, F.collect_list(step).over(frame))
    return with_window.filter(F.size(out) == window)


def label_rows(
    rows: DataFrame,
    threshold: float,
    lead_lag: bool,
    horizon: int,
    series: Sequence[str],
) -> DataFrame:
    """Attach ``label`` from ``y``: the same row's class, or the class ``h``
    rows later on the same series and side (lead_lag)."""
    labelled = rows.withColumn("label", direction_label(F.col("y"), threshold))
    if lead_lag:
        w = Window.partitionBy(*series).orderBy("date")
        labelled = labelled.withColumn("label", F.lead("label", horizon).over(w))
    return labelled.filter(F.col("label").isNotNull())


def build_samples(
    panel_with_y: DataFrame,
    feature_cols: Sequence[str],
    settings: SampleSettings = SampleSettings(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split, window and label panel rows carrying a target ``y``.

    Windows are formed first (over every panel row of the side) and rows
    without a label are dropped afterwards, so a row lacking ``y`` can still
    serve as an earlier step of a later window.
    """
    series = list(settings.series)
    sided = time_split(panel_with_y, settings.split, settings.overlap)
    windowed = sliding_windows(
        sided.select(*series, "side", "date", "y", *keep, *[col(c) for c in feature_cols]),
        feature_cols,
        settings.window,
        [*series, "side"],
        out="features",
    )
    labelled = label_rows(windowed, settings.threshold, settings.lead_lag, settings.horizon, [*series, "side"])
    return labelled.select(*series, "side", "date", "features", "label", "y", *keep)


def unsplit_samples(
    panel_with_y: DataFrame,
    feature_cols: Sequence[str],
    settings: SampleSettings = SampleSettings(),
) -> DataFrame:
    """Samples over each whole series with no split, for the persistence baseline."""
    series = list(settings.series)
    rows = panel_with_y.select(*series, "date", "y", *[col(c) for c in feature_cols])
    windowed = sliding_windows(rows, feature_cols, settings.window, series, out="features")
    return label_rows(windowed, settings.threshold, settings.lead_lag, settings.horizon, series)


def lead_labels(windows: DataFrame, horizon: int = 1, threshold: float = 0.0, series: Sequence[str] = ("stock", "side")) -> DataFrame:
    """Label each window by the class of ``y`` ``horizon`` rows later."""
    w = Window.partitionBy(*series).orderBy("date")
    labelled = windows.withColumn(
        "label", F.lead(direction_label(F.col("y"), threshold), horizon).over(w)
    )
    return labelled.filter(F.col("label").isNotNull())


def stride_sample(samples: DataFrame, horizon: int = 1, series: Sequence[str] = ("stock", "side")) -> DataFrame:
    """Keep rows numbered h, 2h, ... (0-based by date) below ``n - h`` per series."""
    w = Window.partitionBy(*series).orderBy("date")
    whole = Window.partitionBy(*series)
    numbered = samples.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    kept = numbered.filter(
        (F.col("_i") >= horizon) & (F.col("_i") % horizon == 0) & (F.col("_i") < F.col("_n") - horizon)
    )
    return kept.drop("_i", "_n")


def slice_features(
    samples: DataFrame,
    feature_names: Sequence[str],
    only: str | None = None,
    all_but: str | None = None,
    last_step: bool = False,
    column: str = "features",
) -> tuple[DataFrame, list[str]]:
    """Keep one feature, all but one, or only the last step of each window."""
    names = list(feature_names)
    if last_step:
        return samples.withColumn(column, F.array(F.element_at(column, -1))), names
    if only is not None:
        keep = [i for i, n in enumerate(names) if n == only]
    elif all_but is not None:
        keep = [i for i, n in enumerate(names) if n != all_but]
    else:
        return samples, names
    if not keep and only is not None:
        raise KeyError(only)
    sliced = samples.withColumn(
        column,
        F.transform(column, lambda step: F.array(*[step[i] for i in keep])),
    )
    return sliced, [names[i] for i in keep]


def labelled_samples(
    rows: DataFrame,
    step: Column,
    settings: SampleSettings,
    series: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split and window rows that already carry a ``label``: a class, or one class per target.

    As in ``build_samples``, windows are formed over every row of a side and
    unlabelled rows are dropped afterwards.
    """
    series = list(series)
    sided = time_split(rows, settings.split, settings.overlap)
    windowed = sliding_windows(
        sided, [], settings.window, [*series, "side"], out="features", step=step
    )
    if settings.lead_lag:
        w = Window.partitionBy(*series, "side").orderBy("date")
        windowed = windowed.withColumn("label", F.lead("label", settings.horizon).over(w))
    return windowed.filter(F.col("label").isNotNull()).select(
        *series, "side", "date", "features", "label", *keep
    )
