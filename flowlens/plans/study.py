"""Study jobs: price features, the panel, labelled samples, splits, baselines
and their scores.

The jobs follow one lazy plan: clean trades -> wide flow features, clean
quotes + index -> price features, then the panel on the quote calendar of
the study period, then samples.  Each public job takes ``(spark, data_dir)``
and uses the study's default settings (window 1, horizon 1, binary labels,
split 2005-01-05); the builders below take the settings as arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import col, direction_label, one_hot, simple_return
from flowlens.functions.expressions import flatten_window as flat_vector
from flowlens.operators import evaluation, flows, panel as panel_ops, prices, samples as sample_ops
from flowlens.operators.ordering import global_rank
from flowlens.plans.flows import CLEAN_TRADES_SQL
from flowlens.plans.ingest import CLEAN_INDEX_SQL, CLEAN_QUOTES_SQL
from flowlens.session import exact_names, fresh_folder, shared_root
from flowlens.sources.ingest import clean_index, clean_quotes, clean_trades
from flowlens.sources.results import write_experiment
from flowlens.sources.sinks import write_parquet
from flowlens.sources.tables import read_index, read_quotes, read_stock_list, read_trades

# Investor-flow target used when the label is an investor group's direction.
HOUSEHOLD_FLOW_TARGET = "Households_net_scaled_volume1"

# Ternary labels use this return threshold: moves within +-1% are "flat".
TERNARY_THRESHOLD = 0.01

PRICE_TARGET = "close"


@dataclass
class Study:
    """The inputs and panel of one study run (all lazy DataFrames)."""

    panel: DataFrame
    features: list[str]
    categories: list[str]
    prices: DataFrame


def only_stocks(rows: DataFrame, stocks: DataFrame | None) -> DataFrame:
    """The rows of the stocks named in column ``stock``; all rows without a list."""
    return rows if stocks is None else rows.join(stocks.select("stock"), "stock", "left_semi")


def load_prices(
    spark: SparkSession, data_dir: str, k: int = 1, n: int = 1, stocks: DataFrame | None = None
) -> DataFrame:
    quotes = clean_quotes(only_stocks(read_quotes(spark, data_dir), stocks))
    index = clean_index(read_index(spark, data_dir))
    return prices.price_features(quotes, index, k=k, n=n)


def load_study(
    spark: SparkSession,
    data_dir: str,
    window: int = 1,
    horizon: int = 1,
    start: dt.date = panel_ops.STUDY_START,
    end: dt.date = panel_ops.STUDY_END,
    feature_patterns: Sequence[str] = panel_ops.SECTORS,
    with_flows: bool = True,
    stocks: DataFrame | None = None,
) -> Study:
    """Build the study panel: price features on the full history, restricted
    to the period, with the wide flow features of the same day.

    Jobs that need labels only pass ``with_flows=False`` and read no trades;
    the panel's one feature is then the day's volume.  ``stocks`` restricts
    trades and quotes before anything is computed from them.
    """
    if not with_flows:
        price_rows = load_prices(spark, data_dir, k=horizon, n=window, stocks=stocks)
        return Study(panel_ops.feature_panel(price_rows, None, start, end), ["volume"], [], price_rows)
    spark = exact_names(spark)
    clean = clean_trades(only_stocks(read_trades(spark, data_dir), stocks))
    wide, categories = flows.flow_features_from(clean)
    price_rows = load_prices(spark, data_dir, k=horizon, n=window, stocks=stocks)
    panel = panel_ops.feature_panel(price_rows, wide, start, end)
    features, _ = panel_ops.select_variables(panel.columns, feature_patterns)
    return Study(panel, features, categories, price_rows)


def price_target(study: Study, horizon: int = 1) -> DataFrame:
    return panel_ops.target_return(study.panel, horizon, PRICE_TARGET)


def flow_target(study: Study, target: str) -> DataFrame:
    return study.panel.withColumn("y", col(target))


def stock_sample_set(
    spark: SparkSession,
    data_dir: str,
    settings: sample_ops.SampleSettings = sample_ops.SampleSettings(),
    with_flows: bool = True,
    stocks: DataFrame | None = None,
) -> tuple[DataFrame, list[str], DataFrame]:
    """(samples, feature names, panel rows with y) for price-direction labels."""
    study = load_study(
        spark, data_dir, window=settings.window, horizon=settings.horizon, with_flows=with_flows, stocks=stocks
    )
    with_y = price_target(study, settings.horizon)
    samples = sample_ops.build_samples(with_y, study.features, settings)
    return samples, study.features, with_y


def investor_sample_set(
    spark: SparkSession,
    data_dir: str,
    target: str = HOUSEHOLD_FLOW_TARGET,
    drop_target: bool = False,
    settings: sample_ops.SampleSettings = sample_ops.SampleSettings(),
) -> tuple[DataFrame, list[str]]:
    study = load_study(spark, data_dir, window=settings.window, horizon=settings.horizon)
    features = [f for f in study.features if not (drop_target and f == target)]
    with_y = flow_target(study, target)
    return sample_ops.build_samples(with_y, features, settings), features


SAMPLE_COLUMNS = ["stock", "side", "date", "features", "label"]


def write_samples(
    samples: DataFrame, features: Sequence[str], path: str, series: Sequence[str] = ("stock",)
) -> DataFrame:
    """Write a sample table and its feature name order; read the samples back.

    Samples of a series are written together, or as they come when no ``series`` is named.
    """
    spark = samples.sparkSession
    write_parquet(samples.repartition(*series) if series else samples, f"{path}/samples")
    names = spark.createDataFrame(list(enumerate(features)), "position int, feature string")
    write_parquet(names.coalesce(1), f"{path}/feature_names")
    return spark.read.parquet(f"{path}/samples")


# ---------------------------------------------------------------------------
# Price features.


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns, excess returns, volume change, volatility and overnight
    and intraday changes per stock, written as a table."""
    rows = load_prices(spark, data_dir)
    path = fresh_folder(spark, "price_features")
    write_parquet(rows, path)
    return spark.read.parquet(path).select(*prices.PRICE_FEATURE_COLUMNS)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_quotes(read_quotes(spark, data_dir))


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_index(read_index(spark, data_dir))


def horizon_returns(spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1,)) -> DataFrame:
    """Backward simple returns over row horizons per stock and day."""
    return prices.horizon_returns(_quotes(spark, data_dir), horizons)


def forward_returns(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return over the next k quote rows of each stock."""
    return prices.forward_returns(_quotes(spark, data_dir), k)


def excess_returns(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Stock k-row return minus the index k-row return of the same date."""
    return prices.excess_returns(_quotes(spark, data_dir), _index(spark, data_dir), k)


def index_returns(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """One-row and k-row returns of the market index."""
    return prices.index_returns(_index(spark, data_dir), k)


def rolling_volatility(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Annualised 30-row volatility of daily returns per stock."""
    return prices.rolling_volatility(_quotes(spark, data_dir), n)


def intraday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Garman-Klass daily variance per stock and day."""
    return prices.intraday_volatility(_quotes(spark, data_dir))


# ---------------------------------------------------------------------------
# Panel, targets and splits.


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow features on each stock's quote calendar within the study period."""
    return load_study(spark, data_dir).panel


def flow_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category's daily flow in a stock goes with the same and the next day's return."""
    base = load_study(spark, data_dir)
    flow_of = lambda c: F.struct(F.lit(c).alias("category"), col(flows.wide_name(c, "net_scaled_volume1")).alias("flow"))
    series = Window.partitionBy("stock").orderBy("date")
    rows = base.panel.select(
        "stock",
        simple_return(F.col("close"), F.lag("close").over(series)).alias("return"),
        F.array(*map(flow_of, base.categories)).alias("now"),
        F.lag(F.array(*map(flow_of, base.categories))).over(series).alias("before"),
    )
    cells = rows.select("stock", "return", F.inline(F.arrays_zip("now", "before"))).select(
        "stock",
        "now.category",
        F.when(F.col("return").isNotNull(), F.col("now.flow")).alias("now"),
        F.when(F.col("return").isNotNull(), F.col("before.flow")).alias("before"),
        "return",
    )

    def correlation(flow: str) -> Column:
        varies = (F.min(flow) < F.max(flow)) & (F.min("return") < F.max("return"))
        return F.when(varies, F.corr(flow, "return"))

    return cells.groupBy("stock", "category").agg(
        correlation("now").alias("same_day_correlation"),
        correlation("before").alias("next_day_correlation"),
        F.count("return").alias("n"),
    )


def lagged_flow_correlations(spark: SparkSession, data_dir: str, lags: int = 20) -> DataFrame:
    """How long a category keeps buying or selling a stock: its net flow against its own flow 1 to ``lags`` rows earlier.

    All lags come from one pass over the panel.  ``n`` counts the pairs; the
    correlation is NULL with fewer than two or when either side never changes.
    """
    base = load_study(spark, data_dir)
    flow_of = lambda c: F.struct(F.lit(c).alias("category"), col(flows.wide_name(c, "net_scaled_volume1")).alias("flow"))
    cells = base.panel.select("stock", "date", F.inline(F.array(*map(flow_of, base.categories))))
    series = Window.partitionBy("stock", "category").orderBy("date")
    rows = cells.select("stock", "category", "flow", *(F.lag("flow", k).over(series).alias(f"before{k}") for k in range(1, lags + 1)))

    def of_lag(k: int) -> Column:
        before = F.col(f"before{k}")
        now = F.when(before.isNotNull(), F.col("flow"))
        varies = (F.min(now) < F.max(now)) & (F.min(before) < F.max(before))
        correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(now, before)))
        return F.struct(F.lit(k).alias("lag"), F.when(varies, correlation).alias("correlation"), F.count(before).alias("n"))

    found = rows.groupBy("stock", "category").agg(F.array(*map(of_lag, range(1, lags + 1))).alias("lags"))
    return found.select("stock", "category", F.inline("lags"))


def trading_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each category gained or lost by trading each stock."""
    return flows.trading_profits(clean_trades(read_trades(spark, data_dir)), _quotes(spark, data_dir))


def select_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature and target columns of the panel chosen by name patterns."""
    study = load_study(spark, data_dir)
    return panel_ops.variables_frame(spark, study.panel.columns)


def target_return(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    """The close replaced by its h-row return within the study period."""
    with_y = price_target(load_study(spark, data_dir, horizon=h, with_flows=False), h)
    return with_y.filter(F.col("y").isNotNull()).select("stock", "date", "y")


def direction_labels(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Binary (or ternary) direction class of the h-row return."""
    rows = target_return(spark, data_dir)
    return rows.withColumn("label", direction_label(F.col("y"), threshold))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sides by the split date; the split day goes to both."""
    return panel_ops.time_split(target_return(spark, data_dir)).select("stock", "date", "side")


def _split_rows(
    spark: SparkSession, data_dir: str, window: int = 1, with_flows: bool = True
) -> tuple[DataFrame, list[str]]:
    study = load_study(spark, data_dir, window=window, with_flows=with_flows)
    with_y = price_target(study).filter(F.col("y").isNotNull())
    return panel_ops.time_split(with_y), study.features


def sliding_windows(spark: SparkSession, data_dir: str, window: int = 1) -> DataFrame:
    """Trailing windows of W rows of all features per stock and side."""
    rows, features = _split_rows(spark, data_dir, window)
    windows = sample_ops.sliding_windows(rows, features, window)
    return windows.select("stock", "side", "date", "window")


def lead_labels(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    """Each window labelled by the direction h rows later on the same side."""
    rows, features = _split_rows(spark, data_dir, with_flows=False)
    windows = sample_ops.sliding_windows(rows, features, 1)
    return sample_ops.lead_labels(windows, h).select("stock", "side", "date", "label")


# ---------------------------------------------------------------------------
# Samples.


def stock_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled price-direction samples per stock, written with the feature order."""
    samples, features, _ = stock_sample_set(spark, data_dir)
    out = write_samples(samples.select(*SAMPLE_COLUMNS), features, fresh_folder(spark, "stock_samples"))
    return out.select(*SAMPLE_COLUMNS)


def select_universe(spark: SparkSession, data_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Labelled samples of a study of the named stocks alone, written with the feature order.

    Without names, the stocks listed by the start of the study period.
    """
    if names is None:
        stocks = read_stock_list(spark, data_dir).filter(F.col("listing_date") <= F.lit(panel_ops.STUDY_START))
    else:
        stocks = spark.createDataFrame([(name,) for name in names], "stock string")
    samples, features, _ = stock_sample_set(spark, data_dir, stocks=stocks)
    out = write_samples(samples.select(*SAMPLE_COLUMNS), features, fresh_folder(spark, "universe_samples"))
    return out.select(*SAMPLE_COLUMNS)


def investor_direction_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples labelled by the direction of the households' net buying."""
    samples, _ = investor_sample_set(spark, data_dir)
    return samples.select(*SAMPLE_COLUMNS)


def exclude_target_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor-direction samples without the target's own feature."""
    samples, _ = investor_sample_set(spark, data_dir, drop_target=True)
    return samples.select(*SAMPLE_COLUMNS)


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays for the binary sample labels."""
    samples, _, _ = stock_sample_set(spark, data_dir, with_flows=False)
    return samples.select("stock", "side", "date", one_hot(F.col("label"), 2).alias("one_hot"))


def flatten_window(spark: SparkSession, data_dir: str, order: str = "time_major") -> DataFrame:
    """Sample windows flattened into one vector (time-major by default)."""
    samples, _, _ = stock_sample_set(spark, data_dir)
    return samples.select("stock", "side", "date", flat_vector(F.col("features"), order).alias("vector"))


def slice_features(spark: SparkSession, data_dir: str, only: str = HOUSEHOLD_FLOW_TARGET) -> DataFrame:
    """Sample windows keeping one named feature at every step."""
    samples, features, _ = stock_sample_set(spark, data_dir)
    sliced, _ = sample_ops.slice_features(samples, features, only=only)
    return sliced.select("stock", "side", "date", "features")


def stride_sample(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    """Every h-th sample of each series, so returns do not overlap."""
    samples, _, _ = stock_sample_set(spark, data_dir)
    return sample_ops.stride_sample(samples, h).select(*SAMPLE_COLUMNS)


def own_lag(spark: SparkSession, data_dir: str, target: str = HOUSEHOLD_FLOW_TARGET, window: int = 1) -> DataFrame:
    """The target feature's value W rows earlier in the same stock."""
    panel = load_study(spark, data_dir).panel
    w = Window.partitionBy("stock").orderBy("date")
    return panel.select("stock", "date", F.lag(col(target), window).over(w).alias("lagged"))


def minmax_scale(spark: SparkSession, data_dir: str, column: str = PRICE_TARGET) -> DataFrame:
    """A panel column rescaled to [0, 1] over all its non-NULL values."""
    panel = load_study(spark, data_dir, with_flows=column not in prices.PRICE_FEATURE_COLUMNS).panel
    # One row, joined to every other.
    bounds = panel.agg(F.min(col(column)).alias("_low"), F.max(col(column)).alias("_high"))
    x, low, high = col(column), F.col("_low"), F.col("_high")
    scaled = F.when(x.isNotNull(), F.when(high == low, F.lit(0.0)).otherwise(F.try_divide(x - low, high - low)))
    panel = panel.crossJoin(F.broadcast(bounds))
    return panel.select("stock", "date", scaled.alias("scaled"))


# ---------------------------------------------------------------------------
# Ordered and stratified splits.


def validation_split(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first n training samples (by date, then stock) fit; the rest validate."""
    samples, _, _ = stock_sample_set(spark, data_dir, with_flows=False)
    train = samples.filter(F.col("side") == panel_ops.TRAIN).select("stock", "date")
    ranked = global_rank(train, F.col("date"), [F.col("stock")])
    return ranked.select(
        "stock", "date", F.when(F.col("rank") <= n, "fit").otherwise("validation").alias("part")
    )


def fractional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled samples ordered by date then stock: first 2/3 train, up to 3/4
    validation, the rest test."""
    samples, _, _ = stock_sample_set(spark, data_dir, with_flows=False)
    keys = samples.select("stock", "side", "date")
    return ordered_parts(keys, [F.col("stock"), F.col("side")])


def ordered_parts(keys: DataFrame, order, cuts: tuple[tuple[int, int], tuple[int, int]] = ((2, 3), (3, 4))) -> DataFrame:
    """Label rows train / validation / test at fractions of the ordered count."""
    ranked = global_rank(keys, F.col("date"), order)
    n = keys.count()
    first = (n * cuts[0][0]) // cuts[0][1]
    second = (n * cuts[1][0]) // cuts[1][1]
    position = F.col("rank") - 1
    part = F.when(position < first, "train").when(position < second, "validation").otherwise("test")
    return ranked.select(*keys.columns, part.alias("part"))


STRATIFIED_SEED = 42
HASH_BUCKETS = 1024


def stratified_split(spark: SparkSession, data_dir: str, seed: int = STRATIFIED_SEED) -> DataFrame:
    """Seeded 60/20/20 split within each class, ordered by a hash of the key."""
    samples, _, _ = stock_sample_set(spark, data_dir, with_flows=False)
    keyed = samples.select("stock", "side", "date", "label").withColumn(
        "_h", F.xxhash64(F.lit(seed), "stock", "side", "date")
    )
    bucket = F.pmod(F.col("_h"), F.lit(HASH_BUCKETS))
    ranked = global_rank(keyed, bucket, [F.col("_h"), F.col("stock"), F.col("side"), F.col("date")], groups=["label"])
    sizes = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    with_n = ranked.join(sizes, "label")
    position = F.col("rank") - 1
    train = F.floor(F.col("_n") * 3 / 5)
    valid = F.floor(F.col("_n") / 5)
    part = F.when(position < train, "train").when(position < train + valid, "validation").otherwise("test")
    return with_n.select("stock", "side", "date", "label", part.alias("part"))


# ---------------------------------------------------------------------------
# Baselines and scores.


def baseline_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: sample_ops.SampleSettings = sample_ops.SampleSettings(),
) -> DataFrame:
    """Majority and persistence predictions for every test sample."""
    samples, features, with_y = stock_sample_set(spark, data_dir, settings, with_flows=False)
    test = samples.filter(F.col("side") == panel_ops.TEST).select("stock", "date", "label")
    return baseline_rows(test, with_y, features, settings)


def baseline_rows(
    test: DataFrame,
    with_y: DataFrame,
    features: Sequence[str],
    settings: sample_ops.SampleSettings = sample_ops.SampleSettings(),
) -> DataFrame:
    """Majority and persistence predictions for test samples (stock, date,
    label), the persistence labels taken from the unsplit panel ``with_y``."""
    unsplit = sample_ops.unsplit_samples(with_y, features, settings)
    majority = evaluation.majority_baseline(test, settings.classes)
    persistence = evaluation.persistence_baseline(test, unsplit, settings.horizon, settings.classes)
    columns = ["model", "stock", "date", "label", "prediction", "probability"]
    return majority.withColumn("model", F.lit("majority")).select(*columns).unionByName(
        persistence.withColumn("model", F.lit("persistence")).select(*columns)
    )


PREDICTION_COLUMNS = ["stock", "date", "label", "prediction", "probability"]


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's most frequent test label predicted for all its test samples."""
    return baseline_predictions(spark, data_dir).filter(F.col("model") == "majority").select(*PREDICTION_COLUMNS)


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test label predicted by the label h rows earlier in the whole series."""
    return baseline_predictions(spark, data_dir).filter(F.col("model") == "persistence").select(*PREDICTION_COLUMNS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of test samples by true and predicted class for both baselines."""
    return evaluation.confusion_matrix(baseline_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F score of the baselines."""
    return evaluation.binary_metrics(evaluation.confusion_matrix(baseline_predictions(spark, data_dir)))


TERNARY = sample_ops.SampleSettings(threshold=TERNARY_THRESHOLD)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted metrics of the baselines on three-class labels."""
    predictions = baseline_predictions(spark, data_dir, TERNARY)
    return evaluation.weighted_metrics(evaluation.confusion_matrix(predictions))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the baselines' class probabilities."""
    predictions = baseline_predictions(spark, data_dir).filter(F.col("prediction").isNotNull())
    return evaluation.roc_auc(predictions, 2)


def metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric by model table for the two baselines."""
    metrics = evaluation.metric_table(baseline_predictions(spark, data_dir), 2)
    return evaluation.metric_matrix(metrics, ["majority", "persistence"])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the pooled training samples."""
    samples, _, _ = stock_sample_set(spark, data_dir, with_flows=False)
    return evaluation.class_weights(samples.filter(F.col("side") == panel_ops.TRAIN))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baselines' confusion and metric tables; a rerun over the same folder replaces them."""
    predictions = baseline_predictions(spark, data_dir).withColumn("target", F.lit(PRICE_TARGET))
    experiment = f"baselines-{crc32(data_dir.rstrip('/').encode()):08x}"
    confusion, _ = write_experiment(predictions, f"{shared_root(spark)}/results/{experiment}", classes=2)
    return confusion


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over the raw tables).

TRADING_PROFITS_SQL = f"""
WITH {CLEAN_TRADES_SQL}, {CLEAN_QUOTES_SQL},
sums AS (
  SELECT stock, category,
         CAST(sum(CASE WHEN transaction_type = 10 THEN price * volume ELSE 0 END) AS DOUBLE) AS bought,
         CAST(sum(CASE WHEN transaction_type = 20 THEN price * volume ELSE 0 END) AS DOUBLE) AS sold,
         CAST(sum(CASE WHEN transaction_type = 10 THEN volume ELSE -volume END) AS BIGINT) AS net_volume
  FROM clean WHERE price IS NOT NULL AND transaction_type IN (10, 20) GROUP BY stock, category
),
closes AS (SELECT stock, max_by(close, date) AS last_close FROM clean_quotes GROUP BY stock)
SELECT s.*, last_close, sold - bought + net_volume * last_close AS profit
FROM sums s LEFT JOIN closes USING (stock)
"""

_INDEX_RETURNS_SQL = """
index_returns AS (
  SELECT date, close,
         close / nullif(lag(close, 1) OVER (ORDER BY date), 0) - 1 AS return_1,
         close / nullif(lag(close, 1) OVER (ORDER BY date), 0) - 1 AS return_k
  FROM clean_index
)"""

PRICE_FEATURES_SQL = f"""
WITH {CLEAN_QUOTES_SQL}, {CLEAN_INDEX_SQL}, {_INDEX_RETURNS_SQL},
b AS (
  SELECT stock, date, open, close, volume,
         close / nullif(lag(close, 1) OVER w, 0) - 1 AS price_change,
         close / nullif(lag(close, 1) OVER w, 0) - 1 AS k_return,
         CAST(volume AS DOUBLE) / nullif(CAST(lag(volume, 1) OVER w AS DOUBLE), 0) - 1 AS volume_change,
         lead(open, 1) OVER w / nullif(close, 0) - 1 AS night_change,
         close / nullif(open, 0) - 1 AS day_change
  FROM clean_quotes WINDOW w AS (PARTITION BY stock ORDER BY date)
)
SELECT b.stock, b.date, b.open, b.close, b.volume, b.price_change, b.k_return,
       b.k_return - i.return_k AS k_excess_return, b.volume_change,
       CAST(NULL AS DOUBLE) AS volatility, b.night_change, b.day_change
FROM b LEFT JOIN index_returns i ON b.date = i.date
"""

HORIZON_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_SQL}
SELECT stock, date, 1 AS k,
       close / nullif(lag(close, 1) OVER (PARTITION BY stock ORDER BY date), 0) - 1 AS return
FROM clean_quotes
"""

FORWARD_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_SQL}
SELECT stock, date,
       lead(close, 1) OVER (PARTITION BY stock ORDER BY date) / nullif(close, 0) - 1 AS forward_return
FROM clean_quotes
"""

EXCESS_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_SQL}, {CLEAN_INDEX_SQL}, {_INDEX_RETURNS_SQL},
s AS (
  SELECT stock, date,
         close / nullif(lag(close, 1) OVER (PARTITION BY stock ORDER BY date), 0) - 1 AS stock_return
  FROM clean_quotes
)
SELECT s.stock, s.date, s.stock_return, i.return_k AS index_return,
       s.stock_return - i.return_k AS excess_return
FROM s LEFT JOIN index_returns i ON s.date = i.date
"""

INDEX_RETURNS_SQL = f"""
WITH {CLEAN_INDEX_SQL}, {_INDEX_RETURNS_SQL}
SELECT date, close, return_1, return_k FROM index_returns
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {CLEAN_QUOTES_SQL},
pc AS (
  SELECT stock, date,
         close / nullif(lag(close, 1) OVER (PARTITION BY stock ORDER BY date), 0) - 1 AS price_change
  FROM clean_quotes
)
SELECT stock, date,
       CASE WHEN count(price_change) OVER f = 30 AND count(*) OVER f = 30
            THEN stddev_samp(price_change) OVER f * sqrt(252) END AS volatility
FROM pc WINDOW f AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

INTRADAY_VOLATILITY_SQL = f"""
WITH {CLEAN_QUOTES_SQL}
SELECT stock, date,
       CASE WHEN open > 0 AND high > 0 AND low > 0 AND close > 0
            THEN 0.5 * ln(high / low) * ln(high / low)
                 - (2 * ln(2) - 1) * ln(close / open) * ln(close / open) END AS intraday_variance
FROM clean_quotes
"""

_TARGET_SQL = f"""{CLEAN_QUOTES_SQL},
panel AS (
  SELECT stock, date, close FROM clean_quotes
  WHERE date >= DATE '2000-01-05' AND date < DATE '2009-10-08'
),
target AS (
  SELECT stock, date,
         close / nullif(lag(close, 1) OVER (PARTITION BY stock ORDER BY date), 0) - 1 AS y
  FROM panel
),
labelled AS (
  SELECT stock, date, y, CAST(CASE WHEN y >= 0 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM target WHERE y IS NOT NULL
),
sided AS (
  SELECT stock, date, y, label, 'train' AS side FROM labelled WHERE date <= DATE '2005-01-05'
  UNION ALL
  SELECT stock, date, y, label, 'test' AS side FROM labelled WHERE date >= DATE '2005-01-05'
)"""

TARGET_RETURN_SQL = f"""
WITH {_TARGET_SQL}
SELECT stock, date, y FROM labelled
"""

DIRECTION_LABELS_SQL = f"""
WITH {_TARGET_SQL}
SELECT stock, date, y, label FROM labelled
"""

TIME_SPLIT_SQL = f"""
WITH {_TARGET_SQL}
SELECT stock, date, side FROM sided
"""

LEAD_LABELS_SQL = f"""
WITH {_TARGET_SQL},
led AS (
  SELECT stock, side, date, lead(label, 1) OVER (PARTITION BY stock, side ORDER BY date) AS label
  FROM sided
)
SELECT stock, side, date, label FROM led WHERE label IS NOT NULL
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_TARGET_SQL},
c AS (SELECT label, count(*) AS n_k FROM sided WHERE side = 'train' GROUP BY label)
SELECT label, CAST(n_k AS BIGINT) AS n_k,
       CAST(sum(n_k) OVER () AS DOUBLE) / (count(*) OVER () * n_k) AS weight
FROM c
"""

_BASELINES_SQL = f"""{_TARGET_SQL},
test AS (SELECT stock, date, label FROM sided WHERE side = 'test'),
label_counts AS (SELECT stock, label, count(*) AS c FROM test GROUP BY stock, label),
modes AS (
  SELECT stock, label AS prediction FROM (
    SELECT stock, label, row_number() OVER (PARTITION BY stock ORDER BY c DESC, label) AS r
    FROM label_counts) ranked
  WHERE r = 1
),
previous AS (
  SELECT stock, date, lag(label, 1) OVER (PARTITION BY stock ORDER BY date) AS prediction
  FROM labelled
),
predictions AS (
  SELECT 'majority' AS model, t.stock, t.date, t.label, m.prediction
  FROM test t JOIN modes m ON t.stock = m.stock
  UNION ALL
  SELECT 'persistence' AS model, t.stock, t.date, t.label, p.prediction
  FROM test t JOIN previous p ON t.stock = p.stock AND t.date = p.date
)"""

MAJORITY_BASELINE_SQL = f"""
WITH {_BASELINES_SQL}
SELECT stock, date, label, prediction,
       CASE WHEN prediction = 0 THEN [1.0, 0.0] ELSE [0.0, 1.0] END AS probability
FROM predictions WHERE model = 'majority'
"""

PERSISTENCE_BASELINE_SQL = f"""
WITH {_BASELINES_SQL}
SELECT stock, date, label, prediction,
       CASE WHEN prediction IS NULL THEN NULL WHEN prediction = 0 THEN [1.0, 0.0] ELSE [0.0, 1.0] END AS probability
FROM predictions WHERE model = 'persistence'
"""

_CONFUSION_SQL = f"""{_BASELINES_SQL},
confusion AS (
  SELECT model, label, prediction, CAST(count(*) AS BIGINT) AS count
  FROM predictions WHERE prediction IS NOT NULL GROUP BY model, label, prediction
),
binary_counts AS (
  SELECT model,
         sum(CASE WHEN label = 1 AND prediction = 1 THEN count ELSE 0 END) AS tp,
         sum(CASE WHEN label = 0 AND prediction = 1 THEN count ELSE 0 END) AS fp,
         sum(CASE WHEN label = 1 AND prediction = 0 THEN count ELSE 0 END) AS fn,
         sum(CASE WHEN label = 0 AND prediction = 0 THEN count ELSE 0 END) AS tn,
         sum(count) AS n
  FROM confusion GROUP BY model
),
scores AS (
  SELECT model, CAST(n AS BIGINT) AS n,
         coalesce(CAST(tp + tn AS DOUBLE) / nullif(n, 0), 0) AS accuracy,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall
  FROM binary_counts
),
metrics AS (
  SELECT model, accuracy, precision, recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f_score, n
  FROM scores
),
auc_counts AS (
  SELECT model, CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END AS score,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM predictions WHERE prediction IS NOT NULL GROUP BY model, score
),
auc_ranked AS (
  SELECT model, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM auc_counts
),
auc AS (
  SELECT model,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
  FROM auc_ranked GROUP BY model
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_CONFUSION_SQL}
SELECT model, label, prediction, count FROM confusion
"""

BINARY_METRICS_SQL = f"""
WITH {_CONFUSION_SQL}
SELECT model, accuracy, precision, recall, f_score, n FROM metrics
"""

ROC_AUC_SQL = f"""
WITH {_CONFUSION_SQL}
SELECT model, auc FROM auc
"""

METRIC_MATRIX_SQL = f"""
WITH {_CONFUSION_SQL},
joined AS (SELECT m.*, a.auc FROM metrics m LEFT JOIN auc a ON m.model = a.model),
long AS (
  SELECT model, 'accuracy' AS metric, accuracy AS value FROM joined
  UNION ALL SELECT model, 'precision', precision FROM joined
  UNION ALL SELECT model, 'recall', recall FROM joined
  UNION ALL SELECT model, 'f_score', f_score FROM joined
  UNION ALL SELECT model, 'auc', auc FROM joined
)
SELECT metric,
       max(CASE WHEN model = 'majority' THEN value END) AS majority,
       max(CASE WHEN model = 'persistence' THEN value END) AS persistence
FROM long GROUP BY metric
"""

WRITE_RESULTS_SQL = f"""
WITH {_CONFUSION_SQL}
SELECT 'close' AS target, model, label, prediction, count FROM confusion
"""

VALIDATION_SPLIT_SQL = f"""
WITH {_TARGET_SQL}
SELECT stock, date,
       CASE WHEN row_number() OVER (ORDER BY date, stock) <= 10000 THEN 'fit' ELSE 'validation' END AS part
FROM sided WHERE side = 'train'
"""

FRACTIONAL_SPLIT_SQL = f"""
WITH {_TARGET_SQL},
ranked AS (
  SELECT stock, side, date, row_number() OVER (ORDER BY date, stock, side) - 1 AS pos,
         count(*) OVER () AS n
  FROM sided
)
SELECT stock, side, date,
       CASE WHEN pos < floor(2 * n / 3.0) THEN 'train'
            WHEN pos < floor(3 * n / 4.0) THEN 'validation' ELSE 'test' END AS part
FROM ranked
"""
