"""Forecast a candle's log volume from the preceding candles.

All symbols share one linear model. Features and labels are centred on each symbol's rolling mean,
which makes symbols with very different volume scales comparable.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lag,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
)

from tickflow.functions.numbers import is_non_negative, zero_if_null
from tickflow.models.evaluation import write_metrics, training_cutoff
from tickflow.operators.indicators import time_ordered_window
from tickflow.series.blocks import drop_overlap_rows, with_previous_rows
from tickflow.storage.workspace import materialize

_LEVEL_CANDLES = 40
_TREND_CANDLES = (1, 2, 5, 15)


def forecast_volumes(candles: DataFrame, model_dir: str) -> DataFrame:
    """Train on the first 80% of the time range and forecast each later candle one step ahead.

    The model and its test error are saved under ``model_dir``, which must be new. ``naive`` is the
    baseline forecast: the previous candle's value.
    """
    valid_candles = candles.filter(is_non_negative("volume"))
    examples = materialize(_build_examples(valid_candles), "volume-examples")
    examples = examples.withColumn("features", array_to_vector("trends"))
    is_training = col("window_start") <= training_cutoff(valid_candles, "window_start")
    test_set = examples.filter(~is_training & col("naive").isNotNull())
    output_cols = ["symbol", "window_start", "actual", "naive"]
    if examples.isEmpty():
        return test_set.select(*output_cols, col("level").alias("predicted"))

    regression = LinearRegression(labelCol="surprise", solver="normal", regParam=1e-3)
    regression.fit(examples.filter(is_training)).save(f"{model_dir}/model")
    scored = LinearRegressionModel.load(f"{model_dir}/model").transform(test_set)
    forecasts = scored.select(
        *output_cols, (col("level") + col("prediction")).alias("predicted")
    )
    metrics = {
        "rows": count("*"),
        "rmse": _rmse("predicted"),
        "naive_rmse": _rmse("naive"),
    }
    write_metrics(forecasts, metrics, model_dir)
    return forecasts


def _build_examples(candles: DataFrame) -> DataFrame:
    # Log volumes are small, so differencing one cumulative sum gives accurate rolling means.
    def trailing_mean(periods: int) -> Column:
        trailing_sum = col("sum_before") - zero_if_null(
            lag("sum_before", periods).over(time_ordered_window())
        )
        return try_divide(trailing_sum, least("candles_before", lit(periods)))

    series = candles.select("symbol", "window_start", log1p("volume").alias("actual"))
    history_window = time_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        "sum_before": F.sum("actual").over(history_window),
        "candles_before": count("*").over(history_window),
    }
    level = trailing_mean(_LEVEL_CANDLES)
    derived_cols = {
        "naive": lag("actual").over(time_ordered_window()),
        "level": level,
        "surprise": zero_if_null(col("actual") - level),
        "trends": array(
            *(
                zero_if_null(trailing_mean(periods) - level)
                for periods in _TREND_CANDLES
            )
        ),
    }
    with_overlap = with_previous_rows(series, "symbol", "window_start", _LEVEL_CANDLES)
    examples = with_overlap.withColumns(running_totals).withColumns(derived_cols)
    return drop_overlap_rows(examples).select(*series.columns, *derived_cols)


def _rmse(forecast_col: str) -> Column:
    return sqrt(avg(F.pow(col(forecast_col) - col("actual"), 2)))
