"""Forecast a symbol's next trading volume from its recent volumes."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.series import (
    SERIES_KEY,
    symbol_date_window,
    build_daily_series,
)
from closebook.scratch import materialize

HISTORY_ROWS = 20
_FEATURE_SPANS = (1, 2, 5)
# Unless the training labels' standard deviation exceeds this, skip fitting and forecast the rolling mean.
_MIN_SPREAD = 1e-6
# Clip log forecasts to within this distance of the rolling mean, in case training data is sparse.
_MAX_STEP = 5


def forecast_volume(bars: DataFrame, test_days: int = 60) -> DataFrame:
    """Return one-step-ahead forecasts for the last ``test_days``, from a model trained only on earlier days.

    Log volumes are centred on their mean over the previous ``HISTORY_ROWS`` rows. That puts all
    symbols on one scale, so they can share a single regression on the latest few rows.
    """
    examples = materialize(_build_examples(bars, test_days))
    assembler = VectorAssembler(
        inputCols=[f"last_{span}" for span in _FEATURE_SPANS], outputCol="features"
    )
    training, test = (
        assembler.transform(examples.filter(condition))
        for condition in ("NOT is_test", "is_test")
    )
    if (training.agg(F.stddev_pop("surprise")).first()[0] or 0.0) > _MIN_SPREAD:
        forecasts = (
            LinearRegression(labelCol="surprise", solver="normal", regParam=0.01)
            .fit(training)
            .transform(test)
        )
    else:
        forecasts = test.withColumn("prediction", F.lit(0.0))
    clipped_forecast = f"exp(level + least(greatest(prediction, -{_MAX_STEP}), {_MAX_STEP})) AS predicted_volume"
    return forecasts.selectExpr(
        *SERIES_KEY, "volume", "previous_volume", clipped_forecast
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a naive baseline that repeats the previous volume."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "avg(abs(ln(predicted_volume / double(volume)))) AS model_error",
        "avg(abs(ln(double(previous_volume) / double(volume)))) AS previous_volume_error",
    )


def _build_examples(bars: DataFrame, test_days: int) -> DataFrame:
    history_window = symbol_date_window().rowsBetween(-HISTORY_ROWS, -1)
    rolling_means = {
        f"last_{span}": F.avg("log_volume").over(
            symbol_date_window().rowsBetween(-span, -1)
        )
        for span in _FEATURE_SPANS
    }
    cutoff = bars.agg(F.date_sub(F.max("trade_date"), test_days)).scalar()
    return (
        build_daily_series(bars, "volume")
        .filter("volume > 0")
        .withColumn("log_volume", F.log("volume"))
        .withColumns(
            {
                "row_no": F.row_number().over(symbol_date_window()),
                "previous_volume": F.lag("volume").over(symbol_date_window()),
                "level": F.avg("log_volume").over(history_window),
                **rolling_means,
            }
        )
        .filter(F.col("row_no") > HISTORY_ROWS)
        .withColumns(
            {
                **{name: F.col(name) - F.col("level") for name in rolling_means},
                "surprise": F.expr("log_volume - level"),
                "is_test": F.col("trade_date") > cutoff,
            }
        )
        .drop("close", "row_no", "log_volume")
    )
