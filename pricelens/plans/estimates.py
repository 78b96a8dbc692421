"""Price levels, tiers, fair prices and forecasts, estimated from the price history."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.models import fair_price, forecast, levels, tiers
from pricelens.operators import history, report
from pricelens.operators.tallies import count_values
from pricelens.schema import CATEGORY_SITE_KEY
from pricelens.sources.editions import new_edition, publish
from pricelens.sources.formats import CSV
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.stages import load_offers
from pricelens.sources.tables import get_date_bounds

__all__ = [
    "site_price_levels",
    "price_tiers",
    "fair_price_model",
    "price_trend_forecast",
]

SCORED_DAYS = 14


def site_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each website's weekly price level as a multiplier, controlling for product mix."""
    return levels.fit_price_levels(
        history.filter_positive_prices(load_offers(spark, data_dir))
    )


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each category's prices into budget, middle and premium tiers, and count offers per website and tier."""
    return tiers.price_tiers(
        count_values(load_offers(spark, data_dir, need_date=False), CATEGORY_SITE_KEY)
    )


def fair_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on older offers to predict a configuration's price, and score the last two weeks' offers.

    Saves the model to ``fair_price_model/`` and reloads it to write predictions to ``fair_prices/``. Error metrics for
    the model and the category median baseline go to ``fair_price_errors/``. Without training data, predictions are null.
    """
    offers = history.filter_positive_prices(load_offers(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    as_of = _last_training_day(offers, SCORED_DAYS)
    is_training = F.col("scraping_date") <= as_of
    training = offers.filter(is_training)
    holdout = offers.filter(~is_training)
    if training.isEmpty():
        predictions = holdout.withColumn("predicted_price", F.lit(None).cast("double"))
    else:
        with new_edition(spark, f"{folder}/fair_price_model") as model_path:
            fair_price.fit(training, as_of).save(model_path)
        predictions = fair_price.predict(
            LinearRegressionModel.load(model_path), holdout, as_of
        )
    predictions = report.cast_decimals_to_double(
        predictions.select("offer_id", "category", "price", "predicted_price")
    )
    predictions = publish(predictions, f"{folder}/fair_prices")
    write_metrics(
        fair_price.evaluate_predictions(predictions, training),
        f"{folder}/fair_price_errors",
    )
    return predictions


def price_trend_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast on the archive's last week, returning predicted and actual mean prices.

    Writes ``forecast/``, plus error metrics for the forecast and the previous week's mean to ``forecast_errors/``.
    """
    folder = resolve_output_folder(spark, output_dir)
    daily_stats = materialize(
        report.compute_daily_price_stats(load_offers(spark, data_dir))
    )
    as_of = _last_training_day(daily_stats, forecast.HORIZON_DAYS)
    actuals = daily_stats.selectExpr(
        *report.CATEGORY_SITE_DAY_KEY, "mean_price AS actual_price"
    )
    backtest = actuals.join(
        forecast.forecast(daily_stats, as_of),
        list(report.CATEGORY_SITE_DAY_KEY),
        "right",
    )
    backtest = publish(backtest, f"{folder}/forecast")
    write_metrics(
        forecast.evaluate_forecast(backtest, daily_stats, as_of),
        f"{folder}/forecast_errors",
    )
    return backtest


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write a small table of model evaluation metrics as CSV."""
    publish(metrics.hint("rebalance"), path, CSV)


def _last_training_day(df: DataFrame, holdout_days: int) -> Column:
    _, max_date = get_date_bounds(df)
    return F.date_sub(max_date, holdout_days)
