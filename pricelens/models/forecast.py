"""Week-ahead forecasts of the daily mean price per category and website."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import mean_price
from pricelens.schema import CATEGORY_SITE_KEY

HORIZON_DAYS = 7

# Candidate moving average window sizes, in observed dates. The first is the default if there is nothing to backtest on.
LOOKBACK_WINDOWS = (7, 4, 14, 28)


def forecast(daily_totals: DataFrame, as_of: Column) -> DataFrame:
    """Forecast the week after ``as_of`` from the daily totals up to that day.

    A short lookback window tracks a drifting price and a long one smooths a noisy price. Each category and
    website uses the window with the lowest backtest error on its own history.
    """
    date_window = Window.partitionBy(*CATEGORY_SITE_KEY).orderBy(
        F.unix_date("scraping_date")
    )
    total, n = F.sum("total"), F.sum("n")
    horizon_window = date_window.rangeBetween(1, HORIZON_DAYS)
    trailing_windows = [
        date_window.rowsBetween(1 - window_size, 0) for window_size in LOOKBACK_WINDOWS
    ]
    return (
        daily_totals.filter(F.col("scraping_date") <= as_of)
        .select(
            *CATEGORY_SITE_KEY,
            "scraping_date",
            mean_price(total.over(horizon_window), n.over(horizon_window)).alias(
                "came_true"
            ),
            F.array(
                *[
                    mean_price(total.over(window), n.over(window))
                    for window in trailing_windows
                ]
            ).alias("guesses"),
        )
        .select("*", F.posexplode("guesses").alias("memory", "guess"))
        .groupBy(*CATEGORY_SITE_KEY, "memory")
        .agg(
            F.expr("avg(abs(guess - came_true)) AS error"),
            F.max_by("guess", "scraping_date").alias("guess"),
        )
        .groupBy(*CATEGORY_SITE_KEY)
        .agg(F.min_by("guess", F.struct("error", "memory")).alias("forecast_price"))
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
        .select(
            *CATEGORY_SITE_KEY,
            F.date_add(as_of, "days_ahead").alias("scraping_date"),
            "forecast_price",
        )
    )


def evaluate_forecast(
    forecast_with_actuals: DataFrame, daily_totals: DataFrame, as_of: Column
) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of a baseline.

    The baseline is the mean price over the seven latest observed dates up to ``as_of``.
    """
    recency = F.row_number().over(
        Window.partitionBy(*CATEGORY_SITE_KEY).orderBy(F.desc("scraping_date"))
    )
    baseline = (
        daily_totals.filter(F.col("scraping_date") <= as_of)
        .withColumn("recency", recency)
        .filter(F.col("recency") <= HORIZON_DAYS)
        .groupBy(*CATEGORY_SITE_KEY)
        .agg(mean_price(F.sum("total"), F.sum("n")).alias("baseline_price"))
    )
    return forecast_with_actuals.join(baseline, list(CATEGORY_SITE_KEY)).selectExpr(
        "count(actual_price) AS n_days",
        "avg(abs(forecast_price - actual_price)) AS forecast_error",
        "avg(abs(baseline_price - actual_price)) AS baseline_error",
    )
