"""Fair price model for product configurations: a ridge regression of log price on hashed attributes."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import join_summary
from pricelens.sources.scratch import materialize

ATTRIBUTES = (
    "category",
    "brand",
    "processor",
    "ram",
    "storage",
    "website",
    "promotion",
)

# Each combination of these attributes' values gets a coefficient; unseen combinations have a negligible effect.
FEATURE_CROSSES = (
    ("category",),
    ("brand",),
    ("website", "promotion"),
    ("category", "ram"),
    ("category", "storage"),
    ("category", "brand"),
    ("category", "processor"),
    ("category", "website"),
)

# Feature hashing keeps the model size fixed regardless of brand and processor cardinality.
HASH_BUCKETS = 2**15


def fit(training: DataFrame, as_of: Column) -> LinearRegressionModel:
    """Fit the model on offers up to ``as_of``.

    The optimizer iterates over one weighted row per configuration and week, which gives the same
    coefficients as training on individual offers.
    """
    configurations = (
        _with_age_weeks(training, as_of)
        .groupBy(*ATTRIBUTES, "weeks_old")
        .agg(F.avg(F.log("price")).alias("label"), F.count("*").alias("weight"))
    )
    regression = LinearRegression(
        weightCol="weight", regParam=0.005, maxIter=25, tol=1e-4, solver="l-bfgs"
    )
    return regression.fit(_with_features(materialize(configurations)))


def predict(
    model: LinearRegressionModel, offers: DataFrame, as_of: Column
) -> DataFrame:
    """Add ``predicted_price``. Offers after ``as_of`` are priced as of that date; the trend is not extrapolated."""
    scored = model.transform(_with_features(_with_age_weeks(offers, as_of)))
    return scored.select(*offers.columns, F.exp("prediction").alias("predicted_price"))


def evaluate_predictions(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the median absolute log error of the model and of a baseline.

    The baseline is each category's median training price.
    """
    medians = training.groupBy("category").agg(
        F.percentile_approx("price", 0.5).alias("baseline_price")
    )
    return join_summary(scored, medians, ["category"], "left").agg(
        F.count("*").alias("n_scored"),
        F.expr(
            "percentile_approx(abs(ln(predicted_price / price)), 0.5) AS model_error"
        ),
        F.expr(
            "percentile_approx(abs(ln(baseline_price / price)), 0.5) AS baseline_error"
        ),
    )


def _with_age_weeks(offers: DataFrame, as_of: Column) -> DataFrame:
    return offers.withColumn(
        "weeks_old",
        F.greatest(F.floor(F.date_diff(as_of, "scraping_date") / 7), F.lit(0)),
    )


def _with_features(df: DataFrame) -> DataFrame:
    crossed_features = {
        "_".join(("by", *names)): F.concat_ws("|", *map(F.trim, names))
        for names in FEATURE_CROSSES
    }
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS,
        inputCols=[*crossed_features, "weeks_old"],
        outputCol="features",
    )
    return hasher.transform(df.withColumns(crossed_features))
