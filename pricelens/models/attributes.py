"""Prediction of a listing's RAM size or category from its other attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.specs import gigabytes
from pricelens.models.decision_list import predict_out_of_fold
from pricelens.models.descriptions import extract_listing_features
from pricelens.operators.cleaning import size_counts, count_size_spellings
from pricelens.schema import CATEGORY_SITE_KEY

RAM_FEATURE_SETS = (
    ("model", "chip", "storage_gb"),
    ("model", "storage_gb"),
    ("model", "chip"),
    ("model",),
    ("brand", "chip", "storage_gb"),
    ("category", "storage_gb", "price_band"),
    ("category", "website"),
)
CATEGORY_FEATURE_SETS = (
    ("model",),
    ("chip",),
    ("chip_family",),
    ("ram_gb", "storage_gb", "price_band"),
    ("price_band",),
)


def predict_ram(listings: DataFrame) -> DataFrame:
    """Return each listing's parsed ``ram_gb`` and its out-of-fold ``predicted_gb``."""
    features = extract_listing_features(
        listings,
        "listing_id",
        *CATEGORY_SITE_KEY,
        gigabytes(F.col("ram")).cast("int").alias("label")
    )
    return predict_out_of_fold(features, "listing_id", RAM_FEATURE_SETS).toDF(
        "listing_id", "ram_gb", "predicted_gb"
    )


def ram_accuracy(predictions: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute accuracy on parseable RAM sizes for the model and for a baseline, the mode per category and website."""
    model_counts = predictions.agg(
        F.lit("model").alias("method"),
        F.count("ram_gb").alias("n_labelled"),
        F.count_if(F.col("ram_gb") == F.col("predicted_gb")).alias("n_right"),
    )
    baseline_counts = (
        size_counts(count_size_spellings(listings))
        .filter("field_name = 'ram' AND gb IS NOT NULL")
        .groupBy(*CATEGORY_SITE_KEY)
        .agg(F.sum("n").alias("n_labelled"), F.max("n").alias("n_right"))
        .agg(
            F.lit("mode"),
            F.zeroifnull(F.sum("n_labelled")),
            F.zeroifnull(F.sum("n_right")),
        )
    )
    return model_counts.union(baseline_counts).withColumn(
        "accuracy", F.try_divide("n_right", "n_labelled")
    )


def predict_category(listings: DataFrame) -> DataFrame:
    """Return each listing's stored ``category``, its out-of-fold ``predicted_category``, and whether they differ."""
    features = extract_listing_features(
        listings, "listing_id", F.col("category").alias("label")
    )
    return predict_out_of_fold(
        features, "listing_id", CATEGORY_FEATURE_SETS
    ).selectExpr(
        "listing_id",
        "label AS category",
        "prediction AS predicted_category",
        "coalesce(prediction != label, false) AS is_suspect",
    )


def category_agreement(predictions: DataFrame) -> DataFrame:
    """Compute, per stored category, the fraction of listings whose predicted category matches it."""
    is_match = F.col("predicted_category") == F.col("category")
    return predictions.groupBy("category").agg(
        F.count("*").alias("n"),
        F.count_if("is_suspect").alias("n_suspect"),
        (F.count_if(is_match) / F.count("*")).alias("agreement"),
    )
