"""Jobs for product entity resolution and for detecting listings with a wrong category or attributes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.specs import is_valid_model
from pricelens.models import attributes, matching
from pricelens.operators import spellings
from pricelens.plans.estimates import write_metrics
from pricelens.schema import MODEL_KEY
from pricelens.sources.editions import publish
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.stages import load_listings, load_offers
from pricelens.sources.tables import repartition_if_small

__all__ = [
    "similar_model_names",
    "model_name_clusters",
    "cross_site_product_matching",
    "ram_size_model",
    "category_classifier",
]

BRAND_KEY = ("category", "brand")
MIN_SIMILARITY = Fraction(3, 5)


def similar_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate model names within a brand, which prevent comparing a product across websites."""
    return spellings.find_similar_names(
        _count_offers_by_model(spark, data_dir).drop("n_offers"),
        BRAND_KEY,
        MIN_SIMILARITY,
    )


def model_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each model name to the most frequent spelling reachable through a chain of single-character edits."""
    clusters = spellings.cluster_spellings(
        _count_offers_by_model(spark, data_dir), BRAND_KEY
    )
    return clusters.select(*MODEL_KEY, "n_offers", "canonical_model", "n_spellings")


def cross_site_product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one ID to a product's raw listings across websites, tolerating rewording, typos and missing values."""
    return matching.match_products(repartition_if_small(load_listings(spark, data_dir)))


def ram_size_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's RAM size from its other fields, as an improvement on mode imputation.

    Writes ``ram_predictions/``, and the accuracy of the model and of the mode baseline to ``ram_accuracy/``.
    """
    listings = repartition_if_small(load_listings(spark, data_dir))
    base_dir = resolve_output_folder(spark, output_dir)
    predictions = publish(
        attributes.predict_ram(listings), f"{base_dir}/ram_predictions"
    )
    accuracy = attributes.ram_accuracy(predictions, load_listings(spark, data_dir))
    write_metrics(accuracy, f"{base_dir}/ram_accuracy")
    return predictions


def category_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's category from its text, to detect search results returned under the wrong category.

    Writes ``category_predictions/``, and the agreement per category to ``category_agreement/``.
    """
    listings = repartition_if_small(load_listings(spark, data_dir))
    base_dir = resolve_output_folder(spark, output_dir)
    predictions = publish(
        attributes.predict_category(listings), f"{base_dir}/category_predictions"
    )
    write_metrics(
        attributes.category_agreement(predictions), f"{base_dir}/category_agreement"
    )
    return predictions


def _count_offers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_offers = load_offers(spark, data_dir, need_date=False).filter(
        is_valid_model(F.col("model"))
    )
    return valid_offers.groupBy(*MODEL_KEY).agg(F.count("*").alias("n_offers"))
