"""Entity resolution for differently worded listings of the same product.

The catalogue is learned from the listings themselves. All learning runs on distinct descriptions with
their counts, so products with very many listings don't cause data skew.
"""

from collections.abc import Sequence
from itertools import product as combinations_of

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import fingerprint
from pricelens.models.descriptions import extract_listing_features
from pricelens.operators.joins import join_summary
from pricelens.operators.spellings import find_most_frequent_neighbours
from pricelens.sources.scratch import materialize

NAME_COLUMNS = ("brand", "model")
VARIANT_COLUMNS = ("chip", "ram_gb", "storage_gb")
IDENTITY_COLUMNS = (*NAME_COLUMNS, *VARIANT_COLUMNS)

# A missing value is imputed only if at least this fraction of the matching listings agree on it.
CONSENSUS_THRESHOLD = 0.8
# A spelling counts as a typo only if the canonical one is at least this many times as frequent. Two names
# that are both common, such as A12 and M12, remain separate models.
TYPO_FREQUENCY_RATIO = 3


def match_products(listings: DataFrame) -> DataFrame:
    """Return one row per listing with its ``product_id``, the product's identity columns and the ``match_kind``.

    ``match_kind`` is ``stated`` if the listing provided every identity column, ``inferred`` if any were corrected
    or imputed, ``partial`` if any are still null, and ``unidentified`` (with a null id) if the model is missing.
    """
    features = materialize(
        extract_listing_features(listings, "listing_id", "website").select(
            "listing_id",
            "website",
            *IDENTITY_COLUMNS,
            fingerprint(*IDENTITY_COLUMNS).alias("description"),
        )
    )
    descriptions = materialize(
        features.dropna(subset="model")
        .groupBy("description", *IDENTITY_COLUMNS)
        .agg(F.count("*").alias("n_offers"))
    )
    resolved = _impute_variants(
        materialize(_correct_model_typos(_impute_brands(descriptions)))
    )
    match_kind = (
        F.when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in IDENTITY_COLUMNS)),
            "partial",
        )
        .when(fingerprint(*IDENTITY_COLUMNS) == F.col("description"), "stated")
        .otherwise("inferred")
    )
    products = resolved.select(
        "description",
        F.lower(F.hex(fingerprint(*IDENTITY_COLUMNS))).alias("product_id"),
        *IDENTITY_COLUMNS,
        match_kind.alias("match_kind"),
    )
    matched = join_summary(
        features.drop(*IDENTITY_COLUMNS), products, ["description"], "left"
    )
    return matched.drop("description").fillna({"match_kind": "unidentified"})


def _impute_brands(descriptions: DataFrame) -> DataFrame:
    """Impute a missing brand from the model name, whether or not that name is prefixed with the brand."""
    aliases = descriptions.dropna(subset="brand").withColumn(
        "question", F.explode(F.array("model", F.concat(*NAME_COLUMNS)))
    )
    target_df = descriptions.withColumn(
        "question", F.when(F.col("brand").isNull(), F.col("model"))
    )
    return _impute_by_consensus(target_df, aliases, NAME_COLUMNS)


def _correct_model_typos(descriptions: DataFrame) -> DataFrame:
    name_counts = (
        descriptions.dropna(subset="brand")
        .groupBy(*NAME_COLUMNS)
        .agg(F.sum("n_offers").alias("n_offers"))
    )
    typos = find_most_frequent_neighbours(name_counts, ["brand"]).filter(
        F.col("n_offers") * TYPO_FREQUENCY_RATIO <= F.col("usual_offers")
    )
    corrected = join_summary(
        descriptions, typos.select(*NAME_COLUMNS, "usual_model"), NAME_COLUMNS, "left"
    )
    return corrected.withColumn("model", F.coalesce("usual_model", "model")).drop(
        "usual_model"
    )


def _impute_variants(descriptions: DataFrame) -> DataFrame:
    """Impute missing specs from fully specified variants of the same model that match the known values."""
    # Fingerprints ignore nulls, so omitting columns gives the fingerprint of a listing in which they are null.
    null_patterns = combinations_of(*[(name, None) for name in VARIANT_COLUMNS])
    join_keys = F.array(
        *[
            fingerprint(*NAME_COLUMNS, *filter(None, pattern))
            for pattern in null_patterns
            if None in pattern
        ]
    )
    complete_variants = descriptions.dropna(subset=list(IDENTITY_COLUMNS)).withColumn(
        "question", F.explode(join_keys)
    )
    return _impute_by_consensus(
        descriptions.withColumn("question", fingerprint(*IDENTITY_COLUMNS)),
        complete_variants,
        VARIANT_COLUMNS,
    )


def _impute_by_consensus(
    target_df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` by majority vote of reference listings per ``question`` join key, if it meets the threshold."""
    consensus = (
        reference_df.groupBy("question", *columns)
        .agg(F.sum("n_offers").alias("votes"))
        .groupBy("question")
        .agg(
            F.max_by(F.struct(*columns), "votes").alias("answer"),
            (F.max("votes") / F.sum("votes")).alias("share"),
        )
        .filter(F.col("share") >= CONSENSUS_THRESHOLD)
    )
    joined = join_summary(target_df, consensus, ["question"], "left")
    imputed = joined.withColumns(
        {name: F.coalesce(f"answer.{name}", name) for name in columns}
    )
    return imputed.drop("question", "answer", "share")
