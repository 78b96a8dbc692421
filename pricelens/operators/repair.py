"""Repair rejected listings by imputing a missing brand or processor from cleaned offers of the same model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.specs import is_valid_model
from pricelens.operators.joins import join_summary
from pricelens.operators.sequences import first_per_group
from pricelens.operators.sieve import KeyBitmapFilter
from pricelens.schema import OFFER_KEY, RECORD_COLUMNS
from pricelens.sources.scratch import materialize

# Spark sorts structs slowly, so the key starts with a hash that resolves nearly all comparisons.
_MATCH_KEY_COLUMNS = ["known_hash", "known"]


def repair_rejects(rejects: DataFrame, offers: DataFrame) -> DataFrame:
    """Impute missing brands and processors by majority vote and return the repaired rejects in cleaned form.

    A listing's donors are the offers with the same category and model that match its known brand or processor.
    A reject is repaired only if it has a price, RAM and storage, and a strict majority of its donors agree.
    """
    brand = F.col("brand")
    processor = F.col("processor")
    null_string = F.lit(None).cast("string")
    pair_counts = (
        offers.filter(is_valid_model(F.col("model")))
        .groupBy("category", "model", brand, processor)
        .count()
    )
    partial_keys = F.explode(
        F.array(
            _match_key(null_string, null_string),
            _match_key(brand, null_string),
            _match_key(null_string, processor),
        )
    )
    majority_values = (
        _with_match_key(pair_counts, partial_keys)
        .groupBy(_MATCH_KEY_COLUMNS)
        .agg(
            F.max(F.struct("count", brand, processor)).alias("leader"),
            F.sum("count").alias("n_donors"),
        )
        .filter("2 * leader.count > n_donors")
    )
    eligible_rejects = _with_match_key(
        rejects.dropna(subset=["price", "ram", "storage"]), _match_key(brand, processor)
    )
    matched = join_summary(eligible_rejects, majority_values, _MATCH_KEY_COLUMNS)
    return matched.withColumns(
        {"brand": matched["leader.brand"], "processor": matched["leader.processor"]}
    ).select("listing_id", *RECORD_COLUMNS)


def merge_repaired(offers: DataFrame, repaired: DataFrame) -> DataFrame:
    """Upsert repaired listings into ``offers``, keeping the cheapest row per key.

    ``outcome`` is ``added`` or ``replaced`` for repaired rows and null otherwise.
    Offers with no matching repaired key pass through without being shuffled.
    """
    key_filter = KeyBitmapFilter(repaired, OFFER_KEY)
    existing_offers = key_filter.matches(offers).withColumn("is_old", F.lit(True))
    candidates = existing_offers.unionByName(
        repaired.withColumn("is_old", F.lit(False))
    )
    cheapest = first_per_group(
        candidates,
        OFFER_KEY,
        ("price", "listing_id"),
        F.bool_or("is_old").alias("had_offer"),
    )
    outcome = F.when(
        ~F.col("is_old"), F.when(F.col("had_offer"), "replaced").otherwise("added")
    )
    merged = materialize(
        cheapest.select("listing_id", *RECORD_COLUMNS, outcome.alias("outcome"))
    )
    return merged.unionByName(
        key_filter.others(offers).select("listing_id", *RECORD_COLUMNS),
        allowMissingColumns=True,
    )


def _with_match_key(df: DataFrame, match_key: Column) -> DataFrame:
    return df.withColumn("known", match_key).withColumn(
        "known_hash", F.xxhash64("known")
    )


def _match_key(brand: Column, processor: Column) -> Column:
    """Build a join key from a listing's known attributes. Wrapping them in a struct makes the join null-safe."""
    return F.struct(
        "category", "model", brand.alias("brand"), processor.alias("processor")
    )
