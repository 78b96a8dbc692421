"""Convert prices using a maintained table of effective-dated exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.prices import US_DOLLAR, convert_price, find_first_token
from pricelens.operators.joins import join_summary
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import broadcast_if_small

# Up to this many currency tokens are matched in a single expression; larger sets use a join.
INLINE_TOKENS = 64


def with_currency_token(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``token``, the currency token in the price text with the lowest ``priority`` value."""
    tokens = rates.groupBy("token").agg(F.min("priority").alias("priority"))
    top_tokens = tokens.orderBy("priority", "token").take(INLINE_TOKENS + 1)
    if len(top_tokens) <= INLINE_TOKENS:
        return listings.withColumn(
            "token", find_first_token(F.col("price"), [row.token for row in top_tokens])
        )

    tokens_by_initial = materialize(
        tokens.withColumn("initial", F.left("token", F.lit(1)))
    )
    characters = F.array_distinct(F.regexp_extract_all("price", F.lit("(?s).?"), 0))
    matches = (
        listings.select("price")
        .distinct()
        .withColumn("initial", F.explode(characters))
        .join(broadcast_if_small(tokens_by_initial), "initial")
        .filter(F.col("price").contains(F.col("token")))
        .groupBy("price")
        .agg(F.min_by("token", F.struct("priority", "token")).alias("token"))
    )
    return join_summary(listings, matches, ["price"], "left")


def convert_prices_as_of(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``token``, ``rate_date``, ``rate`` and ``price_usd`` using the rate effective on ``scraping_date``.

    The as-of lookup runs on the listings' distinct (token, date) pairs unioned with the rates, so a
    token's window partition never holds more than two rows per day.
    """
    with_token = with_currency_token(listings, rates)
    join_keys = ["token", "scraping_date"]
    valid_rates = rates.filter(F.col("rate").isNotNull()).dropDuplicates(
        ["token", "valid_from"]
    )
    change_expr = "struct(valid_from AS rate_date, rate) AS change"
    rate_changes = valid_rates.selectExpr(
        "token", "valid_from AS scraping_date", change_expr
    )
    timeline = (
        with_token.select(join_keys)
        .dropna()
        .distinct()
        .unionByName(rate_changes, allowMissingColumns=True)
    )
    as_of_rate = F.max("change").over(
        Window.partitionBy("token").orderBy("scraping_date")
    )
    daily_rates = (
        timeline.withColumn("in_force", as_of_rate)
        .filter("change IS NULL")
        .select(*join_keys, "in_force.*")
    )
    return (
        join_summary(with_token, daily_rates, join_keys, "left")
        .withColumns(
            {
                "rate": F.when(
                    F.col("token").isNull(), F.lit(1).cast("decimal(9,4)")
                ).otherwise(F.col("rate")),
                "token": F.coalesce("token", F.lit(US_DOLLAR)),
            }
        )
        .withColumn("price_usd", convert_price(F.col("price"), F.col("rate")))
    )
