"""Streaming jobs that maintain price tables from cleaned offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import history, report
from pricelens.schema import (
    OFFER_KEY,
    SERIES_KEY,
    SERIES_SCHEMA,
    order_keys_model_first,
)
from pricelens.sources.ledger import KeyedTable, Ledger
from pricelens.streaming.record_lows import compute_alert_changes
from pricelens.streaming.runner import StreamJob, read_table_stream

__all__ = ["stream_price_trend", "stream_current_prices", "stream_record_low_alerts"]

TREND_SCHEMA = (
    "category string, website string, scraping_date date, n bigint, "
    "mean_price double, min_price double, max_price double, n_discounted bigint"
)
CURRENT_PRICE_SCHEMA = (
    f"{SERIES_SCHEMA}, offer_id bigint, price double, promotion string, "
    "first_seen date, last_seen date, lowest_price double, n_offers bigint"
)
ALERT_SCHEMA = f"{SERIES_SCHEMA}, scraping_date date, price double, previous_low double"


def stream_price_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``trend/``: daily price statistics per category and website. Only changed days are upserted."""
    job = StreamJob(spark, "price_trend", output_dir, every)
    table = get_trend_table(job.ledger)
    job.run(
        report.compute_daily_price_stats(
            read_table_stream(spark, data_dir, "price_history")
        ),
        table.upsert,
    )
    return table.read()


def stream_current_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``current_prices/``: each product's latest price per website. Late offers never overwrite newer ones."""
    job = StreamJob(spark, "current_prices", output_dir, every)
    table = get_current_price_table(job.ledger)
    newest_then_cheapest = F.struct(
        (-F.unix_date("scraping_date")).alias("age"), "price", "offer_id", "promotion"
    )
    current_prices = (
        read_table_stream(spark, data_dir, "price_history")
        .groupBy(order_keys_model_first(SERIES_KEY))
        .agg(
            F.min(newest_then_cheapest).alias("offer"),
            F.min("scraping_date").alias("first_seen"),
            F.max("scraping_date").alias("last_seen"),
            F.min("price").alias("lowest_price"),
            F.count("*").alias("n_offers"),
        )
    )
    job.run(current_prices.select("*", "offer.*"), table.upsert, large_state=True)
    return table.read()


def stream_record_low_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``alerts/``: the days on which a product's price fell at least 10% below its previous low on a website.

    A late offer can create, update or retract alerts, so each series in a batch is evaluated
    both with and without the batch, and only the differences are written.
    """
    job = StreamJob(spark, "record_low_alerts", output_dir, every)
    table = get_alert_table(job.ledger)
    offers = history.filter_positive_prices(
        read_table_stream(spark, data_dir, "price_history")
    )
    job.run(
        offers,
        lambda commit, batch: table.upsert(
            commit, compute_alert_changes(job.ledger, commit, batch)
        ),
    )
    return table.read()


def get_trend_table(ledger: Ledger) -> KeyedTable:
    """Return the output table of ``stream_price_trend``. It is safe to read while the stream runs."""
    return KeyedTable(ledger, "trend", TREND_SCHEMA, key=report.CATEGORY_SITE_DAY_KEY)


def get_current_price_table(ledger: Ledger) -> KeyedTable:
    """Return the output table of ``stream_current_prices``. It is safe to read while the stream runs."""
    return KeyedTable(ledger, "current_prices", CURRENT_PRICE_SCHEMA, key=SERIES_KEY)


def get_alert_table(ledger: Ledger) -> KeyedTable:
    """Return the output table of ``stream_record_low_alerts``. It is safe to read while the stream runs."""
    return KeyedTable(ledger, "alerts", ALERT_SCHEMA, key=OFFER_KEY)
