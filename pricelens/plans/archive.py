"""Jobs that maintain the price archive and the price period table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.dates import strict_date
from pricelens.operators import cleaning, history
from pricelens.operators.joins import join_summary
from pricelens.operators.report import cast_decimals_to_double
from pricelens.operators.sequences import split_by_id_range
from pricelens.schema import (
    CLEANED_SCHEMA,
    MONEY_TYPE,
    OFFER_KEY,
    SERIES_KEY,
    SERIES_SCHEMA,
)
from pricelens.session import run_concurrently
from pricelens.sources.editions import publish
from pricelens.sources.ledger import AppendTable, KeyedTable, Ledger
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.stages import load_listings, load_offers

__all__ = ["price_history_compact", "price_history_upsert", "price_periods"]

DAILY_OFFER_SCHEMA = (
    f"{SERIES_SCHEMA}, scraping_date date, price {MONEY_TYPE}, promotion string"
)
PERIOD_SCHEMA = f"{SERIES_SCHEMA}, valid_from date, last_seen date, valid_to date, price {MONEY_TYPE}, promotion string, n_days bigint"


def price_history_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping exports into ``compacted/``, keeping the cheapest offer per product, website and day."""
    compacted = history.day_offers(load_offers(spark, data_dir))
    path = f"{resolve_output_folder(spark, output_dir)}/compacted"
    return cast_decimals_to_double(publish(compacted, path, folders=["category"]))


def price_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw listings, upsert them into ``archive/`` and return the archive with each row's merge action.

    A new archive is initialized from the price history. Offers with an unparseable date go to ``bad_dates/``.
    """
    listings = load_listings(spark, data_dir)
    exports = load_offers(spark, data_dir)
    archive = PriceArchive(spark, resolve_output_folder(spark, output_dir))
    offers, _ = run_concurrently(
        spark,
        lambda: materialize(cleaning.clean(listings)),
        lambda: archive.start_from(exports),
    )
    return cast_decimals_to_double(archive.merge(offers))


def price_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Maintain ``periods/``, an SCD Type 2 table of each product's price and promotion per website.

    The price history is merged in ``num_batches`` batches, in append order.
    """
    table = PricePeriodTable(spark, resolve_output_folder(spark, output_dir))
    for batch in split_by_id_range(
        load_offers(spark, data_dir), "offer_id", num_batches
    ):
        table.merge(batch)
    return cast_decimals_to_double(table.read())


class PriceArchive:
    """Stores the cheapest offer per product, website and day. A merge writes only changed rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._ledger = Ledger(spark, base_dir)
        schema = f"{DAILY_OFFER_SCHEMA}, merge_action string, merge_no int"
        self._offers = KeyedTable(
            self._ledger,
            "archive",
            schema,
            ["category"],
            lookup=["scraping_date"],
            key=OFFER_KEY,
            day="scraping_date",
        )
        self._bad_dates = AppendTable(
            self._ledger, "bad_dates", f"listing_id bigint, {CLEANED_SCHEMA}"
        )

    def start_from(self, exports: DataFrame) -> None:
        """Initialize the archive from historical exports. Does nothing if the archive already exists."""
        if not self._offers.exists():
            initial_offers = history.day_offers(exports).withColumns(
                {"merge_action": F.lit(None), "merge_no": F.lit(None)}
            )
            with self._ledger.commit() as commit:
                self._offers.replace(commit, initial_offers)

    def merge(self, cleaned_offers: DataFrame) -> DataFrame:
        """Upsert the cleaned offers that are new or cheaper, and return the archive with each row's ``merge_action``.

        Only stored rows for the incoming offers' dates are read for the comparison.
        """
        valid_offers = cleaning.filter_valid_dates(cleaned_offers)
        bad_date_offers = cleaned_offers.filter(
            strict_date(F.col("scraping_date")).isNull()
        )
        stored_offers = self._offers.read(near=valid_offers)
        merge_no = self._ledger.next_number()
        is_new = F.col("stored_price").isNull()
        changes = (
            valid_offers.join(
                stored_offers.selectExpr(*OFFER_KEY, "price AS stored_price"),
                list(OFFER_KEY),
                "left",
            )
            .filter(is_new | (F.col("price") < F.col("stored_price")))
            .withColumns(
                {
                    "merge_action": F.when(is_new, "inserted").otherwise("updated"),
                    "merge_no": F.lit(merge_no),
                }
            )
        )
        with self._ledger.commit(merge_no) as commit:
            run_concurrently(
                self._ledger.spark,
                lambda: self._offers.upsert(commit, changes),
                lambda: self._bad_dates.append_new(
                    commit, bad_date_offers, (*OFFER_KEY, "price")
                ),
            )
        action = F.when(F.col("merge_no") == merge_no, F.col("merge_action")).otherwise(
            "unchanged"
        )
        return self._offers.read().withColumn("merge_action", action).drop("merge_no")

    def read(self) -> DataFrame:
        """Return the archive as of the last committed merge."""
        return self._offers.read().drop("merge_action", "merge_no")

    def bad_dates(self) -> DataFrame:
        """Return the cleaned offers quarantined because of an unparseable date."""
        return self._bad_dates.read()


class PricePeriodTable:
    """Stores price periods and their underlying daily offers, so late-arriving rows can split or correct a period."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._ledger = Ledger(spark, base_dir)
        self._days = AppendTable(
            self._ledger,
            "day_offers",
            f"{DAILY_OFFER_SCHEMA}, offer_id bigint",
            lookup=SERIES_KEY,
        )
        self._periods = KeyedTable(
            self._ledger, "periods", PERIOD_SCHEMA, key=SERIES_KEY
        )

    def merge(self, offers: DataFrame) -> None:
        """Rebuild the periods of every series in ``offers``. Idempotent and independent of batch order."""
        with self._ledger.commit() as commit:
            self._days.append(commit, history.day_offers(offers))
            daily_offers = self._days.read_delivery(commit)
            if self._periods.exists():
                stored_offers = join_summary(
                    self._days.read(near=daily_offers),
                    daily_offers.select(*SERIES_KEY).distinct(),
                    SERIES_KEY,
                    "left_semi",
                )
                daily_offers = history.day_offers(
                    daily_offers.unionByName(stored_offers)
                )
            self._periods.upsert(commit, history.periods(daily_offers))

    def read(self) -> DataFrame:
        """Return the periods as of the last committed batch."""
        return self._periods.read()
