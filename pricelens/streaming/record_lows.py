"""Detect record-low prices in a stream of offers.

Only the *lows* of each series are stored: the days that set a new running minimum. A late offer can only lower
a daily price or add a day, so no other price can ever trigger an alert or be an alert's previous low.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import cents
from pricelens.schema import (
    OFFER_KEY,
    SERIES_KEY,
    SERIES_SCHEMA,
    order_keys_model_first,
)
from pricelens.sources.ledger import AppendTable, Ledger
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import broadcast_if_small

# A daily price at or below this percentage of the previous low is a record low.
RECORD_LOW_PERCENT = 90

LOW_SCHEMA = f"{SERIES_SCHEMA}, scraping_date date, cents bigint"

# Keep data pages small: a series has only a few lows, but each lookup reads a whole page.
LOWS_PER_PAGE = 32


def compute_alert_changes(ledger: Ledger, commit: str, offers: DataFrame) -> DataFrame:
    """Return the alerts that a batch creates, updates or retracts. Retractions are flagged with ``is_removed``.

    Also appends the batch's new lows to ``lows/`` as part of the commit.
    """
    lows_table = AppendTable(
        ledger, "lows", LOW_SCHEMA, lookup=SERIES_KEY, rows_per_page=LOWS_PER_PAGE
    )
    daily_lows = _with_previous_lows(_merge_daily_lows(offers, lows_table))
    old_alert = _record_low_alert("old_cents", "old_low_cents")
    new_alert = _record_low_alert("cents", "low_cents")
    is_alert_changed = ~old_alert.eqNullSafe(new_alert)
    is_new_low = F.expr(
        "NOT cents <=> old_cents AND (low_cents IS NULL OR cents < low_cents)"
    )
    changes = materialize(daily_lows.filter(is_alert_changed | is_new_low))
    lows_table.append(commit, changes.filter(is_new_low))
    return changes.filter(is_alert_changed).withColumns(
        {
            "price": F.col("cents") / 100,
            "previous_low": F.col("low_cents") / 100,
            "is_removed": new_alert.isNull(),
        }
    )


def _merge_daily_lows(offers: DataFrame, lows_table: AppendTable) -> DataFrame:
    """Return the updated (``cents``) and stored (``old_cents``) daily minimum prices for each series in ``offers``."""
    stored_lows = lows_table.read()
    if lows_table.exists():
        series_key = F.struct(*SERIES_KEY).alias("series")
        batch_keys = materialize(offers.select(*SERIES_KEY).distinct())
        candidate_lows = lows_table.read(near=batch_keys).select("*", series_key)
        stored_lows = candidate_lows.join(
            broadcast_if_small(batch_keys).select(series_key), "series", "left_semi"
        )
    return (
        offers.select(*OFFER_KEY, cents(F.col("price")).alias("cents"))
        .unionByName(
            stored_lows.selectExpr(*OFFER_KEY, "cents", "cents AS old_cents"),
            allowMissingColumns=True,
        )
        .groupBy(*OFFER_KEY)
        .agg(F.min("cents").alias("cents"), F.min("old_cents").alias("old_cents"))
    )


def _with_previous_lows(daily_lows: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(order_keys_model_first(SERIES_KEY)).orderBy(
        "scraping_date"
    )
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_lows.withColumns(
        {
            "low_cents": F.min("cents").over(preceding_window),
            "old_low_cents": F.min("old_cents").over(preceding_window),
        }
    )


def _record_low_alert(price_col: str, previous_low_col: str) -> Column:
    """Return an array of the price and the previous low if the price is a record low, otherwise null."""
    return F.when(
        100 * F.col(price_col) <= RECORD_LOW_PERCENT * F.col(previous_low_col),
        F.array(price_col, previous_low_col),
    )
