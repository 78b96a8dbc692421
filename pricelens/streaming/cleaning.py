"""Incrementally maintain the cleaned table so that it matches a full recompute over all input so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import cleaning
from pricelens.operators.joins import join_summary, skew_aware_join
from pricelens.operators.report import cast_decimals_to_double
from pricelens.schema import (
    CLEANED_SCHEMA,
    MONEY_TYPE,
    OFFER_KEY,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    CATEGORY_SITE_KEY,
)
from pricelens.session import run_concurrently
from pricelens.sources.ledger import AppendTable, KeyedTable, Ledger
from pricelens.sources.scratch import materialize
from pricelens.streaming.runner import StreamJob, replay_table

__all__ = ["stream_clean_listings"]

# Size modes are grouped by the raw category and website values, before lowercasing.
RAW_CATEGORY_SITE_KEY = ["raw_category", "raw_website"]
RAW_CATEGORY_SITE_SCHEMA = "raw_category string, raw_website string"
CANDIDATE_SCHEMA = (
    f"{RAW_CATEGORY_SITE_SCHEMA}, listing_id bigint, brand string, model string, processor string, ram double, "
    f"storage double, price {MONEY_TYPE}, website string, category string, scraping_date string, promotion string"
)


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Update ``cleaned/`` as raw listings are appended, including late-arriving and cheaper offers.

    Without ``every``, the available listings are processed in roughly ``batches`` micro-batches.
    """
    job = StreamJob(spark, "clean_listings", output_dir, every)
    table = CleanedTable(job.ledger)
    job.run(
        replay_table(
            spark, data_dir, "raw_listings", 1 if every else batches, job.ledger.root
        ),
        table.add,
    )
    return cast_decimals_to_double(table.read())


class CleanedTable:
    """Cleaned offers and the state needed to update them: running size counts and listings before imputation.

    A batch usually upserts only new or cheaper offers. If it changes a mode of a (category, website) group,
    previously imputed sizes change too, so the group's offers are recomputed from all its listings.
    """

    def __init__(self, ledger: Ledger):
        self._spark = ledger.spark
        schema = f"listing_id bigint, {CLEANED_SCHEMA}"
        self._offers = KeyedTable(
            ledger,
            "cleaned",
            schema,
            lookup=["scraping_date"],
            key=OFFER_KEY,
            marks_new=True,
        )
        self._candidates = AppendTable(
            ledger, "candidates", CANDIDATE_SCHEMA, lookup=CATEGORY_SITE_KEY
        )
        self._quarantine = AppendTable(
            ledger, "quarantine", f"listing_id bigint, reason string, {RECORD_SCHEMA}"
        )
        self._counts = KeyedTable(
            ledger,
            "size_counts",
            f"{RAW_CATEGORY_SITE_SCHEMA}, field_name string, gb double, n bigint",
            key=RAW_CATEGORY_SITE_KEY,
        )

    def read(self) -> DataFrame:
        """Return the cleaned offers as of the last committed batch."""
        return self._offers.read()

    def quarantine(self) -> DataFrame:
        """Return the currently rejected listings, excluding those that only lacked a size that can now be imputed."""
        modes = cleaning.compute_size_modes(self._counts.read(), RAW_CATEGORY_SITE_KEY)
        quarantined = join_summary(
            _with_raw_category_site(self._quarantine.read()),
            modes,
            RAW_CATEGORY_SITE_KEY,
            "left",
        )
        return cleaning.rejected(
            quarantined.withColumn("reason", cleaning.rejection_reason()), "listing_id"
        )

    def add(self, commit: str, batch: DataFrame) -> None:
        """Process a micro-batch of raw listings as part of a commit."""
        listings = _with_raw_category_site(batch)
        batch_counts = cleaning.count_size_spellings(
            listings, RAW_CATEGORY_SITE_KEY
        ).drop("spelling")
        counts = materialize(
            cleaning.size_counts(
                batch_counts.unionByName(self._counts.read()), RAW_CATEGORY_SITE_KEY
            )
        )
        modes = materialize(self._modes_with_changes(counts))
        validated = skew_aware_join(
            listings, modes, RAW_CATEGORY_SITE_KEY, "left"
        ).withColumn("reason", cleaning.rejection_reason())
        is_candidate = F.col("reason").isNull() | (F.col("reason") == cleaning.NO_SIZE)
        changed_groups = modes.filter("has_changed").select(
            *[F.lower(f"raw_{name}").alias(name) for name in CATEGORY_SITE_KEY]
        )
        *_, can_skip_recompute = run_concurrently(
            self._spark,
            lambda: self._counts.replace(commit, counts),
            lambda: self._candidates.append(
                commit, cleaning.normalize(validated, is_candidate)
            ),
            lambda: self._quarantine.append(
                commit, cleaning.rejected(validated, "listing_id")
            ),
            lambda: not self._offers.exists() or changed_groups.isEmpty(),
        )
        new_candidates = self._candidates.read_delivery(commit)
        if can_skip_recompute:
            self._offers.upsert(commit, self._improvements(new_candidates, modes))
        else:
            changed_groups = materialize(changed_groups)
            incremental_updates = self._improvements(
                skew_aware_join(
                    new_candidates, changed_groups, CATEGORY_SITE_KEY, "left_anti"
                ),
                modes,
            )
            self._offers.upsert(
                commit,
                incremental_updates.unionByName(
                    self._chosen_again(changed_groups, new_candidates, modes)
                ),
            )

    def _modes_with_changes(self, counts: DataFrame) -> DataFrame:
        modes_struct = F.struct(*cleaning.MODE_COLUMNS)
        previous_modes = cleaning.compute_size_modes(
            self._counts.read(), RAW_CATEGORY_SITE_KEY
        ).select(*RAW_CATEGORY_SITE_KEY, modes_struct.alias("before"))
        modes = cleaning.compute_size_modes(counts, RAW_CATEGORY_SITE_KEY).join(
            previous_modes, RAW_CATEGORY_SITE_KEY, "left"
        )
        return modes.withColumn(
            "has_changed", ~modes_struct.eqNullSafe(F.col("before"))
        ).drop("before")

    def _improvements(self, new_candidates: DataFrame, modes: DataFrame) -> DataFrame:
        """Return the batch's offers that are new or outrank the stored offer. Only dates in the batch are read."""
        offers = _filled(new_candidates, modes)
        is_new = F.col("stored").isNull()
        sort_key = F.struct("price", "listing_id")
        stored_offers = self._offers.read_keys(offers)
        return (
            cleaning.select_cheapest_offers(offers, "listing_id")
            .join(
                stored_offers.select(*OFFER_KEY, sort_key.alias("stored")),
                list(OFFER_KEY),
                "left",
            )
            .filter(is_new | (sort_key < F.col("stored")))
            .select(
                "listing_id",
                *RECORD_COLUMNS,
                F.lit(False).alias("is_removed"),
                is_new.alias("is_new"),
            )
        )

    def _chosen_again(
        self, changed_groups: DataFrame, new_candidates: DataFrame, modes: DataFrame
    ) -> DataFrame:
        """Recompute the changed groups' offers with the new modes and return the inserts, updates and deletes."""
        candidates = skew_aware_join(
            self._candidates.read(near=changed_groups).unionByName(new_candidates),
            changed_groups,
            CATEGORY_SITE_KEY,
            "left_semi",
        )
        stored_offers = skew_aware_join(
            self.read(), changed_groups, CATEGORY_SITE_KEY, "left_semi"
        ).selectExpr(*OFFER_KEY, "listing_id AS stored_id")
        return (
            cleaning.select_cheapest_offers(_filled(candidates, modes), "listing_id")
            .join(stored_offers, list(OFFER_KEY), "full")
            .filter("NOT listing_id <=> stored_id")
            .selectExpr(
                "listing_id",
                *RECORD_COLUMNS,
                "listing_id IS NULL AS is_removed",
                "stored_id IS NULL AS is_new",
            )
        )


def _with_raw_category_site(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {f"raw_{name}": F.col(name) for name in CATEGORY_SITE_KEY}
    )


def _filled(candidates: DataFrame, modes: DataFrame) -> DataFrame:
    imputed = cleaning.impute_sizes(
        skew_aware_join(candidates, modes, RAW_CATEGORY_SITE_KEY).filter(
            ~cleaning.lacks_size_modes()
        )
    )
    return imputed.select("listing_id", *RECORD_COLUMNS)
