"""Bootstrap confidence intervals for the mean price, for groups of any size.

Sampling n of a group's n prices with replacement is a multinomial draw over its distinct prices, so
the cost scales with the number of distinct prices rather than rows. Sampling has two stages: first the
number of draws per shard of the group's prices, then the prices within each shard. All shards derive the
first stage from the group's seed, so they can run in separate tasks and still form valid resamples.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.exact import cents, mean_price
from pricelens.operators.joins import join_summary
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import repartition_if_small

NUM_RESAMPLES = 1000
TAIL_PROBABILITY = 0.025
PRICES_PER_SHARD = 1000

# Up to this many rows per distinct price, sampling rows directly is faster than a multinomial draw.
ROWS_PER_PRICE_SAMPLING_THRESHOLD = 8


def bootstrap_mean_intervals(
    counts: DataFrame, keys: Sequence[str], num_resamples: int = NUM_RESAMPLES
) -> DataFrame:
    """Return ``n``, ``mean_price`` and a deterministic 95% CI (``ci_low``, ``ci_high``) per group of price counts."""
    shard_counts = counts.groupBy(*keys).agg(
        F.ceil(F.count("*") / PRICES_PER_SHARD).alias("n_shards")
    )
    shards = materialize(
        join_summary(counts, shard_counts, keys)
        .groupBy(*keys, F.pmod(F.xxhash64("price"), "n_shards").alias("shard"))
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("price") * F.col("n")).alias("total"),
            F.sort_array(
                F.collect_list(F.struct(cents(F.col("price")).alias("cents"), "n"))
            ).alias("prices"),
        )
    )
    layouts = shards.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("layout")
    )
    resampled = join_summary(repartition_if_small(shards), layouts, keys).withColumn(
        "sums", _resampled_sums(F.xxhash64(*keys), num_resamples)
    )
    ordered_shard_sums = F.sort_array(F.collect_list(F.struct("shard", "sums")))["sums"]
    resample_totals = F.aggregate(
        ordered_shard_sums,
        F.array_repeat(F.lit(0.0), num_resamples),
        lambda acc, sums: F.zip_with(acc, sums, lambda left, right: left + right),
    )
    groups = resampled.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sort_array(resample_totals).alias("sums"),
    )
    n = F.col("n")
    sums = F.col("sums")
    tail_index = int(num_resamples * TAIL_PROBABILITY)
    return groups.select(
        *keys,
        n,
        mean_price(F.col("total"), n).alias("mean_price"),
        (sums[tail_index] / (n * 100)).alias("ci_low"),
        (sums[num_resamples - 1 - tail_index] / (n * 100)).alias("ci_high"),
    )


def _resampled_sums(seed: Column, num_resamples: int) -> Column:
    """Return, for each resample, the sum in cents of the prices sampled from one shard."""

    def sample_shard(
        group_seed: int,
        shard: int,
        shard_sizes: np.ndarray,
        prices: np.ndarray,
        weights: np.ndarray,
    ):
        group_seed = group_seed % 2**64
        n = shard_sizes.sum()
        n_draws = np.random.default_rng([group_seed, 0]).multinomial(
            n, shard_sizes / n, size=num_resamples
        )[:, shard]
        rng = np.random.default_rng([group_seed, shard + 1])
        if weights.sum() > ROWS_PER_PRICE_SAMPLING_THRESHOLD * len(weights):
            return np.einsum(
                "rp,p->r",
                rng.multinomial(n_draws, weights / weights.sum()),
                prices.astype(float),
            )
        row_prices = np.repeat(prices, weights)
        samples = row_prices.take(
            rng.integers(
                len(row_prices), size=(num_resamples, n_draws.max()), dtype=np.uint16
            )
        )
        return samples.sum(
            axis=1, where=np.arange(n_draws.max()) < n_draws[:, None]
        ).astype(float)

    @F.arrow_udf("array<double>")
    def resample(
        seeds: pa.Array,
        shards: pa.Array,
        sizes: pa.Array,
        prices: pa.Array,
        weights: pa.Array,
    ) -> pa.Array:
        arrays = (
            column.to_numpy(zero_copy_only=False) for column in (sizes, prices, weights)
        )
        return pa.array(
            list(map(sample_shard, seeds.to_pylist(), shards.to_pylist(), *arrays)),
            pa.list_(pa.float64()),
        )

    shard_index = F.array_position("layout.shard", F.col("shard")) - 1
    return resample(seed, shard_index, "layout.n", "prices.cents", "prices.n")
