"""Temperature-based source mixing, using only built-in expressions.

A source's weight is its share of all tokens raised to an exponent, then normalised. Exponent 1 preserves the corpus
distribution, and exponent 0 weights all sources equally. The exponent is found by bisection. Each source then fills
its share of the token budget by iterating over its documents, reshuffled every epoch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.expressions import index_range, words
from pricelens.operators.joins import join_summary, skew_aware_join
from pricelens.sources.scratch import materialize

# One pass over the source totals evaluates every midpoint reachable in the next six bisection steps.
_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a data mixture.

    ``target_entropy`` is the target entropy of the weights, relative to uniform weights. The distribution is
    flattened just enough to reach it, but never so far that a source is read more than ``max_epochs`` times.
    ``budget_share`` is the token budget as a multiple of the total token count. Each source is hash-partitioned
    into ``blocks`` blocks, and no task handles more than a few blocks of one source.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 0.8
    blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be from 0 to 1.")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "budget_share must be above 0, and can't be met if it is above max_epochs."
            )


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``quota``. Expects one row per source with ``source_tokens`` > 0."""
    sources = materialize(sources)
    total_tokens = sources.agg(F.sum("source_tokens")).first()[0] or 0
    budget = total_tokens * config.budget_share
    exponent = _bisect_exponent(sources, budget, config) if total_tokens else 1.0
    raw_weight = F.pow("source_tokens", F.lit(exponent))
    weight = raw_weight / F.lit(sources.agg(F.sum(raw_weight)).first()[0])
    quota = F.round(weight * budget).cast("bigint")
    return materialize(
        sources.withColumns(
            {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
        )
    )


def build_mixing_schedule(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sample: ``doc_id``, ``source``, zero-based ``epoch``, ``n_tokens`` and ``position``.

    ``position`` is the fraction of the source's quota consumed before the sample, so reading in that order preserves
    the weights throughout. Rows also include the source's ``weight`` and ``quota`` and the ``exponent``. Sampling
    stops with the document that reaches the source's quota. ``token_count`` gives the number of tokens in a
    document, and defaults to its word count.

    Documents with no tokens, such as null texts, are never sampled. A null source is treated as a separate source.
    Rows within a source with the same or a null ``doc_id`` are sampled together. Other columns are ignored.
    """
    return _sample_within_quota(docs, config, token_count).select(
        "doc_id",
        "origin.source",
        "epoch",
        "n_tokens",
        (F.col("before") / F.col("quota")).alias("position"),
        "weight",
        "quota",
        "exponent",
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once for every time ``build_mixing_schedule`` samples it.

    Sort keys can be computed from the row itself, so only each source's last sampled key needs to be joined in.
    """
    samples = _sample_within_quota(docs, config, token_count)
    cutoffs = samples.groupBy("origin").agg(
        F.max(_sample_sort_key(config)).alias("last_draw")
    )
    rows = join_summary(
        _get_token_counts(docs, config, token_count, F.struct("*").alias("row")),
        cutoffs,
        ["origin"],
    )
    epochs = rows.filter("n_tokens > 0").withColumn(
        "epoch", F.explode(index_range(F.col("last_draw.epoch") + 1))
    )
    return epochs.filter(_sample_sort_key(config) <= F.col("last_draw")).select("row.*")


def _bisect_exponent(sources: DataFrame, budget: float, config: MixtureConfig) -> float:
    """Find the largest exponent meeting the entropy target or, failing that, the smallest within ``max_epochs``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        steps = 2**_BISECTIONS_PER_PASS
        metrics = _evaluate_exponents(
            sources,
            [low + (high - low) * step / steps for step in range(steps + 1)],
            budget,
        )
        if metrics[high].evenness >= config.target_entropy:
            return high
        for _ in range(_BISECTIONS_PER_PASS):
            middle = (low + high) / 2
            if (
                metrics[middle].evenness < config.target_entropy
                and metrics[middle].epochs <= config.max_epochs
            ):
                high = middle
            else:
                low = middle
    return low if metrics[low].epochs <= config.max_epochs else high


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float], budget: float
) -> dict:
    """Map each exponent to the normalised entropy of its weights and the maximum ``epochs`` over all sources."""
    tokens = F.col("source_tokens")
    raw_weight = F.pow(tokens, F.col("exponent"))
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    normalised_entropy = F.coalesce(
        F.try_divide(entropy, F.log(F.count("*"))), F.lit(1.0)
    )
    epochs = budget * F.max(raw_weight / tokens) / F.sum(raw_weight)
    by_exponent = sources.select(
        tokens, F.explode(F.lit(exponents)).alias("exponent")
    ).groupBy("exponent")
    return {
        row.exponent: row
        for row in by_exponent.agg(
            normalised_entropy.alias("evenness"), epochs.alias("epochs")
        ).collect()
    }


def _get_token_counts(
    docs: DataFrame,
    config: MixtureConfig,
    token_count: Column | None,
    *extra_columns: Column
) -> DataFrame:
    """Select each document's id, block and token count. The ``origin`` struct makes the source a null-safe join key."""
    return docs.select(
        "doc_id",
        F.struct("source").alias("origin"),
        F.pmod(F.xxhash64("doc_id"), F.lit(config.blocks)).alias("block"),
        (F.size(words("text")) if token_count is None else token_count)
        .cast("bigint")
        .alias("n_tokens"),
        *extra_columns,
    )


def _shuffle_sort_key(column_name: str, config: MixtureConfig) -> Column:
    """Build a sort key that permutes a column's values differently for each source and epoch."""
    return F.xxhash64(F.lit(config.seed), "origin", "epoch", column_name)


def _sample_sort_key(config: MixtureConfig) -> Column:
    """Build a key that orders a source's samples by epoch, then shuffled block, then shuffled document."""
    return F.struct(
        "epoch",
        _shuffle_sort_key("block", config).alias("block"),
        _shuffle_sort_key("doc_id", config).alias("doc"),
    )


def _sample_within_quota(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Sample up to each source's quota. ``before`` is the source's cumulative token count before each sample."""
    doc_tokens = materialize(_get_token_counts(docs, config, token_count)).filter(
        "n_tokens > 0"
    )
    blocks = materialize(
        doc_tokens.groupBy("origin", "block").agg(
            F.sum("n_tokens").alias("block_tokens")
        )
    )
    weights = compute_source_weights(
        blocks.groupBy("origin").agg(F.sum("block_tokens").alias("source_tokens")),
        config,
    )

    n_epochs = F.ceil(F.col("quota") / F.col("source_tokens")).cast("int")
    cumulative_tokens = F.sum("block_tokens").over(
        Window.partitionBy("origin").orderBy(
            "epoch", _shuffle_sort_key("block", config)
        )
    )
    sampled_blocks = (
        skew_aware_join(blocks, weights, ["origin"])
        .withColumn("epoch", F.explode(index_range(n_epochs)))
        .withColumn("before_block", cumulative_tokens - F.col("block_tokens"))
        .filter("before_block < quota")
    )
    reverse_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        _shuffle_sort_key("doc_id", config).desc()
    )
    tokens_before = (
        F.col("before_block")
        + F.col("block_tokens")
        - F.sum("n_tokens").over(reverse_window)
    )
    return (
        doc_tokens.join(sampled_blocks, ["origin", "block"])
        .withColumn("before", tokens_before)
        .filter("before < quota")
    )
