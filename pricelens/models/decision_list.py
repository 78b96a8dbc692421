"""A cross-validated decision list that labels each row using its highest-confidence matching rule.

The model is a table of label counts per feature key, so it is trained by aggregation, applied by joins, and scales
with the vocabulary without having to fit on one machine. All folds are trained in the same pass.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import join_summary, skew_aware_join
from pricelens.session import run_concurrently
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import stored_bytes

NUM_FOLDS = 5

_FOLD_COLUMNS = [f"fold_{fold}" for fold in range(NUM_FOLDS)]


def predict_out_of_fold(
    df: DataFrame, id_column: str, feature_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each row's id, ``label`` and a ``prediction`` based only on labelled rows in other folds.

    A feature set is a combination of columns and applies where none of them is null. Rows with identical
    features share a fold to prevent label leakage between duplicates. A row with no matching rule falls
    back to the most frequent label among all other rows.
    """
    feature_columns = sorted(
        {name for feature_set in feature_sets for name in feature_set}
    )
    fold = F.pmod(F.xxhash64(*feature_columns), F.lit(NUM_FOLDS)).cast("int")
    examples = materialize(
        df.select(id_column, "label", fold.alias("fold"), *feature_columns)
    )

    # Group feature sets by their first column and score each group once per combination of values. Rows are joined
    # only to the result, so a high-cardinality column shuffles them once, however many feature sets it is in.
    feature_groups = {
        f"combination_{first_column}": F.array(
            *[
                _hash_feature_set(set_index, feature_set)
                for set_index, feature_set in enumerate(feature_sets)
                if feature_set[0] == first_column
            ]
        )
        for first_column, *_ in feature_sets
    }
    rule_tables = run_concurrently(
        df.sparkSession,
        *[
            partial(_select_best_rules, examples, keys)
            for keys in feature_groups.values()
        ],
    )
    keyed = examples.select(
        id_column,
        "label",
        "fold",
        *[F.xxhash64(feature_groups[name]).alias(name) for name in feature_groups],
    )
    scored = keyed.withColumn("rule", F.lit(None))
    for name, table in sorted(
        zip(feature_groups, rule_tables), key=lambda item: stored_bytes(item[1])
    ):
        scored = skew_aware_join(
            scored, table.toDF(name, "rules"), [name], "left", keys_from=keyed
        )
        scored = scored.withColumn(
            "rule", F.greatest("rule", F.get("rules", "fold"))
        ).drop(name, "rules")
    prediction = F.coalesce("rule.prediction", _leave_one_out_mode(examples))
    return scored.select(id_column, "label", prediction.alias("prediction"))


def _leave_one_out_mode(df: DataFrame) -> Column:
    """Return the most frequent label, excluding the current row from the counts. Only the top two can qualify."""
    top_labels = (
        df.dropna(subset="label")
        .groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(2)
    )
    candidates = [
        F.struct(F.col("label").eqNullSafe(label).cast("int") - n, F.lit(label))
        for label, n in top_labels
    ]
    return (
        F.array_min(
            F.array(
                *[F.when(candidate.col1 < 0, candidate) for candidate in candidates]
            )
        ).col2
        if top_labels
        else F.lit(None)
    )


def _hash_feature_set(set_index: int, columns: Sequence[str]) -> Column:
    all_non_null = reduce(and_, [F.col(name).isNotNull() for name in columns])
    return F.when(all_non_null, F.xxhash64(F.lit(set_index), *columns))


def _select_best_rules(evidence: DataFrame, clue_keys: Column) -> DataFrame:
    """Return each observed ``combination`` of feature keys with its highest-confidence ``rules``, one per fold."""
    out_of_fold_counts = [
        F.count_if(F.col("fold") != fold).alias(name)
        for fold, name in enumerate(_FOLD_COLUMNS)
    ]
    counts = materialize(
        evidence.groupBy(clue_keys.alias("clues"), "label").agg(*out_of_fold_counts)
    )
    feature_key = F.explode(F.array_compact("clues")).alias("clue")
    combinations = (
        counts.select("clues")
        .distinct()
        .select(F.xxhash64("clues").alias("combination"), feature_key)
    )
    candidate_rules = join_summary(
        combinations,
        _build_fold_rules(counts.select(feature_key, "label", *_FOLD_COLUMNS)),
        ["clue"],
    )
    return materialize(
        candidate_rules.groupBy("combination").agg(
            F.array(*map(F.max, _FOLD_COLUMNS)).alias("rules")
        )
    )


def _build_fold_rules(counts: DataFrame) -> DataFrame:
    """Build a rule per feature key and fold column: the most frequent label in the other folds and its confidence.

    Repartitioning before the final aggregation shuffles each key's few counts, which are smaller than partial rules.
    """
    return (
        counts.dropna(subset="label")
        .groupBy("clue", "label")
        .agg(*[F.sum(name).alias(name) for name in _FOLD_COLUMNS])
        .repartition("clue")
        .groupBy("clue")
        .agg(*[_build_rule(F.col(name)).alias(name) for name in _FOLD_COLUMNS])
    )


def _build_rule(label_count: Column) -> Column:
    top_count = F.max(label_count)
    total = F.sum(label_count)
    top_label = F.min_by("label", F.struct(-label_count, "label"))
    # Lower bound of the Wilson score interval at z = 1: the top label's proportion, discounted for uncertainty.
    confidence = (
        top_count
        + 0.5
        - F.sqrt(F.try_divide(top_count, total) * (total - top_count) + 0.25)
    ) / (total + 1)
    return F.when(
        total > 0,
        F.struct(confidence.alias("confidence"), top_label.alias("prediction")),
    )
