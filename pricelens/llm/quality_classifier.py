"""Score document quality with positive-unlabelled (PU) learning, using trusted documents as the only labelled examples.

The model is a logistic regression on how far each text statistic falls outside the typical range of trusted documents.
It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). The positive class prior is the best-bin estimate of Garg et al., "Mixture Proportion Estimation and PU
Learning" (2021). There is no sampling: each step makes one full pass and collects only sums to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text_statistics import SIGNALS
from pricelens.sources.scratch import materialize

# Z-score thresholds relative to trusted documents. A feature ramps from 0 at its threshold to 1 at twice that value.
DISTANCES = (-6.0, -3.0, 3.0, 6.0)

_SCORE_BINS = 200
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class FeatureScaler:
    """Signal names, with the mean and standard deviation of each log-transformed signal over trusted documents."""

    signals: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    @property
    def size(self) -> int:
        """The number of features, including the leading intercept term."""
        return 1 + len(self.signals) * len(DISTANCES)

    def of(self, log_signals: pa.ListArray) -> np.ndarray:
        """Build a feature matrix with one row per list of log-transformed signals."""
        z_scores = (
            log_signals.flatten().to_numpy().reshape(-1, len(self.signals)) - self.means
        ) / self.deviations
        return np.column_stack(
            [
                np.ones(len(log_signals)),
                *[np.clip(z_scores / threshold - 1, 0, 1) for threshold in DISTANCES],
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted feature weights and the estimated positive class prior used to fit them."""

    features: FeatureScaler
    weights: np.ndarray
    prior: float


class _LossStatistics(NamedTuple):
    """Per-class means used to compute the logistic losses and their derivatives."""

    loss_as_bad: float
    features: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


def train_quality_model(
    stats_df: DataFrame,
    trusted_df: DataFrame,
    signals: Sequence[str] = SIGNALS,
    shrinkage: float = 1.5,
) -> QualityModel:
    """Fit the model, treating all of ``stats_df`` as unlabelled and rows whose id is in ``trusted_df`` as positive.

    ``shrinkage`` is the ridge penalty, in units of trusted documents. Duplicate and null ids in ``trusted_df`` have no
    effect, and null signals are treated as 0. With no trusted rows, training is skipped and every score is 0.5.
    """
    labels_df = (
        trusted_df.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    )
    train_df = stats_df.select(
        "doc_id", _log_transform_signals(signals).alias("logs")
    ).join(labels_df, "doc_id", "left")
    train_df = materialize(train_df.drop("doc_id").fillna(False))
    n_rows, n_trusted, scaler = _compute_feature_stats(train_df, signals)
    if not n_trusted:
        return QualityModel(scaler, np.zeros(scaler.size), 0.5)
    # Using the trusted fraction as the prior reduces the risk to that of a trusted-vs-rest classifier.
    ranking_model = _fit_model(
        train_df, scaler, n_trusted / n_rows, shrinkage / n_trusted
    )
    return _fit_model(
        train_df,
        scaler,
        _estimate_prior(train_df, ranking_model),
        shrinkage / n_trusted,
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite the ``score`` column with a quality score from 0 to 1, where higher is better."""
    return stats_df.withColumn(
        "score", _predict_score(_log_transform_signals(model.features.signals), model)
    )


def _log_transform_signals(signals: Sequence[str]) -> Column:
    return F.array(*[F.coalesce(F.log1p(name), F.lit(0.0)) for name in signals])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _predict_score(log_signals: Column, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(model.features.of(batch) @ model.weights).round(9))

    return score(log_signals)


def _compute_feature_stats(
    train_df: DataFrame, signals: Sequence[str]
) -> tuple[int, int, FeatureScaler]:
    """Return the total row count, the trusted row count and the fitted scaler.

    Each standard deviation is floored at a tenth of the standard deviation over all rows.
    """
    signal_cols = [F.col("logs")[i] for i in range(len(signals))]
    trusted_cols = [F.when(F.col("is_trusted"), col) for col in signal_cols]
    means = [F.coalesce(F.avg(col), F.lit(0.0)) for col in trusted_cols]
    min_stddevs = [
        F.greatest(F.stddev_pop(col) / 10, F.lit(1e-6)) for col in signal_cols
    ]
    stddevs = [
        F.greatest(F.stddev_pop(col), min_stddev)
        for col, min_stddev in zip(trusted_cols, min_stddevs)
    ]
    row = train_df.agg(
        F.count("*"), F.count_if("is_trusted"), F.array(*means), F.array(*stddevs)
    ).first()
    return (
        row[0],
        row[1],
        FeatureScaler(tuple(signals), np.array(row[2]), np.array(row[3])),
    )


def _estimate_prior(train_df: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the positive class prior with best-bin estimation.

    Nearly all rows above a high score threshold are positive, so the prior is the fraction of all rows above it divided
    by the fraction of trusted rows above it. The chosen threshold minimises this ratio's upper confidence bound.
    """
    bins = train_df.groupBy(
        F.round(_predict_score(F.col("logs"), ranking_model) * _SCORE_BINS).alias("bin")
    )
    counts = sorted(
        bins.agg(F.count("*"), F.count_if("is_trusted")).collect(), reverse=True
    )
    cumulative_counts = np.cumsum([row[1:] for row in counts], axis=0)
    confidence_margin = np.sqrt(math.log(40) / (2 * cumulative_counts[-1])).sum()
    overall_fraction, trusted_fraction = (
        cumulative_counts[cumulative_counts[:, 1] > 0] / cumulative_counts[-1]
    ).T
    best_bin = np.argmin((overall_fraction + confidence_margin) / trusted_fraction)
    return min(float(overall_fraction[best_bin] / trusted_fraction[best_bin]), 1.0)


def _fit_model(
    train_df: DataFrame, scaler: FeatureScaler, prior: float, ridge: float
) -> QualityModel:
    """Fit the weights using Newton's method with step halving. With logistic loss the risk is convex in the weights."""
    penalty = ridge * np.diag([0.01, *[1] * (scaler.size - 1)])
    weights = np.zeros(scaler.size)
    step = np.zeros(scaler.size)
    best_risk = math.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        risk, next_step = _compute_risk_and_step(
            *_aggregate_loss_statistics(train_df, scaler, candidate),
            candidate,
            prior,
            penalty
        )
        improvement = best_risk - risk
        if improvement > 0:
            weights = candidate
            step = next_step
            best_risk = risk
        else:
            step = step / 2
        if abs(improvement) < _TOLERANCE:
            break
    return QualityModel(scaler, weights, prior)


def _compute_risk_and_step(
    unlabelled: _LossStatistics,
    trusted: _LossStatistics,
    weights: np.ndarray,
    prior: float,
    penalty: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the next Newton step.

    The negative-class risk is the unlabelled risk minus the contribution of positives. It is clamped at zero, and
    the step only reduces it as far as zero.
    """
    pos_risk = (
        prior * (trusted.loss_as_bad - trusted.features @ weights)
        + weights @ penalty @ weights / 2
    )
    pos_gradient = prior * (trusted.gradient - trusted.features) + penalty @ weights
    neg_risk = unlabelled.loss_as_bad - prior * trusted.loss_as_bad
    neg_gradient = unlabelled.gradient - prior * trusted.gradient
    pos_step, neg_step = np.linalg.solve(
        unlabelled.curvature + penalty, np.column_stack([pos_gradient, neg_gradient])
    ).T
    neg_step_scale = np.clip(
        (neg_risk - neg_gradient @ pos_step) / max(neg_gradient @ neg_step, 1e-12), 0, 1
    )
    return pos_risk + max(neg_risk, 0), -(pos_step + neg_step_scale * neg_step)


def _aggregate_loss_statistics(
    train_df: DataFrame, scaler: FeatureScaler, weights: np.ndarray
) -> tuple[_LossStatistics, _LossStatistics]:
    """Aggregate loss statistics over all rows and over trusted rows in a single pass."""
    n_features = scaler.size

    def compute_sums(features: np.ndarray) -> np.ndarray:
        logits = features @ weights
        scores = _sigmoid(logits)
        loss = np.logaddexp(0, logits).sum()
        hessian = features.T * (scores * (1 - scores)) @ features
        return np.hstack(
            [
                len(features),
                loss,
                features.sum(axis=0),
                scores @ features,
                hessian.ravel(),
            ]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * (2 + 2 * n_features + n_features**2))
        for batch in batches:
            features = scaler.of(batch["logs"])
            sums += np.hstack(
                [
                    compute_sums(features),
                    compute_sums(
                        features[batch["is_trusted"].to_numpy(zero_copy_only=False)]
                    ),
                ]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    totals = (
        train_df.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value"))
        .collect()
    )
    class_sums = np.array([value for _, value in sorted(totals)]).reshape(2, -1)
    means = [
        np.split(values[1:] / values[0], [1, 1 + n_features, 1 + 2 * n_features])
        for values in class_sums
    ]
    return tuple(
        _LossStatistics(
            loss[0], features, gradient, hessian.reshape(n_features, n_features)
        )
        for loss, features, gradient, hessian in means
    )
