"""Readable quality rules learned from labelled statistics, with built-in expressions only.

Learning is sequential covering as in Cohen, "Fast Effective Rule Induction" (1995). A rule is grown on two thirds
of the labelled documents and pruned on the others; what it covers is then set aside for the next. Every step is one
aggregation over all labelled rows, and only its histogram of fixed size comes back.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricelens.llm.text_statistics import SIGNALS
from pricelens.sources.scratch import materialize

# The fixed rules that hold whatever is learned.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Thresholds are sought between bins that are each about a tenth wider than the one before.
_BINS_PER_DOUBLING = 8
_BIN_RESOLUTION = 1e-6


@dataclass(frozen=True)
class Condition:
    """A statistic is above a threshold, or at most that."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self) -> Column:
        """The condition as an expression, which is false for a null statistic."""
        value = F.col(self.statistic)
        return (
            value > self.threshold if self.is_above else value <= self.threshold
        ).eqNullSafe(True)

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """Conditions that together reject a document. As text it is a valid SQL condition."""

    conditions: tuple[Condition, ...] = ()

    def fires(self) -> Column:
        """Whether all conditions hold."""
        return reduce(
            and_, [condition.holds() for condition in self.conditions], F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    signals: Sequence[str] = SIGNALS,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rejecting rules from ``statistics`` and ``labels`` of ``doc_id`` and ``quality``.

    Learning stops at the first rule that newly covers fewer than ``min_support`` documents of quality 0, or whose
    newly covered documents are less than ``min_precision`` of that quality. Null labels and ids are ignored, and
    a document with both labels counts as good. Without examples of both kinds there are no rules. Among equally
    good thresholds, the one in the widest gap between values wins.
    """
    verdicts = (
        labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("is_bad")).dropna()
    )
    left = materialize(
        statistics.select("doc_id", *signals).join(verdicts, "doc_id").distinct()
    )
    for_pruning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while (
        len(rules) < max_rules
        and (
            grown := _grow_rule(left.filter(~for_pruning), signals, max_conditions)
        ).conditions
    ):
        rule, n_bad, n_good = _prune_rule(grown, left, for_pruning)
        if n_bad < min_support or n_bad < min_precision * (n_bad + n_good):
            break
        rules.append(rule)
        left = left.filter(~rule.fires())
    return rules


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """The decision list as one ``CASE`` expression: the text of the first rule that fires, or null."""
    no_rule = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(lambda case, rule: case.when(rule.fires(), str(rule)), rules, no_rule)


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed`` for the fixed rules, the learned ``rule`` that fires, and ``kept`` if neither objects.

    A null or empty text has too few words and fails. Earlier columns of the three names are replaced.
    """
    n_words = F.col("n_words")
    is_sound = (n_words >= MIN_WORDS) & (
        100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * n_words
    )
    base_failed = ~is_sound.eqNullSafe(True)
    rule = first_matching_rule(rules)
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & rule.isNull(), "rule": rule}
    )


def _grow_rule(
    examples: DataFrame, signals: Sequence[str], max_conditions: int
) -> Rule:
    """Add the most informative condition until no good document is covered or nothing is gained."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        histogram = _compute_signal_histograms(examples.filter(rule.fires()), signals)
        options = [
            option
            for signal, bins in groupby(histogram, key=lambda row: row.signal)
            for option in _iter_candidate_splits(signals[signal], list(bins))
        ]
        if not options:
            break
        _, condition, n_good = max(options, key=lambda option: option[0])
        rule = Rule((*rule.conditions, condition))
        if not n_good:
            break
    return rule


def _compute_signal_histograms(
    examples: DataFrame, signals: Sequence[str]
) -> list[Row]:
    """For each signal and bin, in order: the least and greatest value, and the numbers of bad and good documents."""
    values = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in signals])
    ).alias("signal", "value")
    bin_number = F.floor(
        F.asinh(F.col("value") / _BIN_RESOLUTION) * _BINS_PER_DOUBLING / math.log(2)
    )
    bins = (
        examples.select("is_bad", values)
        .dropna()
        .groupBy("signal", bin_number.alias("bin"))
    )
    counts = bins.agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.count_if("is_bad").alias("n_bad"),
        F.count_if(~F.col("is_bad")).alias("n_good"),
    )
    return sorted(counts.collect())


def _iter_candidate_splits(
    statistic: str, bins: list[Row]
) -> Iterator[tuple[tuple[float, float], Condition, int]]:
    """Each useful cut between bins: its information gain and margin, its condition, and the good documents left."""
    all_bad = sum(row.n_bad for row in bins)
    all_good = sum(row.n_good for row in bins)
    bad_below = good_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.n_bad
        good_below = good_below + lower.n_good
        margin = (upper.least - lower.greatest) / (bins[-1].greatest - bins[0].least)
        sides = {
            False: (bad_below, good_below),
            True: (all_bad - bad_below, all_good - good_below),
        }
        for is_above, (n_bad, n_good) in sides.items():
            if n_bad * all_good > n_good * all_bad:
                gain = n_bad * math.log2(
                    n_bad / (n_bad + n_good) * (all_bad + all_good) / all_bad
                )
                threshold = _round_between(lower.greatest, upper.least)
                yield (gain, margin), Condition(statistic, is_above, threshold), n_good


def _round_between(low: float, high: float) -> float:
    """The number with the fewest digits in the middle half between two others."""
    middle = (low + high) / 2
    leeway = (high - low) / 4
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(number for number in rounded if abs(number - middle) <= leeway)


def _prune_rule(
    rule: Rule, examples: DataFrame, for_pruning: Column
) -> tuple[Rule, int, int]:
    """The shortest start of the rule that does best on the pruning set, and all bad and good documents it covers."""
    starts = [
        Rule(rule.conditions[: length + 1]) for length in range(len(rule.conditions))
    ]
    covered = F.array(*[F.count_if(start.fires()) for start in starts])
    found = {
        (row[0], row[1]): row[2]
        for row in examples.groupBy(for_pruning, "is_bad").agg(covered).collect()
    }
    bad, good, grown_bad, grown_good = (
        found.get((is_pruning, is_bad), [0] * len(starts))
        for is_pruning in (True, False)
        for is_bad in (True, False)
    )
    best = max(
        range(len(starts)), key=lambda at: (bad[at] + 1) / (bad[at] + good[at] + 2)
    )
    return starts[best], bad[best] + grown_bad[best], good[best] + grown_good[best]
