import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens.llm.mixing import (
    MixtureConfig,
    mix_documents,
    build_mixing_schedule,
    compute_source_weights,
)
from tests.by_hand import group_by
from tests.compare import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs

SOURCE_TOTALS = {"web": 9000, "books": 900, None: 100}
SCHEMA = "doc_id bigint, source string, text string"


def weights(spark, totals=SOURCE_TOTALS, **kwargs):
    sources = spark.createDataFrame(
        list(totals.items()), "source string, source_tokens bigint"
    )
    return rows(compute_source_weights(sources, MixtureConfig(**kwargs)))


@pytest.fixture
def docs(spark):
    sources = [
        source for source, total in SOURCE_TOTALS.items() for _ in range(total // 5)
    ]
    return spark.createDataFrame(
        [(i, source, "a " * (1 + i % 9)) for i, source in enumerate(sources)], SCHEMA
    )


def test_bisection_meets_the_entropy_target(spark):
    result = weights(spark, target_entropy=0.7, max_epochs=100)
    assert -sum(
        row["weight"] * math.log(row["weight"], 3) for row in result
    ) == pytest.approx(0.7, abs=1e-6)
    raw_weights = [row["source_tokens"] ** row["exponent"] for row in result]
    assert [row["weight"] for row in result] == pytest.approx(
        [value / sum(raw_weights) for value in raw_weights]
    )


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    result = weights(spark, target_entropy=1, max_epochs=3, budget_share=1)
    assert (
        2.9999
        < max(row["weight"] * 10_000 / row["source_tokens"] for row in result)
        <= 3
    )


@pytest.mark.parametrize("totals", [{"a": 5}, {"a": 5, "b": 5}])
def test_balanced_corpus_is_not_reweighted(spark, totals):
    assert {row["exponent"] for row in weights(spark, totals)} == {1}


def test_each_source_fills_its_quota_epoch_by_epoch(docs):
    schedule = build_mixing_schedule(docs, MixtureConfig(blocks=8))
    assert_no_python_udfs(schedule)
    n_docs = Counter(values(docs, "source"))
    for (source,), samples in group_by(rows(schedule), "source").items():
        samples.sort(key=lambda row: row["position"])
        used_tokens = 0
        for i, row in enumerate(samples):
            assert (
                row["position"] == pytest.approx(used_tokens / row["quota"])
                and row["epoch"] == i // n_docs[source]
            )
            used_tokens += row["n_tokens"]
        assert (
            used_tokens - samples[-1]["n_tokens"] < samples[0]["quota"] <= used_tokens
        )
        orders = [
            tuple(row["doc_id"] for row in epoch)
            for epoch in group_by(samples, "epoch").values()
        ]
        assert len(set(orders)) == len(orders) <= 4 and all(
            len(set(order)) == len(order) for order in orders
        )


def test_mixing_matches_schedule_regardless_of_partitioning_and_extra_columns(docs):
    wide_df = docs.repartition(3).withColumns(
        {name: F.lit(name) for name in ("epoch", "block", "row", "origin")}
    )
    mixed_df = mix_documents(wide_df)
    assert_no_python_udfs(mixed_df)
    assert mixed_df.columns == wide_df.columns and set(
        values(mixed_df, "epoch", "row")
    ) == {("epoch", "row")}
    assert values(mixed_df, "doc_id") == values(build_mixing_schedule(docs), "doc_id")
    assert values(mixed_df, "doc_id") != values(
        build_mixing_schedule(docs, MixtureConfig(seed=1)), "doc_id"
    )


def test_full_budget_samples_each_non_blank_row_once(spark):
    data = [
        *[(i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        *[(9, None, "twice")] * 2,
        (None, None, "no id"),
    ]
    mixed_df = mix_documents(
        spark.createDataFrame(data, SCHEMA), MixtureConfig(budget_share=1)
    )
    assert values(mixed_df, "doc_id") == [None, 3, 4, 5, 6, 9, 9]


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget_share=5, max_epochs=4)
