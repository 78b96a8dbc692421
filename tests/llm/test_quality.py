import re
import zlib
from collections import Counter
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from pricelens.llm.quality_classifier import train_quality_model, score_quality
from pricelens.llm.quality_rules import apply_rules, first_matching_rule, learn_rules
from pricelens.llm.queries import quality_scores, quality_verdicts
from pricelens.llm.text_statistics import compute_text_statistics
from tests.compare import rows, values
from tests.llm.conftest import write_tables
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, by_id, documents
from tests.tables import read_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    lines = [line for line in text.split("\n") if line.encode().split()]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


def read_quality_labels(data_dir):
    return {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}


def test_text_statistics_match_reference_implementation(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "x " * 50_000]
    texts += [
        "".join(rng.choices(["a ", "b ", "A#\n", " \n"], [9, 5, 2, 1], k=size))
        for size in range(150)
    ]
    stats_df = compute_text_statistics(
        documents(spark, texts).withColumn("words", F.lit(0))
    )
    assert_no_python_udfs(apply_rules(stats_df, []))
    stats_by_id = by_id(stats_df)
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= stats_by_id[doc_id].items()


def test_learns_ground_truth_rules_despite_label_noise(spark):
    rng = Random(1)
    points = [
        (i, rng.uniform(1, 9), rng.uniform(1, 9), rng.uniform(1, 9))
        for i in range(6000)
    ]
    is_bad = [a < 2 or (b > 5 and c < 4) for _, a, b, c in points]
    labels_df = spark.createDataFrame(
        [(i, int(is_bad[i] == (i % 50 == 0))) for i in range(4000)], LABEL_SCHEMA
    )
    stats_df = spark.createDataFrame(
        points, "doc_id bigint, a double, b double, c double"
    )
    rules = learn_rules(stats_df, labels_df, ["a", "b", "c"])
    assert [
        {condition.statistic for condition in rule.conditions} for rule in rules[:2]
    ] in (
        [{"a"}, {"b", "c"}],
        [{"b", "c"}, {"a"}],
    )
    predicate = F.expr(" OR ".join(map(str, rules)))
    held_out = rows(
        stats_df.filter("doc_id >= 4000").withColumns(
            {"rule": first_matching_rule(rules), "fires": predicate}
        )
    )
    assert all(row["fires"] == (row["rule"] is not None) for row in held_out)
    assert mean(row["fires"] == is_bad[row["doc_id"]] for row in held_out) > 0.97


def test_verdicts_reject_low_quality_and_keep_high_quality_documents(spark, sample_dir):
    verdicts = by_id(quality_verdicts(spark, sample_dir))
    labels = read_quality_labels(sample_dir)
    for doc in read_rows(sample_dir, "documents"):
        row = verdicts[doc["doc_id"]]
        counts = reference_counts(doc["text"])
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and row["rule"] is None)
    outcomes = [
        (verdicts[doc_id]["kept"], label)
        for doc_id, label in labels.items()
        if not verdicts[doc_id]["base_failed"]
    ]
    assert mean(is_kept for is_kept, label in outcomes if label) > 0.99
    assert mean(is_kept for is_kept, label in outcomes if not label) < 0.15


def test_learns_prior_and_classes_from_positive_and_unlabeled_data(spark):
    rng = Random(1)
    points = [
        (i, rng.gauss(50, 3) * (1 if i % 10 < 6 else rng.choice([0.6, 1.5])))
        for i in range(5000)
    ]
    stats_df = spark.createDataFrame(points, "doc_id bigint, size double")
    model = train_quality_model(
        stats_df, stats_df.filter("doc_id % 10 < 6 AND doc_id < 2000"), ["size"]
    )
    assert model.prior == pytest.approx(0.6, abs=0.03)
    scored = rows(score_quality(stats_df.filter("doc_id >= 2000"), model))
    assert (
        mean((row["score"] >= 0.5) == (row["doc_id"] % 10 < 6) for row in scored) > 0.98
    )


def test_scores_generalize_to_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = by_id(quality_scores(spark, sample_dir))
    labels = read_quality_labels(sample_dir)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    held_out = [
        (scores[doc_id]["predicted"], label)
        for doc_id, label in labels.items()
        if scores[doc_id]["held_out"]
    ]
    assert mean(predicted for predicted, label in held_out if label) > 0.93
    assert mean(predicted for predicted, label in held_out if not label) < 0.15

    flipped_labels = [
        (doc_id, label ^ scores[doc_id]["held_out"]) for doc_id, label in labels.items()
    ]
    flipped_dir = write_tables(
        spark,
        tmp_path,
        documents=read_rows(sample_dir, "documents"),
        labels=flipped_labels,
    )
    for doc_id, row in by_id(quality_scores(spark, flipped_dir)).items():
        assert row["score"] == pytest.approx(scores[doc_id]["score"], abs=1e-6)


@pytest.mark.parametrize("labels", [[], [(4, 1), (4, 1), (4, 0), (5, None), (None, 1)]])
def test_classifier_and_rules_handle_edge_case_rows(spark, labels):
    docs = spark.createDataFrame(
        [*enumerate(EDGE_CASE_TEXTS[:-1]), (4, "one"), (None, "no id")],
        "doc_id int, text string",
    )
    stats_df = compute_text_statistics(docs).withColumns(
        {name: F.lit("?") for name in ("score", "kept", "logs", "is_bad")}
    )
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    scores = values(
        score_quality(
            stats_df, train_quality_model(stats_df, labels_df.filter("quality = 1"))
        ),
        "score",
    )
    assert len(scores) == 8 and all(
        0 <= score <= 1 if labels else score == 0.5 for score in scores
    )
    assert learn_rules(stats_df, labels_df) == []
    assert values(apply_rules(stats_df, []), "kept") == [False] * 7 + [True]
