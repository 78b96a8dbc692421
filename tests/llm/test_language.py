import math
import re
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm import language
from pricelens.llm.language import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
    vectorize_texts,
)
from pricelens.llm.queries import document_languages
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents
from tests.tables import read_rows

EXAMPLES = [
    ("en", "the weather is fine and the children are playing in the garden"),
    ("ru", "погода хорошая и дети играют в саду"),
    (None, "ignored"),
    ("digits", "1 2 3"),
    ("en", None),
]


def train_profiles(spark, examples=EXAMPLES, **kwargs):
    return fit_language_profiles(
        spark.createDataFrame(examples, "lang string, text string"), **kwargs
    )


def reference_vector(text, dimensions):
    letters = re.sub(
        "\0+",
        "\0",
        "".join(c if c.isalpha() else "\0" for c in f" {(text or '').lower()} "),
    )
    vector = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        signs = language._letter_vectors(
            np.array([ord(letter) for letter in trigram]), dimensions
        )
        vector += (
            float(math.ceil(math.sqrt(count)))
            * signs[0]
            * np.roll(signs[1], 1)
            * np.roll(signs[2], 2)
        )
    return vector


def test_trigram_vectors_match_reference_implementation():
    texts = [
        None,
        "",
        "a",
        "1 2",
        "Über-größe, 漢字 😀 x",
        "ab " * 200_000 + "the end",
        *["the same"] * 300,
    ]
    vectors = np.concatenate(list(vectorize_texts(pa.array(texts), 100)))
    assert np.array_equal(vectors, [reference_vector(text, 100) for text in texts])


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = by_id(document_languages(spark, sample_dir))
    docs = read_rows(sample_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    assert (
        mean(predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out)
        > 0.98
    )


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": F.lit("?"), "lang_pred": F.lit(0)}
    )
    predictions = values(
        identify_languages(docs, train_profiles(spark)), "doc_id", "lang_pred", "score"
    )
    assert predictions[:4] == [(doc_id, "und", 0) for doc_id in range(4)]
    assert all(
        lang in ("en", "ru") and 0 <= score <= 1 for _, lang, score in predictions[4:]
    )
    assert set(
        values(
            identify_languages(docs, train_profiles(spark, [])), "lang_pred", "score"
        )
    ) == {("und", 0)}


def test_filter_drops_unknown_and_unselected_languages(spark):
    docs = documents(
        spark,
        ["the fine children", "дети в саду", "Ο καιρός είναι καλός σήμερα", "42", None],
    )
    docs = docs.union(docs).withColumn("score", F.lit("mine"))
    profiles = train_profiles(spark)
    assert values(filter_by_language(docs, profiles), "doc_id", "score") == [
        (n, "mine") for n in (0, 0, 1, 1)
    ]
    assert values(filter_by_language(docs, profiles, ["ru"]), "doc_id") == [1, 1]


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    examples = [("b", "same text"), ("a", "same text")]
    assert values(
        identify_languages(documents(spark, ["same"]), train_profiles(spark, examples)),
        "lang_pred",
    ) == ["a"]
    with pytest.raises(ValueError, match="more than 1"):
        train_profiles(spark, examples, max_languages=1)
