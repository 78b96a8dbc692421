"""Language identification using hyperdimensional profiles.

The method is from Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps to
a random vector of 1 and -1. A trigram vector is the product of its letter vectors, each rotated by its position. A
text vector sums its trigrams, a language prototype sums its texts, and the two are compared by cosine similarity.
The model stores one vector per language, regardless of corpus or alphabet size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import (
    limit_arrow_batch_size,
    release_free_memory,
    iter_text_batches,
)

UNDETERMINED = "und"

_TEXT_BATCH_SIZE = 128
_TEXT_BYTES_AT_ONCE = 256 * 1024
_TRIGRAM_BATCH_SIZE = 256
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted languages in alphabetical order, each with a unit-norm row in ``prototypes``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    examples: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Fit one prototype vector per ``lang`` from the full ``text`` of its rows.

    Only the signs of each text vector are summed, so long and short texts have equal weight. Rows with a null
    ``lang`` or no letters are ignored. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            languages = iter(batch["lang"].to_pylist())
            for vectors in vectorize_texts(batch["text"], dimensions):
                for signs, language in zip(
                    np.sign(vectors).astype(np.int64), languages
                ):
                    totals[language] += signs
        release_free_memory()
        for language, total in totals.items():
            yield pa.record_batch({"lang": [language], "total": [total]})

    labelled = (
        limit_arrow_batch_size(examples)
        .filter("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), "text")
    )
    partial_sums = labelled.mapInArrow(
        sum_by_language, "lang string, total array<bigint>"
    ).select("lang", F.posexplode("total"))
    sums = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("vector")
    )
    rows = (
        vectors.filter(F.exists("vector", lambda value: value != 0))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"The examples name more than {max_languages} languages.")
    prototypes = np.array([row.vector for row in rows], np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles(
        tuple(row.lang for row in rows),
        prototypes / np.linalg.norm(prototypes, axis=1)[:, None],
    )


def predict_language(text: Column, profiles: LanguageProfiles) -> Column:
    """Predict the language of the full text, as a struct of ``lang_pred`` and ``score``.

    The score is the cosine similarity to the nearest prototype, floored at 0. The result is ``und`` with score 0 if
    the text is null or has no letters, or if no languages were fitted. Ties are broken alphabetically.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    prototypes = profiles.prototypes

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = []
        for vectors in vectorize_texts(texts, prototypes.shape[1]):
            norms = np.linalg.norm(vectors, axis=1)
            similarities = vectors @ prototypes.T / np.maximum(norms, 1)[:, None]
            best_indices = np.column_stack(
                [similarities, np.where(norms > 0, -np.inf, np.inf)]
            ).argmax(axis=1)
            predictions += zip(
                labels[best_indices],
                similarities.max(axis=1, initial=0).round(9).tolist(),
            )
        release_free_memory()
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict_batch(text)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``predict_language``, replacing existing columns with those names."""
    scored = limit_arrow_batch_size(docs).withColumn(
        "lang_pred", predict_language(F.col("text"), profiles)
    )
    return scored.withColumns(
        {"lang_pred": scored["lang_pred.lang_pred"], "score": scored["lang_pred.score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return the unchanged rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all fitted languages. Text that shares no trigram with a language scores about
    ``1 / sqrt(dimensions)`` by chance.
    """
    prediction = predict_language(F.col("text"), profiles)
    allowed = list(profiles.languages if languages is None else languages)
    return limit_arrow_batch_size(docs).filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def vectorize_texts(texts: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Yield text vectors in small batches.

    Each trigram is weighted by the square root of its frequency, rounded up, so that frequent words don't dominate.
    All sums are integer-valued, so the result doesn't depend on how texts are batched.
    """
    for batch in iter_text_batches(texts, _TEXT_BYTES_AT_ONCE, _TEXT_BATCH_SIZE):
        trigrams, counts = _count_trigrams(batch)
        code_points = np.stack(
            [
                trigrams >> (_CODE_POINT_BITS * pos) & (2**_CODE_POINT_BITS - 1)
                for pos in range(3)
            ]
        )
        letters, letter_indices = np.unique(code_points, return_inverse=True)
        signs = _letter_vectors(letters, dimensions)
        rotated = [np.roll(signs, pos, axis=1) for pos in range(3)]
        vectors = np.zeros((len(batch), dimensions), np.float32)
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            chunk = slice(start, start + _TRIGRAM_BATCH_SIZE)
            first, second, third = letter_indices.reshape(code_points.shape)[:, chunk]
            trigram_vectors = rotated[0][first] * rotated[1][second] * rotated[2][third]
            vectors += np.ceil(
                np.sqrt(counts[chunk], dtype=np.float32)
            ).T @ trigram_vectors.astype(np.float32)
        yield vectors.astype(np.float64)


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash each code point to a deterministic pseudorandom sign vector, so no lookup table is needed."""
    n_bytes = -(-dimensions // 8)
    hash_bytes = b"".join(
        shake_128(letter.to_bytes(4)).digest(n_bytes) for letter in letters.tolist()
    )
    bits = np.unpackbits(
        np.frombuffer(hash_bytes, np.uint8).reshape(-1, n_bytes),
        axis=1,
        count=dimensions,
    )
    return bits.astype(np.int8) * 2 - 1


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and their per-text counts. Runs of non-letters collapse to one separator, code 0."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.int16), [len(text) for text in padded]
    )
    letter_codes = np.bincount(codes)
    distinct_codes = np.flatnonzero(letter_codes)
    letter_codes[distinct_codes] = [
        code if chr(code).isalpha() else 0 for code in distinct_codes.tolist()
    ]
    codes = letter_codes[codes]

    keep_mask = np.concatenate(
        [[True], (codes[1:] != 0) | (codes[:-1] != 0) | (text_ids[1:] != text_ids[:-1])]
    )
    codes = codes[keep_mask]
    text_ids = text_ids[keep_mask]
    is_same_text = text_ids[:-2] == text_ids[2:]
    trigrams = (
        codes[:-2] | codes[1:-1] << _CODE_POINT_BITS | codes[2:] << 2 * _CODE_POINT_BITS
    )
    encoded = pa.array(trigrams[is_same_text]).dictionary_encode()
    flat_indices = (
        encoded.indices.to_numpy() * len(padded) + text_ids[:-2][is_same_text]
    )
    counts = np.bincount(flat_indices, minlength=len(encoded.dictionary) * len(padded))
    return encoded.dictionary.to_numpy(), counts.reshape(-1, len(padded))
