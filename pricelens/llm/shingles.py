"""Compute hashed word shingles and their MinHash half keys map-side, without shuffling the texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pricelens.llm.batches import (
    dictionary_encode_words,
    limit_arrow_batch_size,
    release_free_memory,
    iter_text_batches,
)

_TEXT_BYTES_AT_ONCE = 1024 * 1024
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: two collections of ``halves`` half keys, with ``minima_per_half`` MinHash values per key.

    Each pair of half keys, one from each collection, is the key of one LSH table. The defaults give 576 tables with
    six values per key from 144 hash functions, whereas independent bands would need 3,456. This is the tensoring
    technique of Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search" (2019).
    """

    halves: int = 24
    minima_per_half: int = 3

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one table."""
        return (1 - (1 - similarity**self.minima_per_half) ** self.halves) ** 2


def compute_minhash_signatures(
    texts_df: DataFrame, shingle_size: int, banding: BandingConfig
) -> DataFrame:
    """Compute ``n_shingles``, a shingle set ``digest`` and MinHash ``halves`` for each (``doc_id``, ``text``) row."""
    hash_multipliers = _generate_hash_multipliers(
        2 * banding.halves * banding.minima_per_half, seed=1
    ).astype(np.uint32)[:, None]
    key_multipliers = _generate_hash_multipliers(len(hash_multipliers), seed=2)

    def compute_half_keys(shingles: np.ndarray) -> np.ndarray:
        hashes32 = (shingles >> 32).astype(np.uint32)
        signature = np.full(len(hash_multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            signature = np.minimum(
                signature,
                (hash_multipliers * hashes32[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
            )
        return (
            (signature * key_multipliers)
            .reshape(-1, banding.minima_per_half)
            .sum(axis=1)
            .view(np.int64)
        )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_hash_batches(batches, shingle_size):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "halves": [
                        compute_half_keys(shingles) for shingles in shingle_sets
                    ],
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    return limit_arrow_batch_size(texts_df).mapInArrow(compute_signatures, schema)


def compute_shingle_sets(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the 64-bit hashes of its distinct word shingles."""

    def append_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_hash_batches(batches, shingle_size):
            yield batch.append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    schema = StructType(
        [*texts_df.drop("text").schema, StructField("shingles", ArrayType(LongType()))]
    )
    return limit_arrow_batch_size(texts_df).mapInArrow(append_shingles, schema)


def _iter_shingle_hash_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield small batches without the ``text`` column, each paired with the sorted shingle hashes of its texts."""
    position_weights = _generate_hash_multipliers(shingle_size, seed=0)
    for batch in batches:
        offset = 0
        for texts in iter_text_batches(batch["text"], _TEXT_BYTES_AT_ONCE):
            vocabulary, encoded_texts = dictionary_encode_words(texts)
            lowercase_words = map(
                bytes.lower,
                vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            )
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, lowercase_words),
                np.uint64,
                len(vocabulary),
            )
            shingle_sets = [
                _hash_distinct_shingles(word_hashes[codes], position_weights)
                for codes in encoded_texts
            ]
            yield batch.drop_columns("text").slice(offset, len(texts)), shingle_sets
            offset += len(texts)
    release_free_memory()


def _hash_distinct_shingles(
    word_hashes: np.ndarray, position_weights: np.ndarray
) -> np.ndarray:
    if not len(word_hashes):
        return np.empty(0, np.int64)
    shingles = np.sort(
        np.convolve(word_hashes, position_weights[: len(word_hashes)], "valid").view(
            np.int64
        )
    )
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudorandom multipliers that do not depend on the NumPy version."""
    return np.array(
        [xxhash.xxh3_64_intdigest(str(i).encode(), seed) | 1 for i in range(count)],
        np.uint64,
    )
