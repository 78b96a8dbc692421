"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.batches import (
    dictionary_encode_words,
    limit_arrow_batch_size,
    release_free_memory,
    iter_text_batches,
)
from pricelens.llm.expressions import WHITE_SPACE
from pricelens.llm.word_merges import WordMerges

DEFAULT_TOKENIZER = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TEXT_BYTES_AT_ONCE = 1024 * 1024
_REMEMBERED_BYTES = 2 * 1024 * 1024
_WORDS_PER_CALL = 500
_PIECES_PER_BATCH = 200


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    piece_length: int = 4096,
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split the ids into pieces of at most ``piece_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces only the EOS token. Every input row is
    tokenized, including duplicates and rows with a null id. Other columns are ignored.

    ``tokenizer_path`` points to a ``tokenizers`` file on the driver. It defaults to ``DEFAULT_TOKENIZER`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    # Workers reuse broadcast values across tasks, so each loads the tokenizer once and keeps its word cache.
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(
        _create_encoder(_load_tokenizer(str(path)))
    )

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            encoded = chain.from_iterable(
                map(
                    encoder_bc.value,
                    iter_text_batches(batch["text"], _TEXT_BYTES_AT_ONCE),
                )
            )
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
                token_ids = np.append(text_ids, eos_token_id).astype("<u4")
                for piece_idx, start in enumerate(
                    range(0, len(token_ids), piece_length)
                ):
                    piece = token_ids[start : start + piece_length]
                    yield doc_id, piece_idx, start, len(piece), piece.tobytes()
            release_free_memory()

    def iter_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "doc_id": "int64",
                "piece": "int32",
                "start": "int64",
                "length": "int64",
                "ids": "binary",
            }
        )
        for rows in batched(iter_pieces(batches), _PIECES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
        release_free_memory()

    texts_df = limit_arrow_batch_size(docs_df).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    return texts_df.mapInArrow(iter_piece_batches, PIECE_SCHEMA)


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _create_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    return (
        _CachingWordEncoder(tokenizer)
        if _encodes_words_independently(tokenizer)
        else partial(_encode_full_texts, tokenizer)
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer marks word ends and drops whitespace, making a word's ids independent of context."""
    has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
    spaced_ids, word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("a".join(WHITE_SPACE), "a")
    )
    return has_word_suffix and spaced_ids == word_ids * (len(WHITE_SPACE) - 1)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(
            tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )


class _CachingWordEncoder:
    """Encoder that assembles texts from cached per-word token ids, tokenizing a word only on a cache miss."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merges = WordMerges.of(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._counts = np.empty(0, np.int64)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        vocabulary, encoded_texts = dictionary_encode_words(texts)
        cache_indices = self._learn(vocabulary.cast(pa.string()))
        token_counts = self._counts[cache_indices]
        end_offsets = np.cumsum(self._counts)[cache_indices]
        for codes in encoded_texts:
            lengths = token_counts[codes]
            offsets = np.repeat(end_offsets[codes] - np.cumsum(lengths), lengths)
            yield self._ids[offsets + np.arange(len(offsets))]

    def _forget(self) -> None:
        """Evict the most recently added quarter of the cache, which mostly holds rare words."""
        n_retained = len(self._words) * 3 // 4
        self._words, self._counts = self._words[:n_retained], self._counts[:n_retained]
        self._ids = self._ids[: self._counts.sum()]

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        while self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if self._merges:
            is_supported = self._merges.takes(vocabulary.take(misses))
            cache_indices[misses[is_supported]] = self._remember(
                vocabulary.take(misses[is_supported]), self._merges.encode
            )
            misses = misses[~is_supported]
        cache_indices[misses] = self._remember(
            vocabulary.take(misses), partial(_encode_words, self._tokenizer)
        )
        return cache_indices

    def _remember(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        token_ids, token_counts = encode(words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._counts = np.concatenate(
            [self._ids, token_ids]
        ), np.concatenate([self._counts, token_counts])
        return np.arange(len(self._words) - len(words), len(self._words))


def _encode_words(
    tokenizer: Tokenizer, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count of each word."""
    token_ids = [np.empty(0, np.uint32)]
    token_counts = [np.empty(0, np.int64)]
    for start in range(0, len(vocabulary), _WORDS_PER_CALL):
        word_batch = vocabulary.slice(start, _WORDS_PER_CALL).to_pylist()
        encoding = tokenizer.encode(" ".join(word_batch), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in word_batch])
        word_indices = np.searchsorted(
            word_ends, [token_start for token_start, _ in encoding.offsets], "right"
        )
        token_ids.append(np.array(encoding.ids, np.uint32))
        token_counts.append(np.bincount(word_indices, minlength=len(word_batch)))
    return np.concatenate(token_ids), np.concatenate(token_counts)
