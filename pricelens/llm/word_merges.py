"""Vectorized byte-pair encoding (BPE) of simple words, several times faster than one tokenizer call per word.

Uses the tokenizer's own vocabulary and merges, and produces the same token ids. Only words that are trivial to
normalize and pre-tokenize are supported; all others fall back to the tokenizer.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Required tokenizer preprocessing: lowercase, then split into runs of letters, single digits and runs of punctuation.
PREPROCESSING_CONFIG = {
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

# Short words of visible ASCII (except the apostrophe) and of Latin and Cyrillic letters with a simple lowercase mapping.
_SIMPLE_WORD_PATTERN = "^[!-&(-~À-ÖØ-öø-įı-žЀ-џ]{1,48}$"

_SIGN, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _SIGN
        )
        for byte in range(256)
    ],
    np.int8,
)
_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordMerges:
    """Array-backed BPE merge table. A pair's rank is its index in the merge list, or the list's length if absent."""

    def __init__(self, model: dict, special_tokens: list[str]):
        vocab, merges = model["vocab"], model["merges"]
        self._special_texts = special_tokens
        self._no_rank = len(merges)
        suffixes = ("", model["end_of_word_suffix"])
        self._byte_ids = np.array(
            [
                [vocab[char + suffix] for char in _bytes_to_unicode()]
                for suffix in suffixes
            ],
            np.int32,
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in merges), -1]
        )
        self._slots = np.full(2**_SLOT_BITS + len(merges), self._no_rank, np.int32)
        for rank, slot in enumerate(_hash_to_slots(self._pairs[:-1]).tolist()):
            while self._slots[slot] != self._no_rank:
                slot += 1
            self._slots[slot] = rank

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "WordMerges | None":
        """Build the tokenizer's merge table, or return None if its preprocessing or BPE settings are unsupported."""
        config = json.loads(tokenizer.to_str())
        steps = (config["normalizer"] or {}) | (config["pre_tokenizer"] or {})
        model = config["model"]
        is_plain_bpe = not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        if (
            steps != PREPROCESSING_CONFIG | {"type": "Sequence"}
            or not is_plain_bpe
            or not model.get("end_of_word_suffix")
        ):
            return None
        symbols = {
            char + suffix
            for char in _bytes_to_unicode()
            for suffix in ("", model["end_of_word_suffix"])
        }
        if symbols - model["vocab"].keys() or any(
            token["normalized"] for token in config["added_tokens"]
        ):
            return None
        return cls(model, [token["content"] for token in config["added_tokens"]])

    def takes(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that ``encode`` supports."""
        is_supported = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
        for special_token in self._special_texts:
            is_supported = pc.and_not(
                is_supported, pc.match_substring(words, special_token)
            )
        return is_supported.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        if not len(words):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        lowercased = pc.utf8_lower(words)
        word_ends = np.cumsum(pc.binary_length(lowercased).to_numpy())
        text_bytes = np.frombuffer(lowercased.buffers()[2], np.uint8, word_ends[-1])
        byte_classes = _BYTE_CLASSES[text_bytes]
        is_run_end = (byte_classes != np.roll(byte_classes, -1)) | (
            byte_classes == _DIGIT
        )
        is_run_end[word_ends - 1] = True
        ids = self._merge_runs(
            self._byte_ids[is_run_end.view(np.int8), text_bytes],
            np.flatnonzero(is_run_end) + 1,
        )
        return ids[ids >= 0].astype(np.uint32), np.diff(
            np.cumsum(ids >= 0)[word_ends - 1], prepend=0
        )

    def _merge_runs(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each run of symbols, right-padding its token ids with -1 to the original length.

        Runs of equal length form the rows of a matrix. After its lowest-rank merge, a row moves to the next shorter batch.
        """
        lengths = np.diff(ends, prepend=0)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        initial_ranks[ends - 1] = self._no_rank
        token_ids = np.full_like(symbols, -1)
        starts = np.empty(0, np.int64)
        rows = ranks = np.empty(0, np.int32)
        for length in range(lengths.max(), 0, -1):
            positions = (
                ends[lengths == length, None] - length + np.arange(length)
            ).ravel()
            starts = np.append(starts, positions[::length])
            rows = np.append(rows, symbols[positions])
            ranks = np.append(ranks, initial_ranks[positions])
            columns = ranks.reshape(-1, length).argmin(axis=1)
            merge_indices = columns + np.arange(0, len(rows), length)
            can_merge = ranks[merge_indices] != self._no_rank
            token_ids[starts[~can_merge, None] + np.arange(length)] = rows.reshape(
                -1, length
            )[~can_merge]

            starts = starts[can_merge]
            merge_indices = merge_indices[can_merge]
            columns = columns[can_merge]
            rows[merge_indices], ranks[merge_indices] = (
                self._merged[ranks[merge_indices]],
                self._no_rank,
            )
            with_next = merge_indices[columns + 2 < length]
            with_prev = merge_indices[columns > 0]
            ranks[with_next] = self._ranks(rows[with_next], rows[with_next + 2])
            ranks[with_prev - 1] = self._ranks(rows[with_prev - 1], rows[with_prev])
            keep_mask = np.repeat(can_merge, length)
            keep_mask[merge_indices + 1] = False
            rows, ranks = rows[keep_mask], ranks[keep_mask]
        return token_ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank in a hash table with linear probing."""
        pairs = left.astype(np.int64) << 32 | right
        slots = _hash_to_slots(pairs)
        ranks = self._slots[slots]
        collisions = np.flatnonzero(
            (ranks != self._no_rank) & (self._pairs[ranks] != pairs)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._slots[slots[collisions]]
            collisions = collisions[
                (probed_ranks != self._no_rank)
                & (self._pairs[probed_ranks] != pairs[collisions])
            ]
        return ranks


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(byte if byte > 32 and chr(byte).isprintable() else next(unused_code_points))
        for byte in range(256)
    ]
