import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import tokens
from pricelens.llm.bin_patterns import best_fit, fix_dominant_bins, pack_histogram
from pricelens.llm.packing import assemble_sequences, pack_pieces
from pricelens.llm.queries import packed_documents
from pricelens.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.compare import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.tables import read_rows

CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY) | st.integers(7, 16), max_size=10)


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@cache
def fewest_bins(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    choices = [
        (*rooms[:i], space - first, *rooms[i + 1 :])
        for i, space in enumerate(rooms)
        if space >= first
    ]
    return min(
        fewest_bins(rest, tuple(sorted(choice)))
        for choice in [*choices, (*rooms, CAPACITY - first)]
    )


def expand_bin_patterns(patterns):
    return [
        [size for size, count in pattern for _ in range(count)]
        for pattern, n in patterns
        for _ in range(n)
    ]


def sequence_lengths(packed_rows):
    """Assert that the pieces in each sequence are contiguous and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    return list(end_offsets.values())


@given(LENGTHS)
@settings(max_examples=1500, deadline=None)
def test_fixing_dominant_bins_preserves_optimal_bin_count(lengths):
    fixed, remainder = fix_dominant_bins(Counter(lengths), CAPACITY)
    rest = tuple(sorted(Counter(remainder).elements(), reverse=True))
    assert len(expand_bin_patterns(fixed)) + fewest_bins(rest) == fewest_bins(
        tuple(sorted(lengths, reverse=True))
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
@settings(deadline=None)
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit(Counter(lengths), CAPACITY)))
    ) == sorted(loads)
    bins = expand_bin_patterns(pack_histogram(Counter(lengths), CAPACITY))
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        sum(content) <= CAPACITY for content in bins
    )


def test_reduction_uses_fewer_bins_than_best_fit_alone():
    counts = Counter([17, 15, 11, 10, 3, 3])
    assert [
        len(expand_bin_patterns(pack(counts, CAPACITY)))
        for pack in (pack_histogram, best_fit)
    ] == [2, 3]


def test_packs_trillions_of_items_into_few_patterns():
    patterns = pack_histogram({21: 10**12, 9: 4 * 10**12}, CAPACITY)
    assert patterns == [(((21, 1), (9, 1)), 10**12), (((9, 3),), 10**12)]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_concatenated_pieces_match_full_text_token_ids(spark, name):
    ids_by_doc = defaultdict(list)
    pieces = tokenize_into_pieces(
        documents(spark, EDGE_CASE_TEXTS).withColumn("length", F.lit("?")),
        tokenizer_path(name),
        1000,
    )
    for doc_id, piece, start, length, ids in values(pieces, *pieces.columns):
        assert (
            start == piece * 1000 == len(ids_by_doc[doc_id]) and len(ids) == 4 * length
        )
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == reference_token_ids(EDGE_CASE_TEXTS, name)


def test_word_cache_eviction_does_not_change_token_ids(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tokens, "_TEXT_BYTES_AT_ONCE", 5000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    texts = [doc["text"] for doc in read_rows(small_dir, "documents")]
    pieces = values(
        tokenize_into_pieces(documents(spark, texts), piece_length=10**6),
        "doc_id",
        "ids",
    )
    assert [
        np.frombuffer(ids, "<u4").tolist() for _, ids in pieces
    ] == reference_token_ids(texts)


def test_job_packs_every_piece_with_near_optimal_sequence_count(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            start,
            zlib.crc32(np.array(ids[start : start + 4096], "<u4").tobytes()),
        )
        for doc, ids in zip(docs, reference_token_ids([doc["text"] for doc in docs]))
        for start in range(0, len(ids), 4096)
    ]
    packed = rows(packed_documents(spark, sample_dir))
    assert sorted(
        (row["doc_id"], row["start"], row["ids_crc32"]) for row in packed
    ) == sorted(expected)
    lengths = sequence_lengths(packed)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) // 4096 + 2


def test_handles_duplicate_rows_skewed_lengths_and_column_name_collisions(spark):
    lengths = [7] * 3000 + list(range(1, 31)) * 5
    schema = "length int, offset string, key string, row string, rank string"
    packed = rows(
        pack_pieces(
            spark.createDataFrame([(n, "a", "b", None, "d") for n in lengths], schema),
            CAPACITY,
        )
    )
    assert (
        sorted(row["length"] for row in packed) == sorted(lengths)
        and max(sequence_lengths(packed)) <= CAPACITY
    )
    assert {(row["key"], row["row"], row["rank"]) for row in packed} == {
        ("b", None, "d")
    }


def test_document_token_ids_round_trip_through_sequences(spark):
    docs = spark.createDataFrame(
        [(1, "a cat"), (1, "a cat"), (None, "no id"), (2, None)],
        "doc_id int, text string",
    )
    unpacked_ids = []
    for sequence in rows(
        assemble_sequences(pack_pieces(tokenize_into_pieces(docs, piece_length=6), 6))
    ):
        parts = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])[:-1]
        )
        unpacked_ids += [part.tolist() for part in parts]
    assert sorted(unpacked_ids) == sorted(
        reference_token_ids(["a cat", "a cat", "no id", None])
    )


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(length,), (3,)], "length int"), CAPACITY)
