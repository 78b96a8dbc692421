import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from pricelens.llm.tokens import DEFAULT_TOKENIZER
from pricelens.llm.word_merges import WordMerges


def load(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


@cache
def tokenizer_and_merges():
    return (tokenizer := load()), WordMerges.of(tokenizer)


def verify_merged_words(words):
    """Return the words ``WordMerges`` supports, asserting that their token IDs match the tokenizer's."""
    tokenizer, merges = tokenizer_and_merges()
    candidates = pa.array(words, pa.string())
    supported = candidates.filter(merges.takes(candidates))
    ids, counts = merges.encode(supported)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            supported.to_pylist(), add_special_tokens=False
        )
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == expected
    return supported.to_pylist()


def test_matches_tokenizer_for_characters_in_varied_contexts():
    templates = ("{0}", "a{0}b", "{0}{0}{0}", "1{0}.", "-{0}7")
    assert (
        len(
            verify_merged_words(
                [
                    template.format(chr(code))
                    for code in range(0x3000)
                    for template in templates
                ]
            )
        )
        > 1500
    )


def test_matches_tokenizer_for_single_and_paired_vocabulary_entries():
    entries = sorted(
        entry.removesuffix("</w>") for entry in tokenizer_and_merges()[0].get_vocab()
    )
    assert (
        len(
            verify_merged_words(
                [*entries, *map(str.__add__, entries, reversed(entries))]
            )
        )
        > 80_000
    )


@given(
    st.lists(
        st.text("aehinorstTEéßЯя.!-19'", min_size=1, max_size=60)
        | st.text("ah", min_size=1),
        max_size=30,
    )
)
@settings(deadline=None)
def test_matches_tokenizer_for_random_words(words):
    verify_merged_words(words)


def test_unsupported_words_fall_back_to_tokenizer():
    words = ["it's", "İs", "é", "a b", "<|endoftext|>", "x" * 49, "日本", "", "Plain,"]
    assert verify_merged_words(words) == ["Plain,"]


def test_tokenizers_with_unsupported_preprocessing_have_no_word_merges():
    cased_tokenizer = load()
    cased_tokenizer.normalizer = normalizers.NFC()
    assert (
        WordMerges.of(cased_tokenizer) is None
        and WordMerges.of(load("byte_bpe_50k.json")) is None
    )
