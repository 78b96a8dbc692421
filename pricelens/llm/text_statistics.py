"""Counts and ratios that tell prose from junk in any language, with built-in expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.expressions import (
    WORD,
    index_range,
    let,
    lines,
    empty_if_null,
    words,
)

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Each ratio with its numerator and denominator. It is 0 where the denominator is.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}

# What models of quality may learn from.
SIGNALS = ("n_words", *RATIOS)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """For each row: its ``doc_id``, counts over its whole ``text``, and the ``RATIOS`` between them.

    - ``n_words``, ``n_distinct_words``, and ``n_stutters``: the words equal to the word before.
    - ``word_chars``: the code points in words, among them ``n_symbols``, ``n_non_letters`` and ``n_capitals``.
    - ``n_lines`` that have a word, and ``n_dup_lines``: those of them that equal an earlier line.
    - ``n_repeat_words``: the words inside any run of five that the text holds more than once.

    A null or empty text gives zeros. Every row is answered, repeated or not, and other columns are ignored.
    """
    split = docs.select(
        "doc_id",
        empty_if_null("text").alias("text"),
        words("text").alias("words"),
        F.filter(lines("text"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    tokens, n_words = F.col("words"), F.size("words")
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(tokens),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_stutters": F.size(
            F.filter(index_range(n_words - 1), lambda at: tokens[at] == tokens[at + 1])
        ),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    counted = split.select(
        "doc_id", *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )
    return counted.withColumns(
        {
            name: F.coalesce(F.try_divide(*parts), F.lit(0.0))
            for name, parts in RATIOS.items()
        }
    )


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Hashes show cheaply which windows may repeat, and only those are compared as text."""
    starts = index_range(F.size(tokens) - (WINDOW_WORDS - 1))
    hashes = F.transform(
        starts,
        lambda at: F.xxhash64(*[tokens[at + shift] for shift in range(WINDOW_WORDS)]),
    )

    def spelt(at: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(tokens, at + 1, WINDOW_WORDS)).alias("key"),
            at.alias("start"),
        )

    def count(hashes: Column) -> Column:
        suspects = _find_repeated_ngram_starts(
            F.transform(
                hashes, lambda key, at: F.struct(key.alias("key"), at.alias("start"))
            )
        )
        covered = let(
            F.sort_array(_find_repeated_ngram_starts(F.transform(suspects, spelt))),
            _count_covered_words,
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered
        )

    return let(hashes, count)


def _find_repeated_ngram_starts(windows: Column) -> Column:
    """The ``start`` of each window whose ``key`` another one has too."""

    def repeated(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return (window["key"] == F.get(ordered, at - 1)["key"]) | (
                window["key"] == F.get(ordered, at + 1)["key"]
            )

        return F.filter(ordered, has_twin)["start"]

    return let(F.sort_array(windows), repeated)


def _count_covered_words(starts: Column) -> Column:
    """How many words lie in windows with these ascending starts."""
    gains = F.transform(
        starts,
        lambda start, at: F.least(F.lit(WINDOW_WORDS), F.get(starts, at + 1) - start),
    )
    return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)
