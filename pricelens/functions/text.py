"""Unicode-aware text helpers and missing-value markers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.markup import WHITE_SPACE

# Regex character classes for Unicode whitespace and word characters (letters, digits and underscore).
SPACE = r"\p{IsWhite_Space}"
WORD = r"[\p{L}\p{N}_]"

# Placeholders that spreadsheets and CSV tools write for missing values. Matched against the entire value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(text: Column) -> Column:
    """Check whether the value is null or exactly matches a missing-value marker, without trimming."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim ``characters`` from both ends. Defaults to all whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(characters))


def remove_phrase(text: Column, phrase: str) -> Column:
    """Remove every occurrence of a literal, case-sensitive phrase."""
    return F.replace(text, F.lit(phrase), F.lit(""))


def remove_words(text: Column, words: tuple[str, ...]) -> Column:
    """Remove whole-word matches of the given words or phrases, ignoring case."""
    # A lookahead on the first letter halves the cost of the scan.
    initials = "".join(sorted({word[0].upper() + word[0].lower() for word in words}))
    return F.regexp_replace(
        text, f"(?=[{initials}])(?<!{WORD})(?iu:{'|'.join(words)})(?!{WORD})", ""
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def fingerprint(*columns: str) -> Column:
    """Hash the given columns into a fixed-size, 16-byte MD5 digest."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))
