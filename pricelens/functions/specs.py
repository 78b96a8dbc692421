"""Normalize model names, processor names and memory sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import (
    SPACE,
    null_if_empty,
    strip,
    remove_phrase,
    remove_words,
)
from pricelens.schema import MISSING_MODEL

# A marketing phrase that one shop appends to model names.
MODEL_SLOGAN = "(2024) with Touch screen"

# Speed and architecture details, and generic terms, to remove from processor names.
PROCESSOR_DETAILS = (
    "up to",
    "GHz",
    "Turbo Frequency",
    "Base Frequency",
    "Cache",
    "Threads",
    "Cores",
    "TOPs",
    "AI",
)
PROCESSOR_GENERIC_TERMS = ("Processor", "Mobile Processor", "CPU")

# A clock speed before the processor name. Any character is accepted as the decimal separator,
# so a leading number of three or more digits also matches.
LEADING_CLOCK_SPEED_PATTERN = r"\A[0-9]+.[0-9]+"

# The prefix and unit suffix of a memory size.
SIZE_AFFIX_PATTERN = f"Up to|{SPACE}?GB"

SIZE_LIMIT_GB = 1e9
GB_PER_UNIT = {"m": 1 / 1024, "g": 1.0, "t": 1024.0}

_RAW_SIZE_PATTERN = rf"(?i)\A(?:up to)?{SPACE}*([0-9]{{1,6}}(?:\.[0-9]+)?){SPACE}*(?:([mgt])[bo](?:{SPACE}[^,]*)?)?\z"
_COMMON_SIZE_PATTERN = r"\A[0-9]++ ?GB\z"
_DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)

# Digits beyond a double's 15-digit precision. Zeroing them stops the value from rounding up to an integer.
_EXCESS_DIGIT_PATTERN = r"(\A[+-]?[0.]*+(?:[0-9]\.?+){15}|(?!\A)\G\.?+)[0-9]"


def standard_model(brand: Column, model: Column) -> Column:
    """Strip trailing details, the slogan and the brand prefix from a model. No-op if the brand is null."""
    name = strip(remove_phrase(F.substring_index(model, ",", 1), MODEL_SLOGAN))
    prefix = F.lower(strip(brand))
    prefix_length = F.lower(name).startswith(prefix).cast("int") * F.length(prefix)
    return F.coalesce(strip(F.substr(name, prefix_length + 1)), model)


def is_valid_model(model: Column) -> Column:
    """Check that a cleaned model is neither empty nor the missing-model placeholder."""
    return ~model.isin("", MISSING_MODEL)


def standard_processor(processor: Column) -> Column:
    """Strip parenthesized notes, clock speeds and filler words from a processor name. The result may be empty.

    For comma-separated text, the longer of the first two parts is used as the name.
    """
    cleaned = remove_words(
        F.regexp_replace(processor, r"\([^)\n]*\)", ""), PROCESSOR_DETAILS
    )
    parts = F.split(strip(strip(remove_phrase(strip(cleaned, "."), ":"), '"')), ",", 3)
    first, second = F.get(parts, 0), F.get(parts, 1)
    name = remove_words(
        F.when(F.length(second) >= F.length(first), second).otherwise(first),
        PROCESSOR_GENERIC_TERMS,
    )
    return strip(
        F.regexp_replace(
            strip(F.regexp_replace(name, f"{SPACE}+", " ")),
            LEADING_CLOCK_SPEED_PATTERN,
            "",
        )
    )


def gigabytes(size: Column) -> Column:
    """Parse a size such as ``8 GB``, ``16GB`` or ``Up to 1.5 GB``, returning null for other units or text."""
    numeric_text = F.regexp_substr(
        strip(F.regexp_replace(size, SIZE_AFFIX_PATTERN, "")),
        F.lit(_DECIMAL_NUMBER_PATTERN),
    )
    numeric_text = F.regexp_replace(numeric_text, _EXCESS_DIGIT_PATTERN, r"$1\0")
    number = (
        F.when(size.rlike(_COMMON_SIZE_PATTERN), F.substring_index(size, "G", 1))
        .otherwise(numeric_text)
        .cast("double")
    )
    return F.when((number > -SIZE_LIMIT_GB) & (number < SIZE_LIMIT_GB), number)


def stated_gigabytes(size: Column) -> Column:
    """Parse a single free-form size such as ``1.5 TB``, ``512 MB`` or ``12 Go DDR5`` into gigabytes."""
    number, unit = (
        F.lower(F.regexp_extract(size, _RAW_SIZE_PATTERN, group)) for group in (1, 2)
    )
    factors = [F.when(unit == prefix, factor) for prefix, factor in GB_PER_UNIT.items()]
    return null_if_empty(number).cast("double") * F.coalesce(*factors, F.lit(1.0))


def format_size(size_gb: Column, unit: str = "gb") -> Column:
    """Truncate a size to whole gigabytes and append the unit."""
    return F.concat(size_gb.cast("int").cast("string"), F.lit(f" {unit}"))


def parse_cleaned_size_gb(size: Column) -> Column:
    """Parse a cleaned size such as ``8 gb`` as an integer, returning null for any other format."""
    return F.when(
        size.rlike(r"\A[0-9]{1,9} gb\z"),
        F.substring_index(size, " ", 1).try_cast("int"),
    )
