"""Column expressions for document text. Null text is treated as an empty string."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD), 0)


def lines(text: Column | str) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(empty_if_null(text), "\n")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign a document to one of ``n_folds`` folds by the CRC32 of its ID, so other tools can reproduce the split."""
    return F.crc32(F.concat_ws("", doc_id)) % n_folds
