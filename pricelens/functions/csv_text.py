"""Split the raw text of a delivered CSV file into records and fields.

Spark's CSV reader silently repairs malformed input: it closes quotes left open by truncation and pads
short records. Deliveries need to be validated, so these patterns split them without any repair. All
quantifiers are possessive, which keeps matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_UP_TO_SEPARATOR = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = f'(?:"{_QUOTED_BODY})?+{_UP_TO_SEPARATOR}'
_CLOSED_FIELD = f'(?:"{_QUOTED_BODY}"|(?!"))[^,]*+'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators but preserving quoted line breaks."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"), 1
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record's last field has an unclosed quote."""
    return ~record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def split_csv_fields(record: Column) -> Column:
    """Split a record into its complete fields, preserving the original quoting."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CLOSED_FIELD}),"), 1
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, keeping any text after the closing quote."""
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_BODY})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
