"""Parse delivered CSV files into records. Files are split independently, so a corrupt file can't affect others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    has_unclosed_quote,
    unquote_field,
)
from pricelens.functions.dates import strict_date
from pricelens.functions.text import null_if_missing
from pricelens.schema import RECORD_COLUMNS

SOURCE_LOCATION_COLUMNS = ("file_id", "file_path", "line_no")

VALID = "good"
HEADER = "header"
BLANK = "blank"
MALFORMED_KINDS = ("open_quote", "field_count")

_HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in RECORD_COLUMNS) + r"\z"
)


def records_of_texts(files: DataFrame) -> DataFrame:
    """Split ``csv_text`` into one ``line`` per record, with a 1-based ``line_no``. ``is_cut`` flags truncated files."""
    text = F.col("csv_text")
    flagged = files.select(
        "file_id",
        "file_path",
        ((text != "") & ~text.endswith("\n")).alias("is_cut"),
        text,
    )
    records = flagged.select(
        "*", F.posexplode(split_csv_records(text)).alias("line_no", "line")
    ).drop("csv_text")
    return records.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Add each record's ``kind`` and its ten text columns, mapped by position, with missing-value markers as null.

    The raw text in ``line`` is kept only for malformed records.
    """
    line, fields = F.col("line"), F.col("fields")
    kind = (
        F.when(line == "", BLANK)
        .when(line.contains('"') & has_unclosed_quote(line), "open_quote")
        .when(F.size(fields) != len(RECORD_COLUMNS), "field_count")
        .when(line.rlike(_HEADER_PATTERN), HEADER)
        .otherwise(VALID)
    )
    return (
        records.withColumn("fields", split_csv_fields(line))
        .withColumns(
            {"kind": kind}
            | {
                name: unquote_field(F.get(fields, index))
                for index, name in enumerate(RECORD_COLUMNS)
            }
        )
        .withColumns({name: null_if_missing(F.col(name)) for name in RECORD_COLUMNS})
        .withColumn("line", F.when(F.col("kind").isin(*MALFORMED_KINDS), line))
        .drop("fields")
    )


def select_valid_records(parsed_records: DataFrame) -> DataFrame:
    """Return the well-formed records, with their source file and line number."""
    return parsed_records.filter(F.col("kind") == VALID).select(
        *SOURCE_LOCATION_COLUMNS, *RECORD_COLUMNS
    )


def select_malformed_records(parsed_records: DataFrame) -> DataFrame:
    """Return the malformed records, with their source location, rejection reason and raw text."""
    malformed = parsed_records.filter(F.col("kind").isin(*MALFORMED_KINDS))
    return malformed.select(
        *SOURCE_LOCATION_COLUMNS, F.col("kind").alias("reason"), "line"
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Count headers, valid records, malformed records and invalid dates per file, and flag truncated files."""
    kind = F.col("kind")
    date = strict_date(F.col("scraping_date"))
    counts = (
        parse_csv_records(records)
        .groupBy("file_id", "file_path")
        .agg(
            F.bool_or("is_cut").alias("is_cut"),
            F.count_if(kind == HEADER).alias("n_headers"),
            F.count_if(kind == VALID).alias("n_good"),
            F.count_if(kind.isin(*MALFORMED_KINDS)).alias("n_malformed"),
            F.count_if((kind == VALID) & date.isNull()).alias("n_bad_dates"),
        )
    )
    return counts.selectExpr(
        *(
            "file_id",
            "file_path",
            "n_headers",
            "n_good",
            "n_malformed",
            "n_bad_dates",
            "is_cut",
        ),
        "n_headers = 1 AND n_malformed = 0 AND n_bad_dates = 0 AND NOT is_cut AS is_sound",
    )
