"""Schemas and loaders for the Parquet tables read by the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.tables import load_columns, repartition_if_small

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the columns in a table's schema, raising ``InputError`` if the table or any column is missing."""
    return load_columns(spark, data_dir, table_name, TABLE_SCHEMAS[table_name])


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(load(spark, data_dir, "documents"))
