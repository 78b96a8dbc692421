"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py <data folder> <output folder>``.

Each stage reads the full output of the previous stage and fits any statistics it needs on that input alone. All stages
except the last preserve the input columns. See each operator for its edge cases; overall, documents with no letters
are dropped in the first stage, duplicate rows are removed in the third, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.language import filter_by_language, fit_language_profiles
from pricelens.llm.line_dedup import drop_repeated_lines
from pricelens.llm.mixing import mix_documents
from pricelens.llm.near_duplicates import drop_near_duplicates
from pricelens.llm.packing import pack_pieces
from pricelens.llm.tables import load
from pricelens.llm.tokens import tokenize_into_pieces
from pricelens.session import build_session
from pricelens.sources.editions import publish
from pricelens.sources.scratch import resolve_output_folder, short_lived_scratch
from pricelens.sources.tables import repartition_if_small


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labeled languages, or all documents if there are no labels."""
    docs = repartition_if_small(docs)
    return filter_by_language(docs, fit_language_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that already appear in an earlier document and recompute ``n_chars``."""
    return drop_repeated_lines(repartition_if_small(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates. A text without words is a group of its own."""
    return drop_near_duplicates(repartition_if_small(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to their target weights, excluding documents with no words."""
    return mix_documents(repartition_if_small(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their token ``ids``, into sequences of 4,096 tokens."""
    packed = pack_pieces(tokenize_into_pieces(repartition_if_small(docs)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet and reloading it for the next."""
    output_folder = resolve_output_folder(spark, output_dir)
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived_scratch():
            docs = publish(stage(spark, docs, sf_dir), f"{output_folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="folder that gets a subfolder for each stage"
    )
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.data_dir, given.output_dir)
