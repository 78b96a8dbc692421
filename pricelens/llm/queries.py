"""Corpus jobs. Each applies one operator with its default settings to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.expressions import fold
from pricelens.llm.language import identify_languages, fit_language_profiles
from pricelens.llm.line_dedup import deduplicate_lines
from pricelens.llm.mixing import build_mixing_schedule
from pricelens.llm.near_duplicates import find_near_duplicate_groups
from pricelens.llm.packing import pack_pieces
from pricelens.llm.quality_classifier import train_quality_model, score_quality
from pricelens.llm.quality_rules import apply_rules, learn_rules
from pricelens.llm.tables import load, load_documents
from pricelens.llm.text_statistics import compute_text_statistics
from pricelens.llm.tokens import tokenize_into_pieces
from pricelens.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from pricelens.sources.scratch import materialize

__all__ = [
    "packed_documents",
    "source_mix",
    "near_duplicates",
    "quality_scores",
    "url_verdicts",
    "quality_verdicts",
    "deduplicated_lines",
    "document_languages",
]

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

QUALITY_SCORE_THRESHOLD = 0.7


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences, returning each piece's position and token id checksum."""
    pieces_df = tokenize_into_pieces(load_documents(spark, data_dir))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule (documents, repeat counts and order) that rebalances a token budget across sources."""
    return build_mixing_schedule(load_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return find_near_duplicate_groups(load_documents(spark, data_dir)).drop("n_rows")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on positive labels, holding out 25% for evaluation."""
    stats_df = materialize(compute_text_statistics(load_documents(spark, data_dir)))
    stats_df = stats_df.withColumn("held_out", fold("doc_id", 4) == 2)
    model = train_quality_model(
        stats_df.filter("NOT held_out"),
        load(spark, data_dir, "labels").filter("quality = 1"),
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(stats_df, model).select(
        "doc_id", "held_out", "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rule_index = build_rule_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    return apply_url_rules(load(spark, data_dir, "pages"), rule_index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base and learned quality rules, reporting the reason for any rejection."""
    stats_df = materialize(compute_text_statistics(load_documents(spark, data_dir)))
    verdicts_df = apply_rules(
        stats_df, learn_rules(stats_df, load(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, returning per-document line counts and a digest of the remaining text."""
    deduplicated_df = deduplicate_lines(load_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from profiles fitted on the language labels, holding out 20% for evaluation."""
    docs_df = load_documents(spark, data_dir).withColumn(
        "held_out", fold("doc_id", 5) == 0
    )
    profiles = fit_language_profiles(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
