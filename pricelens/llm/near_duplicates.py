"""Finding near duplicates by MinHash with tensored banding, confirmed on the full shingle sets.

Documents with equal sets are first reduced to one. Each bucket of each table then names its most typical document
as pivot, and the documents of a pivot's buckets form its *circle*. Comparing members with their pivot alone settles
nearly all circles, at a cost in proportion to their size. ``unsettled_circles`` finishes the others exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shingles import (
    BandingConfig,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from pricelens.llm.unsettled_circles import merge_candidate_components
from pricelens.operators.components import find_component_roots
from pricelens.operators.joins import join_summary, skew_aware_join
from pricelens.sources.scratch import ScratchLoop, materialize
from pricelens.sources.tables import broadcast_if_small


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least ``min_percent`` percent.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id), ``kept`` (whether that equals
    ``doc_id``) and ``n_rows`` (the row's count in the input). Documents are compared on their distinct shingles of
    ``shingle_words`` words, with ASCII letters lowercased; a shorter text is one shingle. There are no false
    positives, and ``banding.recall`` gives the probability of finding a link: by default, 0.999996 at the threshold.

    Texts that are null or have no words never match. Duplicate rows produce one result, and different texts with
    the same id produce one each. Rows with a null ``doc_id`` are excluded, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = materialize(compute_minhash_signatures(texts, shingle_words, banding))
    representatives = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    deduplicated = signatures.join(
        broadcast_if_small(representatives).toDF("digest", "doc_id"),
        ["digest", "doc_id"],
        "left_semi",
    )
    roots = _find_verified_components(
        _build_candidate_groups(deduplicated, banding),
        texts,
        min_percent,
        shingle_words,
    )

    row_counts = signatures.groupBy("doc_id", "n_shingles", "digest").agg(
        F.count("*").alias("n_rows")
    )
    digest_roots = representatives.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    component_id = F.coalesce("root", "doc_id")
    return join_summary(row_counts, digest_roots, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep one unchanged row per group from ``find_near_duplicate_groups``, plus all rows with a null ``doc_id``."""
    # Signatures and shingle sets are nearly as large as the texts, so delete them once the results are materialized.
    scratch = ScratchLoop()
    with scratch.next_pass():
        groups = find_near_duplicate_groups(docs, **settings)
    with scratch.next_pass():
        affected = broadcast_if_small(
            materialize(groups.filter("NOT kept OR n_rows > 1"))
        )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    duplicate_rows = rows.join(
        affected.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    return (
        rows.join(affected.select("doc_id"), "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _find_shared_half_keys(signatures: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return one row per document and shared half key. ``typicality`` sums the frequencies of its shared keys.

    A table key can only be shared if both of its halves are, and most documents share none.
    """
    half_keys = signatures.select(
        "doc_id", F.posexplode("halves").alias("place", "half")
    )
    shared = join_summary(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), ["half"]
    )
    key_set = F.collect_set(
        F.struct("half", (F.col("place") < banding.halves).alias("is_first"))
    ).alias("held")
    tie_break = F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) / 2**20
    documents = shared.groupBy("doc_id").agg(
        key_set, (F.sum("count") + tie_break).alias("typicality")
    )
    return materialize(documents).select("doc_id", "typicality", F.inline("held"))


def _build_candidate_groups(signatures: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return ``pivot`` and ``doc_id`` rows. Any two documents that share a table key also share a candidate group.

    Each half key is replaced by the id of the most typical document that has it. This can only merge buckets, and
    leaves each member of a duplicate group with a few table keys instead of hundreds of redundant ones.
    """
    half_keys = _find_shared_half_keys(signatures, banding)
    labelled = join_summary(
        half_keys,
        half_keys.groupBy("half").agg(F.max_by("doc_id", "typicality").alias("name")),
        ["half"],
    )
    key_sets = labelled.groupBy("doc_id", "typicality").agg(
        F.collect_set(F.when(F.col("is_first"), F.col("name"))).alias("firsts"),
        F.collect_set(F.when(~F.col("is_first"), F.col("name"))).alias("seconds"),
    )
    entries = (
        materialize(key_sets)
        .withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .select(
            F.xxhash64("first", "second").alias("table_key"), "doc_id", "typicality"
        )
    )
    buckets = entries.groupBy("table_key").agg(
        F.max_by("doc_id", "typicality").alias("pivot"), F.count("*").alias("n")
    )
    members = join_summary(entries, buckets.filter("n > 1").drop("n"), ["table_key"])
    return materialize(members.select("pivot", "doc_id").distinct())


def _find_verified_components(
    candidates: DataFrame, texts: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Return each linked ``node`` with its component ``root``. Full shingle sets are computed only for candidates."""
    members = broadcast_if_small(
        materialize(
            candidates.groupBy("doc_id").agg(F.collect_list("pivot").alias("pivots"))
        )
    )
    shingle_sets = materialize(
        compute_shingle_sets(texts.join(members, "doc_id"), shingle_words)
    )

    member_sets = shingle_sets.select(
        "doc_id", "shingles", F.explode("pivots").alias("pivot")
    ).filter("pivot != doc_id")
    pivot_sets = shingle_sets.filter("array_contains(pivots, doc_id)").selectExpr(
        "doc_id AS pivot", "shingles AS pivot_shingles"
    )
    pairs = skew_aware_join(
        member_sets, materialize(pivot_sets), ["pivot"], keys_from=candidates
    )
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "bigint"
    )
    total_size = F.size("shingles").cast("bigint") + F.size("pivot_shingles")
    overlaps = materialize(
        pairs.select(
            "pivot",
            "doc_id",
            intersection_size.alias("common"),
            total_size.alias("sizes"),
        )
    )
    edges = overlaps.filter(f"100 * common >= {min_percent} * (sizes - common)")
    return merge_candidate_components(
        candidates,
        find_component_roots(edges.select("pivot", "doc_id")),
        shingle_sets,
        min_percent,
    )
