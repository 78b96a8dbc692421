"""Fuzzy matching of model names, joining on short signatures to avoid comparing all pairs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import integer_divide
from pricelens.functions.text import fingerprint
from pricelens.operators.components import find_component_roots
from pricelens.operators.joins import join_summary, self_join_on_keys
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import broadcast_if_small, repartition_if_small

# Names of up to this many trigrams are matched by pairs of trigrams, longer ones by single trigrams.
ALL_PAIRS_LIMIT = 40

# The text around a wildcard slot is encoded as two hashes, which keeps very long names cheap to shuffle.
SLOT_COLUMNS = ("slot_a", "slot_b")


def find_similar_names(
    names: DataFrame, block_keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find all pairs of distinct ``model`` names in a block with trigram Jaccard similarity of at least ``threshold``.

    Uses prefix filtering, with trigrams sorted by ascending frequency. Two sets with sufficient overlap
    must have their two rarest shared trigrams in both prefixes, so only names that share such a pair
    are compared. There are no false negatives.
    """
    occurrences = repartition_if_small(materialize(names)).select(
        *block_keys, "model", F.explode(_trigrams("model")).alias("gram")
    )
    frequencies = occurrences.groupBy(*block_keys, "gram").agg(
        F.count("*").alias("frequency")
    )
    sorted_trigrams = materialize(
        join_summary(occurrences, frequencies, (*block_keys, "gram"))
        .groupBy(*block_keys, "model")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "gram")))["gram"].alias(
                "grams"
            ),
            F.count("*").cast("int").alias("size"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(gram), 64))) AS bits"),
        )
    )
    signatures = _with_signatures(
        repartition_if_small(sorted_trigrams), block_keys, threshold
    )
    total_size = F.col("first_size") + F.col("second_size")
    intersection_size = F.col("shared")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )

    # Each differing bit implies at least one trigram that occurs in only one of the two names.
    hamming_distance = F.expr("bit_count(first_bits ^ second_bits)")
    max_overlap = F.least(
        "first_room", "second_room", F.shiftright(total_size - hamming_distance, 1)
    )
    candidates = materialize(
        self_join_on_keys(
            signatures.select(
                "signature", *block_keys, "model", "size", "bits", "room"
            ),
            ["signature", *block_keys],
        )
        .filter(meets_threshold(max_overlap) & F.expr("first_model < second_model"))
        .select(*block_keys, "first_model", "second_model", "first_size", "second_size")
        .distinct()
    )
    return (
        repartition_if_small(candidates)
        .withColumn(
            "shared",
            F.size(
                F.array_intersect(_trigrams("first_model"), _trigrams("second_model"))
            ),
        )
        .filter(meets_threshold(intersection_size))
        .select(
            *block_keys,
            "first_model",
            "second_model",
            (intersection_size / (total_size - intersection_size)).alias("similarity")
        )
    )


def _trigrams(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit("(?s)(?=(...))."), 1))


def _with_signatures(
    sorted_trigrams: DataFrame, block_keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return one row per name and signature, with an upper bound (``room``) on an overlap starting there."""
    grams = F.col("grams")
    size = F.col("size")
    pos = F.col("at")
    earlier_pos = F.col("before")
    min_overlap = integer_divide(
        size * threshold.numerator + threshold.denominator - 1,
        F.lit(threshold.denominator),
    ).cast("int")
    # Use single trigrams when one shared trigram is enough, and for any name that could match a long name.
    single_signatures = (
        sorted_trigrams.filter(
            (min_overlap == 1) | (size > int(ALL_PAIRS_LIMIT * threshold))
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), size - min_overlap)))
        .withColumns(
            {"signature": F.xxhash64(*block_keys, grams[pos]), "room": size - pos}
        )
    )
    pair_signatures = (
        sorted_trigrams.filter(size.between(2, ALL_PAIRS_LIMIT))
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(1), F.least(size - min_overlap + 1, size - 1))),
        )
        .withColumn("before", F.explode(F.sequence(F.lit(0), pos - 1)))
        .withColumns(
            {
                "signature": F.xxhash64(*block_keys, grams[earlier_pos], grams[pos]),
                "room": size - pos + 1,
            }
        )
    )
    return single_signatures.unionByName(pair_signatures.drop("before"))


def find_most_frequent_neighbours(
    names: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Add each name's most frequent neighbour one non-digit edit away, as ``usual_model`` and ``usual_offers``.

    Expects distinct names with ``n_offers``. Only names with a more frequent neighbour are returned.
    """
    most_frequent = F.max(
        F.struct(F.col("n_offers").alias("usual_offers"), "name_id")
    ).over(Window.partitionBy(*SLOT_COLUMNS))
    names_with_id = materialize(
        names.withColumn("name_id", fingerprint(*block_keys, "model"))
    )
    top_neighbours = (
        _slots(names_with_id, block_keys, "name_id", "n_offers")
        .withColumn("leader", most_frequent)
        .filter("leader.usual_offers > n_offers")
        .groupBy("name_id")
        .agg(F.max("leader").alias("leader"))
        .selectExpr("name_id", "leader.usual_offers", "leader.name_id AS usual_id")
        .join(
            names_with_id.selectExpr("name_id AS usual_id", "model AS usual_model"),
            "usual_id",
        )
    )
    return names_with_id.join(top_neighbours, "name_id").drop("name_id", "usual_id")


def cluster_spellings(names: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Cluster distinct names with ``n_offers`` into connected components linked by single non-digit edits.

    Adds ``canonical_model``, the cluster's most frequent spelling, and ``n_spellings``.
    """
    names_with_id = materialize(
        names.withColumn("name_id", fingerprint(*block_keys, "model"))
    )
    min_id_in_slot = F.min("name_id").over(Window.partitionBy(*SLOT_COLUMNS))
    edges = _slots(names_with_id, block_keys, "name_id").select(
        "name_id", min_id_in_slot.alias("first_id")
    )
    roots = broadcast_if_small(find_component_roots(edges))
    clustered = names_with_id.join(
        roots.withColumnRenamed("node", "name_id"), "name_id", "left"
    ).withColumn("root", F.coalesce("root", "name_id"))
    clusters = clustered.groupBy("root").agg(
        F.min_by("model", F.struct(-F.col("n_offers"), "model")).alias(
            "canonical_model"
        ),
        F.count("*").alias("n_spellings"),
    )
    return join_summary(clustered, clusters, ["root"]).drop("root", "name_id")


def _slots(
    names: DataFrame, block_keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per name and wildcard slot: an insertion point or a non-digit character.

    Names that share a slot differ only at that position, so they are one edit apart and their number is
    bounded by the alphabet size. The prefix and suffix around a slot are encoded as cumulative hashes of
    their characters and offsets from the respective end of the name, so the cost is linear in name length.
    """
    pos = F.col("at")
    character = F.col("character")
    slot_char = F.col("filler")
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    characters = (
        names.repartition(num_partitions, "name_id")
        .select(
            *passthrough_cols,
            fingerprint(*block_keys).alias("scope"),
            F.length("model").alias("length"),
            "model"
        )
        .select(
            "*",
            F.posexplode(F.regexp_extract_all("model", F.lit("(?s).?"), 0)).alias(
                "at", "character"
            ),
        )
        .drop("model")
    )
    name_window = Window.partitionBy("name_id").orderBy("at")
    preceding_window = name_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_prefix_and_suffixes(seed: str) -> Column:
        forward_hash, reverse_hash = (
            F.xxhash64(F.lit(seed), offset, character)
            for offset in (pos, F.col("length") - pos)
        )
        preceding_hash = F.zeroifnull(F.bit_xor(reverse_hash).over(preceding_window))
        suffix_hash = (
            F.bit_xor(reverse_hash).over(full_window).bitwiseXOR(preceding_hash)
        )
        return F.array(
            F.zeroifnull(F.bit_xor(forward_hash).over(preceding_window)),
            suffix_hash,
            suffix_hash.bitwiseXOR(reverse_hash),
        )

    slot_hashes = [
        F.xxhash64(
            "scope", F.col(slot_col)[0], F.col(slot_col)[1 + F.length(slot_char)]
        ).alias(slot_col)
        for slot_col in SLOT_COLUMNS
    ]
    return (
        characters.withColumns(
            {slot_col: hash_prefix_and_suffixes(slot_col) for slot_col in SLOT_COLUMNS}
        )
        .withColumn(
            "filler", F.explode(F.array_distinct(F.array(character, F.lit(""))))
        )
        .filter(~slot_char.between("0", "9"))
        .select(*passthrough_cols, *slot_hashes)
    )
