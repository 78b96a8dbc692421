"""Exact similarity search for edges that don't involve a candidate group's pivot.

Only edges between different connected components matter, and only a document that shares enough shingles with other
components can have one. This prunes clusters that merely share a passage, as well as heavily edited copies.
The remaining documents are compared in tiles of bounded size, each emitting only the edges needed to connect its
components. The first pass assigns each document to one random tile of its cluster, which merges densely connected
components at linear cost. Only documents that are still unmerged are then compared with the whole cluster.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import release_free_memory
from pricelens.llm.expressions import index_range
from pricelens.operators.components import find_component_roots
from pricelens.operators.joins import join_summary, skew_aware_join
from pricelens.sources.scratch import materialize

# A tile compares two blocks of about BLOCK_SHINGLES shingles each. A document counts as at least MIN_SHINGLES.
BLOCK_SHINGLES = 50_000
MIN_SHINGLES = 200

_COLUMN_BATCH_SIZE = 4096


def merge_candidate_components(
    candidate_groups: DataFrame,
    roots: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Merge components with similar documents in the same candidate group and return ``node`` and ``root`` rows.

    Pivots are excluded from their own groups because they have already been compared with every member.
    """
    candidate_groups = candidate_groups.filter("pivot != doc_id")
    for assign_tiles in (_assign_random_tiles, _expand_to_all_tiles):
        clusters = materialize(_build_unresolved_clusters(candidate_groups, roots))
        if clusters.isEmpty():
            break
        candidates = materialize(
            _with_block_counts(_prune_candidates(clusters, shingle_sets, min_percent))
        )
        tiles = assign_tiles(
            skew_aware_join(shingle_sets, candidates, ["doc_id"])
        ).groupBy("leader", "low", "high")
        edges = materialize(
            tiles.applyInArrow(
                lambda tile: _find_tile_links(tile, min_percent),
                "node bigint, root bigint",
            )
        )
        if not edges.isEmpty():
            roots = find_component_roots(roots.union(edges))
        candidate_groups = candidates.filter("n_tiles > 1").select(
            F.col("leader").alias("pivot"), "doc_id"
        )
    return roots


def _build_unresolved_clusters(
    candidate_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the documents of groups that span multiple components, keyed by ``leader`` (the pivot's component)."""
    for id_column, root_column in (("doc_id", "component"), ("pivot", "leader")):
        candidate_groups = skew_aware_join(
            candidate_groups, roots.toDF(id_column, root_column), [id_column], "left"
        )
        candidate_groups = candidate_groups.withColumn(
            root_column, F.coalesce(root_column, id_column)
        )
    unresolved = (
        candidate_groups.groupBy("pivot")
        .agg(F.expr("min(component) < max(component) AS is_mixed"))
        .filter("is_mixed")
    )
    return (
        join_summary(candidate_groups, unresolved, ["pivot"])
        .select("leader", "doc_id", "component")
        .distinct()
    )


def _prune_candidates(
    clusters: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Add each document's ``size`` and drop those outside the leader component that can't reach the threshold.

    The upper bound on Jaccard similarity assumes that every shingle a document shares with other components
    also occurs in the cluster's smallest candidate.
    """
    members = clusters.groupBy("doc_id", "component").agg(
        F.bool_or(F.expr("component != leader")).alias("is_outside")
    )
    member_sets = join_summary(shingle_sets, members, ["doc_id"]).withColumn(
        "size", F.size("shingles").cast("bigint")
    )
    doc_shingles = member_sets.select(
        "doc_id", "component", "is_outside", F.explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")) & F.bool_or(
        "is_outside"
    )
    cross_component_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(spans_components.alias("is_crossing"))
        .filter("is_crossing")
        .select("shingle")
    )
    shared_shingles = join_summary(
        doc_shingles.filter("is_outside").select("doc_id", "shingle"),
        cross_component_shingles,
        ["shingle"],
    )
    shingles_and_sizes = shared_shingles.unionByName(
        member_sets.select("doc_id", "size"), allowMissingColumns=True
    )
    counts = shingles_and_sizes.groupBy("doc_id").agg(
        F.count("shingle").alias("shared"), F.min("size").alias("size")
    )

    def build_candidate_filter(min_union_expr: str) -> str:
        return (
            f"component = leader OR 100 * shared >= {min_percent} * ({min_union_expr})"
        )

    candidates = materialize(
        clusters.join(counts, "doc_id").filter(build_candidate_filter("size"))
    )
    min_sizes = candidates.groupBy("leader").agg(F.min("size").alias("smallest"))
    return join_summary(candidates, min_sizes, ["leader"]).filter(
        build_candidate_filter("size + smallest - shared")
    )


def _with_block_counts(rivals: DataFrame) -> DataFrame:
    """Add block and tile counts per cluster, dropping clusters with no documents outside the leader component."""
    is_outside = F.col("component") != F.col("leader")
    clamped_size = F.least(
        F.greatest("size", F.lit(MIN_SHINGLES)), F.lit(BLOCK_SHINGLES)
    )
    counts = rivals.groupBy("leader").agg(
        F.ceil(F.sum(clamped_size * is_outside.cast("int")) / BLOCK_SHINGLES).alias(
            "n_outer"
        ),
        F.ceil(F.sum(clamped_size * (~is_outside).cast("int")) / BLOCK_SHINGLES).alias(
            "n_inner"
        ),
        F.ceil(F.sum(clamped_size) / (2 * BLOCK_SHINGLES)).alias("n_tiles"),
    )
    return join_summary(
        rivals.select("leader", "doc_id", "component"),
        counts.filter("n_outer > 0"),
        ["leader"],
    )


def _assign_random_tiles(rivals: DataFrame) -> DataFrame:
    """Hash each document to one tile of its cluster, where it appears on both sides of the comparison."""
    return rivals.withColumns(
        dict.fromkeys(("low", "high", "block"), F.pmod(F.xxhash64("doc_id"), "n_tiles"))
    )


def _expand_to_all_tiles(rivals: DataFrame) -> DataFrame:
    """Split each cluster into blocks and replicate each document to every block pair (``low``, ``high``) it is in.

    Documents outside the leader component fill the first blocks. The rest need not be compared with each other.
    """
    is_outside = F.col("component") != F.col("leader")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    doc_hash = F.xxhash64("doc_id")
    return (
        rivals.withColumn(
            "block",
            F.when(is_outside, F.pmod(doc_hash, n_outer)).otherwise(
                n_outer + F.pmod(doc_hash, n_inner)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                index_range(F.when(is_outside, n_outer + n_inner).otherwise(n_outer))
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _find_tile_links(tile: pa.Table, min_percent: int) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    shingle_sets = [side["shingles"].combine_chunks() for side in (left, right)]
    intersection_sizes = _compute_intersection_sizes(*shingle_sets)
    size_sums = np.add.outer(
        *[side.value_lengths().to_numpy() for side in shingle_sets], dtype=np.int64
    )
    rows, columns = np.nonzero(
        100 * intersection_sizes >= min_percent * (size_sums - intersection_sizes)
    )
    nodes, roots = _find_local_component_roots(
        np.stack(
            [left["component"].to_numpy()[rows], right["component"].to_numpy()[columns]]
        )
    )
    release_free_memory()
    return pa.table({"node": nodes, "root": roots})


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every pair of a left and a right set."""
    common_values = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_values), _COLUMN_BATCH_SIZE):
        values = common_values[start : start + _COLUMN_BATCH_SIZE]
        counts += (
            _build_incidence_matrix(left, values)
            @ _build_incidence_matrix(right, values).T
        ).astype(np.int64)
    return counts


def _build_incidence_matrix(sets: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Build a matrix with 1 where a set (row) contains a value (column). ``values`` must be sorted."""
    elements = sets.flatten().to_numpy()
    rows = sets.value_parent_indices().to_numpy()
    columns = np.searchsorted(values, elements).clip(max=len(values) - 1)
    is_found = values[columns] == elements
    matrix = np.zeros((len(sets), len(values)), np.float32)
    matrix[rows[is_found], columns[is_found]] = 1
    return matrix


def _find_local_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of a 2 x N edge array and their roots. A component's root is its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while np.any((labels := parents[endpoints])[0] != labels[1]):
        np.minimum.at(parents, labels.max(axis=0), labels.min(axis=0))
        while np.any(parents[parents] != parents):
            parents = parents[parents]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]
