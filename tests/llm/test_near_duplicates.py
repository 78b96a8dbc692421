from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from pricelens.llm import unsettled_circles
from pricelens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pricelens.llm.shingles import (
    BandingConfig,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from pricelens.sources import scratch, tables
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import empty_table
from tests.compare import values
from tests.llm.corpus import by_id, documents, generate_text


def brute_force_clusters(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([groups[left], groups[right]])
            groups = [low if group == high else group for group in groups]
    return [(i, len(shingles[i]), group, i == group) for i, group in enumerate(groups)]


def generate_edge_case_texts():
    """Generate pairs on both sides of the threshold, a long chain, a sparse cluster, and texts sharing a passage."""
    rng, texts = Random(1), []
    for seed in range(40):
        texts += [generate_text(seed, 104), generate_text(seed, 78 + seed % 2)]
    texts += [
        generate_text("chain", 900)[start : start + 104] for start in range(0, 780, 13)
    ]
    for _ in range(150):
        edit_positions = rng.sample(range(0, 120, 6), rng.randint(2, 5))
        texts.append(
            [
                "slip" if i in edit_positions else word
                for i, word in enumerate(generate_text("cloud", 120))
            ]
        )
    texts += [
        generate_text("passage", 60) + generate_text(f"own {i}", rng.randint(5, 40))
        for i in range(150)
    ]
    texts += [
        ["Copy", "of", "THIS"],
        ["copy", "of", "this"],
        ["Ä"],
        ["ä"],
        ["a", "b"],
        ["b", "a"],
    ] * 10
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("as_if_large", [False, True])
def test_groups_match_brute_force_clusters(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(unsettled_circles, "BLOCK_SHINGLES", 4000)
        monkeypatch.setattr(tables, "BROADCAST_LIMIT_BYTES", -1)
    texts = generate_edge_case_texts()
    groups = find_near_duplicate_groups(documents(spark, texts))
    assert values(
        groups, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts)


def test_finds_non_pivot_edges_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(unsettled_circles, "BLOCK_SHINGLES", 8000)
    texts = ["a pivot like no other text", *generate_edge_case_texts()]
    shingles = materialize(compute_shingle_sets(documents(spark, texts), 5))
    empty_roots = empty_table(spark, "node bigint, root bigint")
    roots = unsettled_circles.merge_candidate_components(
        shingles.selectExpr("0L AS pivot", "doc_id"), empty_roots, shingles, 75
    )
    assert values(roots, "node", "root") == [
        (i, group)
        for i, _, group, is_root in brute_force_clusters(texts)
        if not is_root
    ]


def test_non_members_are_compared_with_every_block_of_largest_component(
    spark, monkeypatch
):
    monkeypatch.setattr(unsettled_circles, "BLOCK_SHINGLES", 1000)
    texts = [
        " ".join(generate_text(seed, length))
        for length in (104, 79)
        for seed in range(40)
    ]
    shingles = materialize(compute_shingle_sets(documents(spark, texts), 5))
    largest_component = spark.range(1, 40).selectExpr("id AS node", "0L AS root")
    roots = unsettled_circles.merge_candidate_components(
        shingles.selectExpr("0L AS pivot", "doc_id"), largest_component, shingles, 75
    )
    assert values(roots, "node", "root") == [
        (node, 0) for node in range(1, 80) if node != 40
    ]


def test_half_key_collision_rate_matches_recall_model(spark):
    texts = [
        " ".join(generate_text(seed, length))
        for seed in range(300)
        for length in (104, 79)
    ]
    signatures = by_id(
        compute_minhash_signatures(documents(spark, texts), 5, BandingConfig())
    )
    matches = [
        a == b
        for i in range(0, 600, 2)
        for a, b in zip(signatures[i]["halves"], signatures[i + 1]["halves"])
    ]
    assert sum(matches) / len(matches) == pytest.approx(0.75**3, abs=0.02)
    assert BandingConfig().recall(0.75) > 0.999996


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    data = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    docs = spark.createDataFrame(data, "doc_id int, text string")
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("kept", "row", "digest", "n_rows")}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert values(deduped_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 1, 3, 4, 5)
    ]


def test_drop_near_duplicates_cleans_up_intermediate_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: tmp_path.as_uri())
    deduped_df = drop_near_duplicates(
        documents(
            spark, [" ".join(generate_text(1, length)) for length in (104, 100, 20)]
        )
    )
    assert values(deduped_df, "doc_id") == [0, 2]
    assert len(list(tmp_path.rglob("rows"))) == 1
