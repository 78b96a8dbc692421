"""Tests for URL filtering. All hosts and rules are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm.url_filter import RuleIndexShard, build_rule_index, apply_url_rules
from tests.compare import rows

RULE_SCHEMA = "host string, path string, verdict string"


def collect_verdicts(spark, rules, urls, default="allow", **kwargs):
    pages = spark.createDataFrame(
        list(enumerate(urls)), "page_id int, url string"
    ).withColumn("rule", F.lit(0))
    index = build_rule_index(spark.createDataFrame(rules, RULE_SCHEMA), **kwargs)
    result = sorted(
        rows(apply_url_rules(pages, index, default)), key=lambda row: row["page_id"]
    )
    return [(row["rule"], row["verdict"]) for row in result]


def test_selects_longest_matching_rule_across_shards(spark):
    rng = Random(1)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xü/", k=5)))[: rng.randint(0, 6)]

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    host_paths = [generate_host_path() for _ in range(2000)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "allow")
        )
    urls = [
        f"https://{host.replace('a', 'A')}{path}?to=/x#y" for host, path in host_paths
    ]
    assert (
        collect_verdicts(
            spark,
            [(*rule, verdict) for rule, verdict in rules.items()],
            urls,
            keys_per_shard=40,
        )
        == expected
    )


def test_resolves_hash_collisions_by_comparing_keys(tmp_path):
    shard = pa.table({"digest": [-5, 7, 7, 7], "key": ["low", "one", "two", "three"]})
    with pa.ipc.new_stream(str(tmp_path / "shard"), shard.schema) as stream:
        stream.write_table(shard)
    keys = pa.array(["two", "other", "low", "three", "one"])
    digests = np.array([7, 7, -5, 7, 9])
    query_indices, shard_indices = RuleIndexShard(str(tmp_path / "shard")).find(
        keys, digests
    )
    assert (query_indices.tolist(), shard_indices.tolist()) == ([0, 2, 3], [2, 0, 3])


def test_handles_edge_case_rules_and_urls(spark):
    rules = [
        ("X.example", None, "allow"),
        ("x.example", "", "block"),
        ("y.example", "p", "allow"),
    ] * 2
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("z.example", "/", None),
        ("z.example", "/", "perhaps"),
    ]
    long_url = f"http://{'a.' * 100_000}y.example/p{'q' * 100_000}"
    urls = [
        "http://x.example",
        "http://x.example",
        long_url,
        None,
        "",
        "x.example",
        "://",
        "http://z.example/",
    ]
    expected = (
        [("x.example", "block")] * 2
        + [("y.example/p", "allow")]
        + [(None, "block")] * 5
    )
    assert collect_verdicts(spark, rules, urls, default="block") == expected


def test_uses_default_verdict_without_rules(spark):
    assert collect_verdicts(spark, [], ["http://x.example/"]) == [(None, "allow")]


def test_rejects_index_too_large_for_executors(spark):
    with pytest.raises(ValueError, match="bytes"):
        collect_verdicts(spark, [("x.example", "/", "block")], [], max_bytes=10)
