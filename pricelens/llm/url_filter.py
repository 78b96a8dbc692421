"""URL filtering with allow and block rules stored in sorted, memory-mapped arrays of 64-bit digests.

The rules are written once as shard files, which each executor downloads to local disk. All its tasks map the same
memory pages, so a list of many millions of rules uses no heap and the URLs are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.expressions import ascii_lower, empty_if_null
from pricelens.sources.scratch import materialize, create_scratch_folder
from pricelens.sources.tables import stored_bytes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SPARK_XXHASH_SEED = 42


@dataclass(frozen=True)
class RuleIndex:
    """Index metadata: shard file names, shard count and the maximum number of domain labels in a rule's host."""

    files: tuple[str, ...]
    n_shards: int
    most_labels: int


class RuleIndexShard:
    """A memory-mapped shard sorted by ``digest``. Each row stores the full ``key`` to resolve hash collisions."""

    def __init__(self, path: str):
        self.rows = pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()
        self.digests = self.rows["digest"].to_numpy()

    def find(
        self, keys: pa.Array, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and row indices of all matches, comparing each key with every row that has its digest."""
        starts = np.searchsorted(self.digests, digests, "left")
        hit_counts = np.searchsorted(self.digests, digests, "right") - starts
        key_indices = np.repeat(np.arange(len(keys)), hit_counts)
        row_indices = np.repeat(
            starts + hit_counts - np.cumsum(hit_counts), hit_counts
        ) + np.arange(len(key_indices))
        is_match = pc.equal(
            self.rows["key"].take(row_indices), keys.take(key_indices)
        ).to_numpy(zero_copy_only=False)
        return key_indices[is_match], row_indices[is_match]


def build_rule_index(
    rules: DataFrame, keys_per_shard: int = 500_000, max_bytes: int = 8 * 1024**3
) -> RuleIndex:
    """Build a sharded index of (``host``, ``path``, ``verdict``) rules and distribute it to the executors.

    Hosts are lowercased (ASCII only). A null or empty path matches every path; other paths get a leading slash if
    it is missing. Rules without a host, or with a verdict other than allow or block, are ignored. Among duplicate
    rules, block takes precedence. Raises ValueError if the index exceeds ``max_bytes``, the disk budget per executor.
    """
    spark = rules.sparkSession
    entries = materialize(_build_index_entries(rules))
    n_keys, max_labels = entries.agg(F.count("*"), F.max("n_labels")).first()
    n_shards = max(math.ceil(n_keys / keys_per_shard), 1)
    hashed = entries.select(
        F.xxhash64("key").alias("digest"), "key", "verdict", "path_lengths"
    )
    shards = hashed.withColumn("shard", F.pmod("digest", F.lit(n_shards))).groupBy(
        "shard"
    )

    # The text sink writes bytes unchanged, so the shards can be stored on any file system that Spark supports.
    shard_dir = f"{create_scratch_folder(spark)}/shards"
    serialized = shards.applyInArrow(_serialize_shard, "content binary").select(
        F.col("content").cast("string")
    )
    serialized.write.option("maxRecordsPerFile", 1).text(shard_dir, compression="none")
    shard_files = spark.read.format("binaryFile").load(shard_dir)
    if (size := stored_bytes(shard_files)) > max_bytes:
        raise ValueError(
            f"The rule index takes {size} bytes, and executors may only be sent {max_bytes}."
        )
    paths = [
        row.path for row in shard_files.filter("length > 0").select("path").collect()
    ]
    for path in paths:
        spark.sparkContext.addFile(path)
    return RuleIndex(
        tuple(path.rsplit("/", 1)[1] for path in paths), n_shards, max_labels or 0
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its longest matching ``rule``, and the ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties go to the rule
    with the longer host. Unmatched URLs get the ``default`` verdict, as do URLs that are null or lack ``://``,
    whose host and path are empty. All rows are preserved, and existing columns with these names are replaced.
    """

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = [RuleIndexShard(SparkFiles.get(name)) for name in index.files]
        for hosts, paths in batches:
            yield _match_longest_rules(
                hosts.to_pylist(), paths.to_pylist(), shards, index
            )

    def extract_url_part(group_index: int) -> Column:
        return F.regexp_extract(
            empty_if_null("url"), _HOST_AND_PATH_PATTERN, group_index
        )

    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": ascii_lower(extract_url_part(1)), "path": extract_url_part(2)}
    )
    matched = parsed.withColumn("rule", match_rules("host", "path"))
    return matched.withColumns(
        {
            "rule": matched["rule.rule"],
            "verdict": F.coalesce(matched["rule.verdict"], F.lit(default)),
        }
    )


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one ``key`` per rule with its ``verdict``, and one per host with the ``path_lengths`` of its rules."""
    host = ascii_lower(F.col("host"))
    path = F.regexp_replace(empty_if_null("path"), "^(?=[^/])", "/")
    rule_entry = F.struct(
        F.concat(host, path).alias("key"),
        F.col("verdict"),
        F.lit(None).alias("path_length"),
    )
    host_entry = F.struct(
        host.alias("key"),
        F.lit(None).alias("verdict"),
        F.length(path).alias("path_length"),
    )
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    by_key = valid_rules.select(F.inline(F.array(rule_entry, host_entry))).groupBy(
        "key"
    )
    entries = by_key.agg(
        F.max("verdict").alias("verdict"),
        F.collect_set("path_length").alias("path_lengths"),
    )
    return entries.withColumn(
        "n_labels", F.size(F.split(F.substring_index("key", "/", 1), r"\."))
    )


def _serialize_shard(entries: pa.Table) -> pa.Table:
    rows = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _look_up_keys(
    keys: list[str], column: str, shards: Sequence[RuleIndexShard], n_shards: int
) -> list:
    """Return the value of ``column`` for each key, or None if the key is not in the index."""
    hashes = (xxhash.xxh64_intdigest(key.encode(), _SPARK_XXHASH_SEED) for key in keys)
    digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
    key_array = pa.array(keys, pa.string())
    shard_ids = digests % n_shards
    values = [None] * len(keys)
    for shard in shards:
        key_indices = np.flatnonzero(shard_ids == shard.digests[0] % n_shards)
        match_indices, row_indices = shard.find(
            key_array.take(key_indices), digests[key_indices]
        )
        for key_index, value in zip(
            key_indices[match_indices], shard.rows[column].take(row_indices).to_pylist()
        ):
            values[key_index] = value
    return values


def _match_longest_rules(
    hosts: list[str],
    paths: list[str],
    shards: Sequence[RuleIndexShard],
    index: RuleIndex,
) -> pa.Array:
    """Find each URL's longest rule: look up its domain suffixes, then only the path prefix lengths their rules use."""
    domains = []
    for row, host in enumerate(hosts):
        labels = host.rsplit(".", index.most_labels)
        domains += [
            (row, ".".join(labels[-depth - 1 :]))
            for depth in range(min(len(labels), index.most_labels))
        ]
    path_lengths = _look_up_keys(
        [domain for _, domain in domains], "path_lengths", shards, index.n_shards
    )
    candidates = [
        (row, domain + paths[row][:length])
        for (row, domain), lengths in zip(domains, path_lengths)
        for length in lengths or ()
        if length <= len(paths[row])
    ]
    verdicts = _look_up_keys(
        [rule for _, rule in candidates], "verdict", shards, index.n_shards
    )
    best_matches = [(None, None)] * len(hosts)
    for (row, rule), verdict in zip(candidates, verdicts):
        if verdict and len(rule) >= len(best_matches[row][0] or ""):
            best_matches[row] = (rule, verdict)
    return pa.array(
        best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )
