"""URL allowlist and blocklist filtering using a sorted array of rule digests, memory-mapped on the executors.

A rule is a host and a path prefix. Spark sorts the rules by their 64-bit xxHash and writes them as shards. All
workers on a machine share one memory-mapped copy, so millions of rules need no heap space and no shuffle of the
pages. Every digest match is verified against the stored rule, so hash collisions never affect a verdict.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    translate,
    xxhash64,
)

from starmart.llm.arrays import concat_ranges
from starmart.llm.tasks import Batches, Columns, map_partitions
from starmart.sources.filesystem import Location, TemporaryFolder
from starmart.sources.scratch import materialize_with_metrics, get_scratch_root

VERDICTS = ("allow", "block")

SHARD_BYTES = 64 << 20
MAX_INDEX_BYTES = 16 << 30
RULE_OVERHEAD_BYTES = 13


@dataclass(frozen=True)
class UrlIndex:
    """The shard files sent to this application's executors, and the rules' host label counts and path lengths."""

    shards: tuple[str, ...]
    label_counts: tuple[int, ...]
    path_lengths: tuple[int, ...]


def build_index(
    rules: DataFrame, shard_bytes: int = SHARD_BYTES, max_bytes: int = MAX_INDEX_BYTES
) -> UrlIndex:
    """Index rules with ``host``, ``path`` and ``verdict`` columns, using at most ``max_bytes`` of disk per executor.

    A null or empty path matches the whole host; other paths get a leading slash if it is missing. Rules without a
    host or with an unknown verdict are ignored. If a rule has conflicting verdicts, block takes precedence.
    """
    spark = rules.sparkSession
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/").alias("path")
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    unique_rules = valid_rules.groupBy(
        _ascii_lower(col("host")).alias("host"), path
    ).agg(expr("any(verdict = 'block') AS blocks"))
    unique_rules, metrics = materialize_with_metrics(
        unique_rules,
        size=expr(
            f"coalesce(sum(octet_length(host || path) + {RULE_OVERHEAD_BYTES}), 0)"
        ),
        label_counts=collect_set(F.size(split("host", r"\."))),
        path_lengths=collect_set(F.length("path")),
    )
    if metrics["size"] > max_bytes:
        raise ValueError(
            f"the rules need {metrics['size']} bytes on each executor, and {max_bytes} are allowed"
        )

    rule = concat("host", "path")
    entries = unique_rules.select(
        _digest(rule).alias("digest"), rule.alias("rule"), "blocks"
    )
    sorted_entries = entries.repartitionByRange(
        metrics["size"] // shard_bytes + 1, "digest"
    ).sortWithinPartitions("digest")
    # Executors added later also fetch the shards, so the files must exist for the lifetime of the application.
    index_dir = Location(
        spark, f"{TemporaryFolder(spark, get_scratch_root(spark)).path}/index"
    )
    # The text writer stores bytes unchanged, and provides Spark's file system support and retry-safe task commits.
    map_partitions(sorted_entries, _serialize_shard, "shard binary").selectExpr(
        "STRING(shard)"
    ).write.text(index_dir.path, "none")
    shards = tuple(name for name in index_dir.names() if name.startswith("part-"))
    for name in shards:
        spark.sparkContext.addFile(f"{index_dir.address()}/{name}")
    return UrlIndex(
        shards,
        tuple(sorted(metrics["label_counts"])),
        tuple(sorted(metrics["path_lengths"])),
    )


def classify_urls(
    pages: DataFrame, index: UrlIndex, default: str = "allow"
) -> DataFrame:
    """Classify each row's ``url``, returning ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path runs
    from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``. Columns other than
    ``page_id`` and ``url`` are ignored, and duplicate rows are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    passthrough_cols = parsed_urls.columns
    candidates = parsed_urls.withColumn("keys", _candidate_rule_keys(index)).withColumn(
        "digests", transform("keys", _digest)
    )

    def classify_partition(batches: Batches) -> Iterator[Columns]:
        files = (pa.memory_map(SparkFiles.get(name)) for name in index.shards)
        shards = [
            pa.ipc.open_stream(file).read_next_batch() for file in files if file.size()
        ]
        for batch in batches:
            rule, is_blocked = _match_longest_rules(
                batch["keys"], batch["digests"].flatten().to_numpy(), shards
            )
            yield [
                *batch.select(passthrough_cols).columns,
                rule,
                pc.if_else(is_blocked, "block", "allow").fill_null(default),
            ]

    return map_partitions(
        candidates, classify_partition, "rule string, verdict string", passthrough_cols
    )


def _digest(rule: Column) -> Column:
    return xxhash64(rule)


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_rule_keys(index: UrlIndex) -> Column:
    """Combine each host suffix with each path prefix, limited to the label counts and path lengths in the index."""

    def filter_sizes(sizes: tuple[int, ...], max_size: Column) -> Column:
        return F.filter(
            lit(list(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    label_counts = filter_sizes(
        index.label_counts, regexp_count("host", lit(r"\.")) + 1
    )
    host_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    path_prefixes = transform(
        filter_sizes(index.path_lengths, F.length("path")),
        lambda length: left("path", length),
    )
    return flatten(
        transform(
            host_suffixes,
            lambda host: transform(path_prefixes, lambda path: concat(host, path)),
        )
    )


def _serialize_shard(batches: Batches) -> Iterator[Columns]:
    """Serialise a partition as one Arrow record batch, allowing zero-copy reads once the file is memory-mapped."""
    if record_batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, record_batches[0].schema) as writer:
            writer.write_batch(pa.concat_batches(record_batches))
        yield [[sink.getvalue().to_pybytes()]]


def _match_longest_rules(
    key_lists: pa.ListArray, digests: np.ndarray, shards: Iterable[pa.RecordBatch]
) -> tuple[pa.Array, ...]:
    """Return the longest matching rule for each key list, and whether it blocks. Ties go to the last key."""
    keys = key_lists.flatten()
    is_matched, is_blocked = np.zeros((2, len(keys)), bool)
    for shard in shards:
        sorted_digests = shard["digest"].to_numpy()
        in_range = np.flatnonzero(
            (digests >= sorted_digests[0]) & (digests <= sorted_digests[-1])
        )
        start, end = (
            np.searchsorted(sorted_digests, digests[in_range], side)
            for side in ("left", "right")
        )
        key_indices = np.repeat(in_range, end - start)
        rule_indices = concat_ranges(start, end - start)
        is_exact_match = np.asarray(
            pc.equal(keys.take(key_indices), shard["rule"].take(rule_indices))
        )
        is_matched[key_indices[is_exact_match]] = True
        is_blocked[key_indices[is_exact_match]] = np.asarray(
            shard["blocks"].take(rule_indices[is_exact_match])
        )

    match_indices = np.flatnonzero(is_matched)
    rank = (
        pc.utf8_length(keys.take(match_indices)).to_numpy().astype(np.int64) << 32
        | match_indices
    )
    best_rank = np.full(len(key_lists), -1)
    np.maximum.at(
        best_rank, key_lists.value_parent_indices().to_numpy()[match_indices], rank
    )
    best_indices = pa.array(best_rank & 0xFFFFFFFF, mask=best_rank < 0)
    return keys.take(best_indices), pa.array(is_blocked).take(best_indices)
