"""Group near-duplicate documents by SimHash (Charikar, 2002), using BK-trees for Hamming distance search.

1. Deduplicate the fingerprints, so later steps process exact duplicates as a single entry.
2. Split the 64 bits into blocks. Fingerprints within the radius differ in at most that many blocks
   (Manku, Jain and Das Sarma, 2007), so they share a *shard* keyed by their matching blocks.
3. Build and search a BK-tree for each shard within its task. An oversized shard is split into
   several trees of bounded size, which are broadcast to the tasks that hold the rest of the shard.
   A shard that would need too many trees is first split as in step 2, on the bits that vary within it.
4. Emit only a spanning forest of each task's matches, then group by connected components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.llm import bktree
from gridhaul.llm.batches import digests, flatten_values, map_text_batches, chunk_bounds
from gridhaul.llm.columns import (
    join_as_struct,
    select_with_document_key,
    document_key,
    exclude_documents,
)
from gridhaul.operators.graph import connected_components
from gridhaul.operators.joins import (
    broadcast_if_small,
    skew_join,
    repartition_for_fanout,
    union_all,
)
from gridhaul.runtime import as_table, saved_counting

_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_NODE_BATCH_SIZE = 1 << 16
# Use more blocks when random collisions alone would make shards larger than this.
_TARGET_SHARD_SIZE = 256
# Trees within a shard are searched pairwise, so a shard that needs more than this many is split again.
_MAX_TREES_PER_SHARD = 16


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = 1024
) -> DataFrame:
    """Assign each input row to a near-duplicate group, a connected component of similar fingerprints.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    forms a single shingle. Null, empty and blank texts get fingerprint zero, which is matched like any other.

    Args:
        docs: Documents with ``doc_id`` and ``text``; other columns are ignored.
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance between matching fingerprints.
        tree_size: Approximate maximum number of fingerprints per tree. Does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's
        smallest id; null only if all ids are null) and ``keep`` (true for the rows of one document with that id).
    """
    simhash = map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprinted = as_table(
        select_with_document_key(docs, simhash.alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *document_key())
    distinct, count = saved_counting(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        save=as_table,
    )

    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), count, radius, tree_size
    )
    members = as_table(
        skew_join(
            distinct, connected_components(edges), {"node": "fingerprint"}, "inner"
        )
    )
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = skew_join(members, canonical_docs, ["component"], "inner").select(
        "fingerprint", "leader"
    )
    groups = distinct.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) as leader"
    )
    return skew_join(fingerprinted, groups, ["fingerprint"]).select(
        *fingerprinted.columns,
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("keep"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, with the smallest id and all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    duplicates = (
        groups.groupBy(*document_key(), "keep").count().where("not keep or count > 1")
    )
    duplicates, num_repeated = saved_counting(duplicates, "keep", save=as_table)
    unique_docs = exclude_documents(docs, duplicates)
    if not num_repeated:
        return unique_docs
    repeated_docs, struct_col = join_as_struct(
        docs,
        broadcast_if_small(duplicates.where("keep"), num_repeated),
        document_key(),
        "inner",
    )
    return unique_docs.union(
        repeated_docs.dropDuplicates([struct_col]).drop(struct_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, radius: int, tree_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all fingerprint pairs within ``radius``.

    ``fingerprints`` must hold ``count`` distinct fingerprints.
    """
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_shard_masks(count, radius))
    )
    entries = fingerprints.withColumn("mask", F.explode(masks))
    entries = entries.selectExpr(
        "xxhash64(mask, fingerprint & mask) as shard", "fingerprint"
    )
    entries, has_oversized_shards = split_oversized_shards(entries, radius, tree_size)
    trees = (
        entries.groupBy(
            "shard", F.expr("pmod(xxhash64(fingerprint), pieces)").alias("piece")
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
        .where("size(nodes) > 1 or piece is not null")
        .withColumn("edges", F.arrow_udf(bktree.grow, "array<long>")("nodes"))
    )
    if has_oversized_shards:
        trees = as_table(trees)
    searches = trees.selectExpr("nodes", "edges", "nodes as probes")
    if has_oversized_shards:
        searches = searches.union(
            _build_cross_tree_searches(trees.where("piece is not null"))
        )
    return searches.mapInArrow(
        partial(_build_spanning_edges, radius=radius), "a long, b long"
    )


def build_shard_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one."""
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31")
    key_bits = math.log2(max(count / _TARGET_SHARD_SIZE, 1))
    num_key_blocks = next((n for n in (1, 2) if 64 * n / (radius + n) >= key_bits), 3)
    num_blocks = radius + num_key_blocks
    blocks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def split_oversized_shards(
    entries: DataFrame, radius: int, tree_size: int
) -> tuple[DataFrame, bool]:
    """Split shards repeatedly to limit the number of trees per shard.

    Fingerprints within ``radius`` that shared a shard still share one afterwards.

    Returns:
        A DataFrame of ``shard``, ``fingerprint`` and ``pieces`` (the tree count, set only for shards that
        need more than one tree), and a flag indicating whether any input shard needed more than one.
    """
    results = []
    while True:
        shard_stats = entries.groupBy("shard").agg(
            F.expr(f"ceil(count(*) / {tree_size}) as pieces"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) as varying"),
        )
        needs_split = (
            f"pieces > {_MAX_TREES_PER_SHARD} and bit_count(varying) > {radius}"
        )
        blocks_sql = f"if({needs_split}, {_split_mask_sql('varying', radius + 1)}, null) as blocks"
        oversized, count = saved_counting(
            shard_stats.where("pieces > 1").selectExpr("shard", "pieces", blocks_sql),
            save=as_table,
        )
        joined = skew_join(entries, broadcast_if_small(oversized, count), ["shard"])
        results.append(joined.where("blocks is null").drop("blocks"))
        if not count or oversized.where("blocks is not null").isEmpty():
            return union_all(results), bool(count) or len(results) > 1
        exploded = joined.withColumn("block", F.explode("blocks"))
        entries = as_table(
            exploded.selectExpr(
                "xxhash64(shard, block, fingerprint & block) as shard", "fingerprint"
            )
        )


def _split_mask_sql(mask: str, num_blocks: int) -> str:
    """Build SQL that distributes the set bits of ``mask`` round-robin across an array of ``num_blocks`` masks."""
    set_bits = f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"
    block_bits = f"filter({set_bits}, (bit, place) -> place % {num_blocks} = block)"
    return f"transform(sequence(0, {num_blocks - 1}), block -> aggregate({block_bits}, 0L, (so_far, bit) -> so_far | (1L << bit)))"


def _build_cross_tree_searches(trees: DataFrame) -> DataFrame:
    """Join each tree to the later pieces of its shard, by broadcast or, for large node counts, by shuffle."""
    num_nodes = trees.selectExpr("sum(size(nodes))").first()[0]
    probes = repartition_for_fanout(
        trees.selectExpr("shard", "piece as probing", "nodes as probes"),
        "shard",
        "probing",
    )
    searches = probes.join(broadcast_if_small(trees, num_nodes), "shard").where(
        "piece < probing"
    )
    return searches.select("nodes", "edges", "probes")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        for _ in range(0, len(words), _SHINGLE_BATCH_SIZE):
            hashes = digests(islice(shingles, _SHINGLE_BATCH_SIZE))
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            bit_votes[row] += 2 * bit_counts.astype(np.int64) - len(hashes)
    return pa.array(np.packbits(bit_votes > 0).view(np.int64))


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each matched fingerprint to the smallest in its component, to avoid emitting every matching pair."""
    for batch in batches:
        for start, stop in chunk_bounds(
            batch["nodes"].value_lengths().to_numpy(), _NODE_BATCH_SIZE
        ):
            nodes, edges, probes = batch[start:stop].columns
            fingerprints = np.union1d(
                flatten_values(nodes)[0], flatten_values(probes)[0]
            )
            parents = np.arange(len(fingerprints))
            for pairs in bktree.search(nodes, edges, probes, radius):
                parents = _union_components(
                    parents, *np.searchsorted(fingerprints, pairs)
                )
            is_child = fingerprints != fingerprints[parents]
            yield pa.record_batch(
                {"a": fingerprints[parents][is_child], "b": fingerprints[is_child]}
            )


def _union_components(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
