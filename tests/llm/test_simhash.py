import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gridhaul.llm import bktree, queries
from gridhaul.llm.simhash import (
    split_oversized_shards,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_shard_masks,
)
from tests.exports import assert_rows
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) & ALL_BITS).bit_count()


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def group_within_radius(values, radius=3):
    return reference_components(
        values,
        (
            pair
            for pair in combinations(set(values), 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def brute_force_groups(rows):
    fingerprints = [(row[0], simhash(row[1])) for row in rows]
    components = group_within_radius([value for _, value in fingerprints])
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def generate_clustered_fingerprints(seed, count):
    """Generate clustered fingerprints, deriving most by flipping a few bits of an earlier one."""
    rng = random.Random(seed)
    values = [0, ALL_BITS, 1 << 63]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    return sorted(set(map(signed, values)))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bktree_radius_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bktree, "_VISITS_PER_STEP", 500)
    trees = [
        generate_clustered_fingerprints(1, 300),
        [5],
        generate_clustered_fingerprints(2, 40),
    ]
    probes = [generate_clustered_fingerprints(1, 400), [4, 5, 1 << 40], []]
    nodes = pa.array(trees, pa.list_(pa.int64()))
    matches = bktree.search(
        nodes, bktree.grow(nodes), pa.array(probes, nodes.type), radius
    )
    expected = [
        (p, n)
        for tree, tree_probes in zip(trees, probes)
        for p in tree_probes
        for n in tree
        if hamming_distance(p, n) <= radius
    ]
    assert sorted(map(tuple, np.hstack(list(matches)).T.tolist())) == sorted(expected)


@pytest.mark.parametrize(
    "count, masks", [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_shard_masks_scale_with_corpus_size_without_false_negatives(count, masks):
    shard_masks = build_shard_masks(count, 3)
    assert len(shard_masks) == masks
    for bits in combinations(range(64), 3):
        flip_mask = sum(1 << bit for bit in bits)
        assert any(mask & flip_mask == 0 for mask in shard_masks)


@pytest.mark.parametrize("tree_size, task_size", [(1024, 10**6), (8, 10**6), (8, 5)])
def test_components_match_for_single_tree_broadcast_and_shuffle(
    spark, rows_per_task, tree_size, task_size
):
    rows_per_task(task_size)
    values = generate_clustered_fingerprints(3, 500)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    assert reference_components(
        values,
        find_near_duplicate_edges(fingerprints_df, len(values), 3, tree_size).collect(),
    ) == group_within_radius(values)


def test_dense_cluster_stays_connected_with_bounded_edge_count(spark):
    values = [(1 << a) | (1 << b) for a, b in combinations(range(40), 2)]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": values})), len(values), 3, 1024
    ).collect()
    assert (
        len(edges) < 4 * len(values)
        and len(set(reference_components(values, edges).values())) == 1
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_splitting_oversized_shard_preserves_near_duplicate_pairs(spark, radius):
    rng = random.Random(4)
    varying_bits = [0, 63, *range(5, 60, 3)]
    near_duplicates = (
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(0, 6)))
        for _ in range(900)
    )
    values = sorted(
        {*map(signed, near_duplicates), *generate_clustered_fingerprints(5, 20)}
    )
    entries_df = spark.createDataFrame(
        pa.table({"shard": [0] * len(values), "fingerprint": values})
    )
    resharded_rows = split_oversized_shards(entries_df, radius, tree_size=4)[
        0
    ].collect()
    assert max(Counter(row.shard for row in resharded_rows).values()) <= 16 * 4
    shards = defaultdict(set)
    for row in resharded_rows:
        shards[row.fingerprint].add(row.shard)
    assert all(
        shards[a] & shards[b]
        for a, b in combinations(values, 2)
        if hamming_distance(a, b) <= radius
    )


@pytest.fixture
def rows():
    original = generate_text(1, 3000)
    near_duplicates = [
        (10 + n, original.upper().replace(" ", "\t ", n)) for n in range(5)
    ] + [(3, original + " more")]
    return [
        *near_duplicates,
        (20, "one"),
        (21, "one two"),
        (22, "ÉA"),
        (23, "éa"),
        (None, original),
        *edge_case_rows(70_000),
    ]


def test_edge_case_groups_match_brute_force(spark, rows):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows), "fingerprint")
    )
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in brute_force_groups(rows)
    ]
    assert_rows(groups_df.select("doc_id", "fingerprint", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (3, 20, 21, 22, 23, 901, 904, 905, 906, 906, None, -5)],
    )


def test_job_matches_brute_force(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_groups(rows)
    ]
    assert_rows(queries.simhash_groups(spark, small.folder), expected)
