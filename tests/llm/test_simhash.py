"""Tests that SimHash near-duplicate groups match brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from habitmill.llm import bk_trees, graph, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    table,
    add_colliding_columns,
    split_words,
)
from tests.support import get_physical_plan


def compute_reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(rng):
    """Generate random values, a cluster differing only in low bits, and a chain of 4-bit flips."""
    values = {rng.getrandbits(64) for _ in range(300)} | {
        rng.getrandbits(22) for _ in range(300)
    }
    chain_value = rng.getrandbits(64)
    for step in range(100):
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), 5 if step % 25 == 0 else 4)
        )
        values.add(chain_value)
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [generate_random_text(rng, 300) for _ in range(12)]
    texts += [
        f"{text.upper()} {generate_random_text(rng, num_extra_words)}"
        for text in texts[:6]
        for num_extra_words in (0, 2, 9, 25)
    ]
    texts += [texts[0]] * 20 + EDGE_CASE_TEXTS + [generate_random_text(rng, 30_000)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "other"),
        (None, texts[5]),
        (None, "nameless"),
    ]


def test_fingerprints_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a b c d",
        "a b c d e",
        "x\ty\nz  w\rx y z w x y z w",
        "É é",
    ]
    actual = simhash.fingerprints(pa.array(texts), 4).view(np.uint64).tolist()
    assert actual == [compute_reference_fingerprint(text) for text in texts]


def test_groups_and_deduplicated_rows_match_brute_force(spark, corpus):
    fingerprints = [compute_reference_fingerprint(text) for _, text in corpus]
    groups = components(fingerprints, find_pairs_within_radius(set(fingerprints), 4))
    assert any(len(members) > 1 for members in groups.values())

    def get_min_doc_id(fingerprint):
        ids = (
            i
            for (i, _), other in zip(corpus, fingerprints)
            if other in groups[fingerprint]
        )
        return min(set(ids) - {None}, default=None)

    docs = add_colliding_columns(documents(spark, corpus), "fingerprint")
    expected = [
        (i, f"{value:016x}", get_min_doc_id(value))
        for (i, _), value in zip(corpus, fingerprints)
    ]
    assert to_sorted_tuples(
        simhash.near_duplicate_groups(docs).collect()
    ) == to_sorted_tuples(expected)

    deduped = simhash.drop_near_duplicates(docs).collect()
    assert len(deduped) == len(
        {groups[compute_reference_fingerprint(row.text)] for row in deduped}
    )
    assert len(deduped) == len(set(groups.values()))
    assert all(
        row.doc_id == get_min_doc_id(compute_reference_fingerprint(row.text))
        for row in deduped
    )
    assert (
        preserves_colliding_columns(deduped) and deduped[0].__fields__ == docs.columns
    )


def test_bk_tree_keys_children_by_distance_and_finds_all_pairs_within_radius():
    fingerprints = make_clustered_fingerprints(random.Random(2))
    slots = bk_trees.build_trees(np.zeros(len(fingerprints)), fingerprints)
    parents, distances = np.divmod(slots[1:], bk_trees.EDGES_PER_NODE)
    assert len(set(slots)) == len(slots)
    assert (
        np.bitwise_count((fingerprints[1:] ^ fingerprints[parents]).view(np.uint64))
        == distances
    ).all()

    matches = bk_trees.search(
        fingerprints, slots, np.zeros(len(fingerprints), np.int64), fingerprints, 4
    )
    pairs = {
        frozenset(pair) for a, b in matches for pair in zip(a.tolist(), b.tolist())
    }
    assert pairs == set(
        map(frozenset, find_pairs_within_radius(fingerprints.tolist(), 4))
    )


@pytest.mark.parametrize("count", [1, 10**7, 10**9, 10**12])
def test_near_duplicates_share_a_shard_at_any_corpus_size(count):
    masks = bk_trees.shard_masks(4, count)
    rng = random.Random(3)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skewed_shards_preserve_components_with_and_without_broadcast(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    fingerprints = make_clustered_fingerprints(random.Random(4)).tolist()
    nodes = table(session, zip(fingerprints), "node long")
    edges = bk_trees.find_near_duplicate_edges(
        nodes, 4, forest_nodes=64, broadcast_bytes=broadcast_bytes
    )
    assert ("BroadcastExchange" in get_physical_plan(edges)) == bool(broadcast_bytes)
    assert components(fingerprints, edges.collect()) == components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )


def test_connected_components_merge_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 100)
    edges = [(n, n + 1) for n in range(299)] + [(599, n) for n in range(300, 599)]
    nodes = spark.range(601).selectExpr("id AS node", "id AS label")
    actual = dict(
        graph.label_connected_components(
            nodes, table(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == {node: node // 300 * 300 for node in range(601)}


def test_empty_table_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
