"""Test the Jaccard similarity join against brute force, using synthetic documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import count_tree, tiles
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.shingles import signatures
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    create_df,
    make_edge_case_rows,
    generate_text,
)


def make_near_duplicates() -> list[tuple]:
    """Build near-threshold clusters at many text lengths, a chain and a skewed cluster.

    The skewed cluster holds a third of the rows.
    """
    sizes = (1, 3, 4, 5, 9, 17, 35, 67, 70, 131, 260, 900)
    texts = [
        apply_random_edits(generate_text(n, n), k, k * n // 150 + k % 2)
        for n in sizes
        for k in range(8)
    ]
    chain = [generate_text(77, 120)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], step, 2))
    skewed_cluster = [
        apply_random_edits(generate_text(78, 90), n, n % 4) for n in range(80)
    ]
    texts += [*chain, *skewed_cluster, skewed_cluster[0].upper().replace(" ", "\n\t")]
    ids = random.Random(0).sample(range(100, 10_000), len(texts))
    return [*make_edge_case_rows(), *zip(ids, texts)]


@pytest.mark.parametrize(
    ("width", "percent", "per_slice"), [(4, 85, 7), (5, 80, 500), (1, 50, 20)]
)
def test_matches_brute_force(spark, as_if_large, width, percent, per_slice):
    rows = make_near_duplicates()
    join = JaccardJoin(documents(spark, rows), width, percent, per_slice)
    expected = brute_force.find_near_duplicates(rows, width, percent)
    assert to_multiset(join.components()) == to_multiset(row[:3] for row in expected)
    assert to_multiset(join.link_counts()) == to_multiset(
        (row[0], row[3]) for row in expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 23).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    components = JaccardJoin(documents(spark, rows), 4, 85).components()
    assert to_multiset(components) == to_multiset([(1, 20, 1), (2, 17, 1), (3, 16, 3)])


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    expected = [
        (1, text),
        (5, generate_text(2, 50)),
        (6, None),
        (6, None),
        (7, ""),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (2, text),
        (3, apply_random_edits(text, 1, 1)),
        (5, generate_text(2, 50)),
    ]
    docs = documents(spark, expected + duplicates)
    deduped_df = JaccardJoin(docs).one_of_each()
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df
    ) == to_multiset(documents(spark, expected))


def test_tiled_row_count_is_linear_in_cluster_size(spark, monkeypatch):
    original_search_tiles = tiles.search_tiles
    row_counts = []

    def search_tiles_spy(tiled_df, percent):
        row_counts.append(tiled_df.count())
        return original_search_tiles(tiled_df, percent)

    monkeypatch.setattr(tiles, "search_tiles", search_tiles_spy)
    rows = [(n, f"{generate_text(1, 150)} page{n}") for n in range(1_500)]
    components = JaccardJoin(documents(spark, rows), slice_sets=30).components()
    assert to_multiset(components.select("component_id")) == {(0,): len(rows)}
    assert sum(row_counts) <= 4 * len(rows)


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert not to_multiset(join.components()) and not to_multiset(join.link_counts())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 600), st.integers(20, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_a_signature(n_shared, percent, left_fraction, seed):
    n_union = 100 * n_shared // percent
    tokens = np.random.default_rng(seed).integers(2**64, size=n_union, dtype=np.uint64)
    start = int(left_fraction * (n_union - n_shared))
    left, right = (
        signatures(subset, percent)
        for subset in (tokens[: start + n_shared], tokens[start:])
    )
    assert set(left) & set(right)


def test_count_tree_prunes_pairs_with_insufficient_overlap():
    tokens = np.random.default_rng(0).integers(2**63, size=(200, 400))
    tokens[:, :250] = tokens[0, :250]
    tokens[199, :390] = tokens[7, :390]
    sets = count_tree.TokenSets(tokens.ravel(), np.full(200, 400))
    all_indices = np.arange(200)
    vectors = sets.count_vectors()
    tree = count_tree.build_tree(vectors, sets.sizes, all_indices)
    candidates = {
        (probes[row], leaf[column])
        for probes, leaf, mask in count_tree.search_tree(
            tree, vectors, sets.sizes, all_indices, 85
        )
        for row, column in np.argwhere(mask)
    }
    assert {pair for pair in candidates if pair[0] < pair[1]} == {(7, 199)}


def test_connected_components_on_long_chain_and_large_star(spark, as_if_large):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (2_000, 2_000),
    ]
    roots = connected_components(
        create_df(spark, [*edges, (None, 1)], "node bigint, other bigint")
    )
    assert to_multiset(roots) == to_multiset(
        (n, root) for n, root in brute_force.roots(edges).items() if n != root
    )
