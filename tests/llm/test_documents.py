"""Test filtering documents by key, using synthetic texts."""

import pytest

from riskloom.llm.documents import (
    KEY,
    select_keyed_text,
    only,
    with_compact_keys,
    anti_join_by_key,
)
from riskloom.operators.skew import BROADCAST_ROWS_CONF
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text


@pytest.mark.parametrize(
    "limit", [1_000, 2, 0], ids=["broadcast", "bloom filter", "shuffle"]
)
def test_semi_and_anti_joins_are_exact_for_each_strategy(spark, configure, limit):
    configure({BROADCAST_ROWS_CONF: limit})
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 3)) for n in range(100, 700)),
    ]
    selected = {*rows[::5], (None, None), (50, generate_text(2, 60))}
    docs = documents(spark, rows)
    keys = select_keyed_text(documents(spark, selected))
    assert to_multiset(only(docs, keys)) == to_multiset(
        documents(spark, [r for r in rows if r in selected])
    )
    assert to_multiset(anti_join_by_key(docs, keys)) == to_multiset(
        documents(spark, [r for r in rows if r not in selected])
    )


@pytest.mark.parametrize(
    ("ids", "n_fields"),
    [([], 1), ([1, 2, None], 1), ([1, 2, 1], 2), ([1, None, None], 2)],
)
def test_compact_keys_include_hash_only_if_ids_are_duplicated(spark, ids, n_fields):
    docs = documents(
        spark, [(doc_id, generate_text(n, 3)) for n, doc_id in enumerate(ids)]
    )
    keys = with_compact_keys(select_keyed_text(docs)).select(f"{KEY}.*")
    assert len(keys.columns) == n_fields
    assert keys.distinct().count() == len(ids)
