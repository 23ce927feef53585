"""Test the containment search against brute force, using synthetic items and documents."""

import pytest

from riskloom.llm.decontamination import (
    find_contained_items,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    create_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def benchmark(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "item_id bigint, text string")
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_finds_all_contained_items_regardless_of_length(spark, as_if_large, percent):
    sizes = [5, 6, 9, 14, 20, 37, 68, 150, 600]
    items = [(n, generate_text(100 + n, size)) for n, size in enumerate(sizes)]
    items += [
        (20 + n, f"Which of the following is true of {generate_text(200 + n, n)}")
        for n in range(12)
    ]
    docs = [
        (
            1_000 + n,
            f"{generate_text(n, n % 4 * 700)} {apply_random_edits(text, n, n % 5)}. {generate_text(-n, n % 3 * 9)}",
        )
        for n, (_, text) in enumerate(items * 6)
    ]
    items += [
        items[3],
        (None, items[4][1]),
        (3, items[5][1]),
        (40, None),
        (41, "?"),
        (42, "One!"),
    ]
    docs += [
        *make_edge_case_rows(),
        docs[0],
        (None, items[2][1].upper().replace(" ", ",\n")),
    ]
    matches_df = find_contained_items(
        documents(spark, docs), benchmark(spark, items), min_percent=percent
    )
    expected = brute_force.contained_items(docs, items, percent)
    assert len(expected) > 25 and to_multiset(matches_df) == to_multiset(expected)


def test_containment_threshold_is_inclusive(spark):
    words = generate_text(1, 14).split()
    rows = [
        (n, f"{generate_text(n, 3_000)} {' '.join(words[:n])}")
        for n in (11, 12, 14, 14)
    ] + [(1, None)]
    docs = documents(spark, rows)
    items = benchmark(spark, [(1, " ".join(words))])
    assert to_multiset(flag_contaminated(docs, items)) == to_multiset(
        [
            (1, False, 0, 0),
            (11, False, 0, 0),
            (12, True, 1, 0.8),
            *[(14, True, 1, 1)] * 2,
        ]
    )
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        docs.filter("doc_id < 12")
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs = documents(spark, make_edge_case_rows())
    items = benchmark(spark, [(1, generate_text(1, 20))])
    assert not to_multiset(flag_contaminated(documents(spark, []), items))
    assert to_multiset(drop_contaminated(docs, benchmark(spark, []))) == to_multiset(
        docs
    )
