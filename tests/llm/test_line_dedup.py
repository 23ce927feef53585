"""Test line deduplication on synthetic documents."""

import pytest

from riskloom.llm.line_dedup import drop_duplicate_lines
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text

FOOTER = "All rights reserved by the owner, Été 24"


def cut(spark, rows):
    result = drop_duplicate_lines(documents(spark, rows))
    return to_multiset(result.select("doc_id", "n_lines", "n_dropped", "text"))


def test_line_in_five_documents_is_kept_only_for_highest_id(spark):
    variants = [FOOTER, f" \t{FOOTER}\r", FOOTER.replace("All", "aLL"), FOOTER]
    rows = [(n, f"own {n}\n{line}\n") for n, line in enumerate(variants)]
    unchanged = [(9, 2, 0, f"{FOOTER}\n{FOOTER}"), (10, 1, 0, FOOTER.lower())]
    assert len(FOOTER) == 40
    assert cut(spark, rows + [(row[0], row[3]) for row in unchanged]) == to_multiset(
        [(n, 3, 1, f"own {n}\n") for n in range(4)] + unchanged
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(n, FOOTER[1:]) for n in range(9)],
        [(n, f"{FOOTER}\n{FOOTER}") for n in range(4)],
        [(n, FOOTER) for n in (1, 2, 3, 4, 4, None, None)],
    ],
    ids=["too short", "four documents", "repeated and null ids"],
)
def test_keeps_lines_below_thresholds(spark, rows):
    assert cut(spark, rows) == to_multiset(
        (n, text.count("\n") + 1, 0, text) for n, text in rows
    )


def test_matches_brute_force_on_edge_cases_and_skewed_lines(spark, as_if_large):
    footer_rows = [
        (100 + n, f"{generate_text(n, 12)}\n{FOOTER}\n{generate_text(n % 9, 11)}")
        for n in range(90)
    ]
    rows = [
        *make_edge_case_rows(),
        *footer_rows,
        footer_rows[0],
        (None, FOOTER),
        (60, f"{FOOTER}\nx\n" * 30_000),
    ]
    assert cut(spark, rows) == to_multiset(brute_force.remove_shared_lines(rows))


def test_handles_empty_input(spark):
    assert not cut(spark, [])
