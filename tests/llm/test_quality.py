"""Test the quality rules. All documents, including the low-quality ones, are synthetic."""

import numpy as np
import pytest

from riskloom.llm import quality
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "# ")


def test_metrics_match_brute_force_on_edge_cases_and_repetitive_text(spark):
    repeated_passage = generate_text(6, 13)
    texts = [
        "a a a a",
        "a b c x a b c y b c x",
        "x\nx\n x\n \n \n\nx\r\nx #*$%&|<>!",
        generate_text(7, 49),
        generate_text(7, 50),
        f"{repeated_passage} {generate_text(8, 26)} {repeated_passage}",
        f"{repeated_passage} {generate_text(8, 25)} {repeated_passage}",
        f"{generate_text(9, 30_000)} " * 2,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    verdicts = quality.assess_quality(documents(spark, rows))
    expected = [(doc_id, *brute_force.quality_measures(text)) for doc_id, text in rows]
    assert to_multiset(verdicts.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        expected
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()


def test_outlier_bounds_fall_back_from_source_to_language_to_corpus(spark, as_if_large):
    baseline_rows = [
        *((n, generate_text(n, 80), "en", "news") for n in range(300)),
        *((n, generate_text_with_symbols(n), "en", "code") for n in range(300, 330)),
        *((n, generate_text_with_symbols(n), None, None) for n in range(330, 360)),
    ]
    groups = [
        ("en", "news"),
        ("en", "code"),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "code"),
    ]
    symbol_rows = [
        (1_000 + n, generate_text_with_symbols(n), *group)
        for n, group in enumerate(groups)
    ]
    verdicts = quality.assess_quality(
        documents(spark, baseline_rows + symbol_rows),
        quality.OutlierConfig(min_documents=20),
    )
    rejected = verdicts.filter("NOT kept").select("doc_id", "outliers")
    assert to_multiset(rejected) == to_multiset(
        (doc_id, ["symbols"]) for doc_id in (1_000, 1_002, 1_004)
    )


def test_merged_sketches_match_full_corpus_quartiles(spark):
    rows = [(n, generate_text(n, 3 + n % 40), "en", "news") for n in range(400)] + [
        (-1, "", "en", "news")
    ]
    word_length = quality.QualitySignal(
        "word_length", "word_chars", "n_words", 0.0, two_sided=True
    )
    config = quality.OutlierConfig([word_length], reach=0.0)
    full_sketches, first_sketches, second_sketches = (
        quality.build_quantile_sketches(
            quality.compute_quality_metrics(documents(spark, batch)), config
        )
        for batch in (rows, rows[:70], rows[:69:-1])
    )
    (full_bounds,), (merged_bounds,) = (
        quality.compute_group_bounds(sketches, config)
        .select("limits.word_length.*")
        .collect()
        for sketches in (full_sketches, first_sketches.union(second_sketches))
    )
    lengths = [
        np.mean([len(word) for word in text.split()]) for _, text, _, _ in rows if text
    ]
    assert merged_bounds == full_bounds
    assert list(merged_bounds) == pytest.approx(
        np.quantile(lengths, [0.25, 0.75]), config.sketch_error
    )


def test_filter_returns_valid_rows_unchanged(spark):
    valid_rows = [(n, generate_text(n, 80)) for n in range(20)] + [
        (0, generate_text(0, 80)),
        (None, generate_text(1, 80)),
    ]
    low_quality_rows = [
        (0, generate_text(0, 80).upper()),
        (None, generate_text_with_symbols(1)),
        (30, None),
        (31, "too short"),
    ]
    docs = documents(spark, valid_rows + low_quality_rows)
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df
    ) == to_multiset(documents(spark, valid_rows))


def test_rejects_all_documents_in_blank_corpus(spark):
    verdicts = quality.assess_quality(
        documents(spark, [(1, None), (2, " ", "en", "news")])
    )
    assert to_multiset(verdicts.select("doc_id", "kept")) == to_multiset(
        [(1, False), (2, False)]
    )


def test_handles_empty_input(spark):
    assert not to_multiset(quality.assess_quality(documents(spark, [])))
