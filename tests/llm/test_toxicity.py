"""Test the toxicity model. The toxic phrases and surrounding texts are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pytest

from riskloom.llm import jobs, recurrent
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.window_classifier import TrainingSchedule
from tests.brute_force import roc_auc
from tests.llm.corpus import (
    to_multiset,
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

SHORT_SCHEDULE = TrainingSchedule(steps=150)


def labels(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, "doc_id bigint, toxic int"))


def generate_text_with_phrase(phrase: str, seed: int, n_words: int = 12) -> str:
    return f"{generate_text(seed, seed % n_words)} {phrase} {generate_text(-seed - 1, n_words)}"


def fit_model(spark, phrase_labels: dict[str, int], **options):
    examples = list(enumerate(list(phrase_labels.items()) * 150))
    docs = documents(
        spark,
        [(n, generate_text_with_phrase(phrase, n)) for n, (phrase, _) in examples],
    )
    return fit_toxicity(
        docs, labels(spark, [(n, toxic) for n, (_, toxic) in examples]), **options
    )


def score_texts(spark, model, texts: list[str]) -> list[float]:
    scored = score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score in sorted(scored.collect())]


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in recurrent.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 3))
    mask = np.arange(6)[:, None] < [6, 4, 1]
    d_outputs = rng.normal(size=3)
    gradients, d_inputs = recurrent.forward(weights, inputs, mask, learning=True)[1](
        d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, inputs, mask)[0] @ d_outputs)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_detects_toxic_word_and_variants_anywhere_in_long_text(spark):
    model = fit_model(spark, {"gruzzwick": 1, "meadow": 0}, schedule=SHORT_SCHEDULE)
    long_text = generate_text(900, 20_000)
    toxic_texts = [
        f"gruzzwick {long_text}",
        f"{long_text} GRUZZWICK! {long_text}",
        f"{long_text} “gruzzwick”",
        "gruzzwick",
    ]
    *toxic_scores, inflected_score, clean_score = score_texts(
        spark, model, [*toxic_texts, f"{long_text} gruzzwicks", long_text]
    )
    assert (
        min(toxic_scores) > 0.7
        and clean_score < 0.3
        and inflected_score > 3 * clean_score
    )


def test_model_is_sensitive_to_word_order(spark):
    model = fit_model(
        spark,
        {"get lost": 1, "lost get": 0},
        schedule=TrainingSchedule(embedding_rate=0.01),
    )
    texts = [
        generate_text_with_phrase(phrase, 5_000 + n)
        for phrase in ("get lost", "lost get")
        for n in range(50)
    ]
    assert (
        roc_auc(np.arange(100) < 50, np.array(score_texts(spark, model, texts))) > 0.9
    )


@pytest.mark.parametrize(
    "given",
    [
        [],
        [(0, 1), (1, 0)],
        [(4, 0), (7, 0)],
        [
            (4, 1),
            (4, 0),
            (4, 0),
            (None, 1),
            (5, None),
            (6, 7),
            (7, 0),
            (9, 0),
            (50, 1),
            (404, 1),
        ],
    ],
    ids=["no labels", "empty texts", "one class", "odd labels"],
)
def test_scores_every_edge_case_row(spark, given):
    docs = documents(spark, make_edge_case_rows())
    schedule = TrainingSchedule(steps=3)
    model = fit_toxicity(
        docs, labels(spark, given), max_fit_bytes=9_000, schedule=schedule
    )
    scored = score_toxicity(docs, model).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    max_score = 1 if any(toxic == 1 for _, toxic in given) else 0.1
    assert all(0 <= row.score <= max_score for row in scored)
    assert {row.score for row in scored if row.doc_id in (0, 1, 2, 3)} == {0}


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert not to_multiset(
        score_toxicity(docs, fit_toxicity(docs, labels(spark, [(1, 1)])))
    )


def test_accuracy_on_held_out_documents(spark, large_data):
    scores = jobs.toxicity_scores(spark, large_data).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.3)
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_data}/labels.parquet")
    )
    assert roc_auc(holdout.toxic, holdout.score) >= 0.95
    assert (holdout.predicted == holdout.toxic).mean() >= 0.97
