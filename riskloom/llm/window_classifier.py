"""Recurrent text classifier that max-pools logits over sliding windows of words.

Each word is represented by its word embedding concatenated with a subword embedding, the sum over
its hashed character n-grams. Subword embeddings generalise to inflected and misspelt forms.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import recurrent
from riskloom.llm.blocks import (
    EncodedWords,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_on_whitespace,
)

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
EMBEDDING_SIZE, HIDDEN_SIZE = 4, 8
GRAM_BYTES, GRAM_BITS = 5, 18
WINDOWS_PER_PASS = 1_024

# Subword embeddings of long words are scaled down to the weight of this many n-grams.
FULL_WEIGHT_NGRAMS = 16

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
UNICODE_PUNCTUATION = "¡¿«»–—‘’‚“”„…"


class TrainingSchedule(NamedTuple):
    """Hyperparameters for `steps` Adam updates, each on `texts_per_class` texts per label."""

    steps: int = 400
    texts_per_class: int = 16
    rate: float = 0.01
    embedding_rate: float = 0.002
    min_word_texts: int = 3
    seed: int = 42


class EncodedInputs(NamedTuple):
    """Tokenised texts, with each distinct word's vocabulary row and n-grams (at `offsets`)."""

    words: EncodedWords
    rows: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray


class WindowClassifier(NamedTuple):
    """A fitted classifier. Out-of-vocabulary words share row 0 of the word embeddings."""

    vocabulary: pa.Array
    weights: recurrent.Weights

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum log-odds over its windows, or -inf if it has no words."""
        inputs = _inputs(_words(texts), self.vocabulary)
        embeddings = _embed_words(self.weights, inputs, np.arange(len(inputs.rows)))
        text_ids, positions, mask = _build_windows(
            inputs.words.offsets[:-1], inputs.words.offsets[1:]
        )
        logits = _compute_window_logits(
            self.weights, embeddings, inputs.words.codes[positions], mask
        )
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, text_ids, logits)
        return max_logits


def fit(
    texts: pa.Array, labels: np.ndarray, schedule: TrainingSchedule
) -> WindowClassifier:
    """Train on class-balanced batches. The loss uses only each text's highest-scoring window."""
    rng = np.random.default_rng(schedule.seed)
    words = _words(texts)
    codes_by_text = np.split(words.codes, words.offsets[1:-1])
    doc_freqs = _document_frequencies(codes_by_text, labels, len(words.distinct))
    in_vocabulary = doc_freqs.sum(axis=0) >= schedule.min_word_texts
    vocabulary = words.distinct.filter(in_vocabulary)
    weights = recurrent.init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    weights["words"] = np.zeros((len(vocabulary) + 1, EMBEDDING_SIZE), np.float32)
    weights["words"][1:, 0] = _shrunk_log_count_ratios(doc_freqs[:, in_vocabulary])
    inputs = _inputs(words, vocabulary)
    ngrams_by_text = (_gather_ngrams(inputs, codes)[0] for codes in codes_by_text)
    weights["grams"] = np.zeros((1 << GRAM_BITS, EMBEDDING_SIZE), np.float32)
    weights["grams"][:, 0] = (
        _shrunk_log_count_ratios(
            _document_frequencies(ngrams_by_text, labels, 1 << GRAM_BITS)
        )
        / 2
    )

    optimizer = _SparseAdam(weights)
    has_words = np.diff(words.offsets) > 0
    class_indices = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    class_indices = [indices for indices in class_indices if len(indices)]
    for step in range(schedule.steps if class_indices else 0):
        batch = np.concatenate(
            [rng.choice(c, schedule.texts_per_class) for c in class_indices]
        )
        lr_decay = min(1.0, 2 * (1 - step / schedule.steps))
        for name, (rows, gradient) in _compute_gradients(
            weights, inputs, batch, labels[batch]
        ).items():
            lr = (
                schedule.embedding_rate if name in ("words", "grams") else schedule.rate
            )
            optimizer.descend(name, rows, gradient, lr * lr_decay, step + 1)
    return WindowClassifier(vocabulary, weights)


class _SparseAdam:
    """Adam optimiser that updates only the given rows of a weight array."""

    def __init__(self, weights: recurrent.Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def descend(
        self, name: str, rows, gradient: np.ndarray, lr: float, step: int
    ) -> None:
        first_moments, second_moments = self._moments[name]
        first_moments[rows] = m = 0.9 * first_moments[rows] + 0.1 * gradient
        second_moments[rows] = v = 0.99 * second_moments[rows] + 0.01 * gradient**2
        denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-5
        self._weights[name][rows] -= lr * m / (1 - 0.9**step) / denominator


def _words(texts: pa.Array) -> EncodedWords:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    cleaned = [
        text.translate(PUNCTUATION_TO_SPACE).decode(errors="replace")
        for text in raw_texts
    ]
    words = split_on_whitespace(pa.array(cleaned, pa.string()))
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.distinct), UNICODE_PUNCTUATION
    ).dictionary_encode()
    return EncodedWords(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _inputs(words: EncodedWords, vocabulary: pa.Array) -> EncodedInputs:
    vocab_rows = pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy() + 1
    delimited = pc.binary_join_element_wise("<", words.distinct, ">", "")
    data, byte_offsets = flatten_to_bytes(pc.ascii_rpad(delimited, GRAM_BYTES, ">"))
    ngram_counts = np.diff(byte_offsets) - GRAM_BYTES + 1
    ngram_starts = concat_ranges(byte_offsets[:-1], ngram_counts)
    hashes = np.zeros(len(ngram_starts), np.uint32)
    for i in range(GRAM_BYTES):
        hashes = (hashes + data[ngram_starts + i]) * np.uint32(0x9E3779B1)
    return EncodedInputs(
        words, vocab_rows, hashes >> (32 - GRAM_BITS), lengths_to_offsets(ngram_counts)
    )


def _gather_ngrams(
    inputs: EncodedInputs, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ngram_counts = inputs.offsets[codes + 1] - inputs.offsets[codes]
    return (
        inputs.grams[concat_ranges(inputs.offsets[codes], ngram_counts)],
        ngram_counts,
    )


def _embed_words(
    weights: recurrent.Weights, inputs: EncodedInputs, codes: np.ndarray
) -> np.ndarray:
    ngrams, ngram_counts = _gather_ngrams(inputs, codes)
    subword_embeddings = np.add.reduceat(
        weights["grams"].take(ngrams, axis=0), lengths_to_offsets(ngram_counts)[:-1]
    )
    word_embeddings = weights["words"].take(inputs.rows[codes], axis=0)
    return np.hstack(
        [word_embeddings, _scale_by_ngram_count(subword_embeddings, ngram_counts)]
    )


def _scale_by_ngram_count(vectors: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
    return (
        vectors
        * np.minimum(1, FULL_WEIGHT_NGRAMS / ngram_counts, dtype=np.float32)[:, None]
    )


def _build_windows(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sliding window's text index, word positions and mask (False for padding)."""
    max_shift = np.maximum(ends - starts - WINDOW_WORDS, 0)
    counts = np.where(ends > starts, 1 - (-max_shift // WINDOW_STRIDE), 0)
    text_ids = np.repeat(np.arange(len(starts)), counts)
    shifts = np.minimum(
        WINDOW_STRIDE * concat_ranges(np.zeros_like(counts), counts),
        max_shift[text_ids],
    )
    positions = starts[text_ids] + shifts + np.arange(WINDOW_WORDS)[:, None]
    return (
        text_ids,
        np.minimum(positions, ends[text_ids] - 1),
        positions < ends[text_ids],
    )


def _compute_window_logits(
    weights: recurrent.Weights,
    embeddings: np.ndarray,
    codes: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    logits = np.empty(codes.shape[1])
    for start in range(0, len(logits), WINDOWS_PER_PASS):
        chunk = slice(start, start + WINDOWS_PER_PASS)
        chunk_inputs = embeddings.take(codes[:, chunk], axis=0)
        logits[chunk], _ = recurrent.forward(weights, chunk_inputs, mask[:, chunk])
    return logits


def _compute_gradients(
    weights: recurrent.Weights,
    inputs: EncodedInputs,
    batch: np.ndarray,
    labels: np.ndarray,
) -> dict[str, tuple]:
    """Return the batch's log-loss gradients as (affected rows, gradient), keyed by weight name."""
    offsets = inputs.words.offsets
    text_ids, positions, mask = _build_windows(offsets[batch], offsets[batch + 1])
    word_ids, codes = np.unique(inputs.words.codes[positions], return_inverse=True)
    logits = _compute_window_logits(
        weights, _embed_words(weights, inputs, word_ids), codes, mask
    )
    top_windows = np.lexsort([logits, text_ids])[np.cumsum(np.bincount(text_ids)) - 1]

    word_ids, codes = np.unique(word_ids[codes[:, top_windows]], return_inverse=True)
    embeddings = _embed_words(weights, inputs, word_ids)
    logits, backward = recurrent.forward(
        weights, embeddings[codes], mask[:, top_windows], learning=True
    )
    dense_grads, d_inputs = backward(
        ((recurrent.sigmoid(logits) - labels) / len(batch)).astype(np.float32)
    )
    _, d_embeddings = _sum_by_index(codes.ravel(), d_inputs.reshape(codes.size, -1))
    ngrams, ngram_counts = _gather_ngrams(inputs, word_ids)
    d_subwords = _scale_by_ngram_count(d_embeddings[:, EMBEDDING_SIZE:], ngram_counts)
    return {
        **{name: (slice(None), gradient) for name, gradient in dense_grads.items()},
        "words": _sum_by_index(inputs.rows[word_ids], d_embeddings[:, :EMBEDDING_SIZE]),
        "grams": _sum_by_index(ngrams, np.repeat(d_subwords, ngram_counts, axis=0)),
    }


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    return unique_indices, np.column_stack(
        [np.bincount(inverse, column) for column in values.T]
    )


def _document_frequencies(
    texts: Iterable[np.ndarray], labels: np.ndarray, n_codes: int
) -> np.ndarray:
    """Count the texts that contain each word or n-gram, per label."""
    counts = np.zeros((2, n_codes), np.int32)
    for label, codes in zip(labels, texts):
        counts[label, codes] += 1
    return counts


def _shrunk_log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log-count ratios for label 1, shrunk by two standard errors and clipped at zero.

    As initial weights, these focus the network on the few discriminative words in a long text.
    """
    smoothed = counts + 0.5
    proportions = smoothed / smoothed.sum(axis=1, keepdims=True)
    error_margin = 2 * np.sqrt((1 / smoothed).sum(axis=0))
    return np.maximum(np.log(proportions[1] / proportions[0]) - error_margin, 0)
