"""Counts tokens per document under a unigram model without materializing the tokens.

A word's best segmentation is computed from those of its prefixes (Viterbi). Distinct words are
sorted to group common prefixes, then inserted into a trie whose nodes cache the forward scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, coalesce
from pyspark.sql.types import StructType

from riskloom.llm.documents import KEY, KEY_TYPE, doc_id_from_key, select_keyed_text
from riskloom.llm.pieces import SentencePieceModel
from riskloom.llm.vocabularies import SENTENCEPIECE_MODEL_FILE
from riskloom.llm.word_table import (
    BROADCAST_BYTES,
    Lexicon,
    find_frequent_words,
    lookup_words,
    rare_values,
)
from riskloom.session import checkpoint

METRIC_TYPES = {"n_tokens": "bigint", "log_probability": "double"}

# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0


class UnigramModel:
    """Unigram model of piece log probabilities. An unknown character is one token or one per byte."""

    def __init__(self, scores: Mapping[str, float], has_byte_pieces: bool):
        self._has_byte_pieces = has_byte_pieces
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index every suffix of each piece so the backward search for longer pieces can stop early.
        self._endings = {
            piece[start:]: -math.inf for piece in scores for start in range(len(piece))
        }
        self._endings.update(scores)

    def best_segmentations(self, words: pa.Array) -> pa.StructArray:
        """Return the token count and score of each word's best segmentation (shortest on ties)."""
        root, terminals = ({}, 0.0, 0), []
        for word in (word.decode() for word in words.to_pylist()):
            path = [root]
            for character in word:
                children = path[-1][0]
                if character not in children:
                    children[character] = self._next_node(word, path)
                path.append(children[character])
            terminals.append(path[-1])
        counts = pa.array([count for _, _, count in terminals], pa.int64())
        scores = pa.array([score for _, score, _ in terminals], pa.float64())
        return pa.StructArray.from_arrays([counts, scores], list(METRIC_TYPES))

    def _next_node(self, word: str, path: list[tuple]) -> tuple[dict, float, int]:
        """Build the node (children, forward score, token count) that extends `path` along `word`."""
        end = len(path)
        best_score = -math.inf
        best_count = 0
        if self._endings.get(word[end - 1], -math.inf) == -math.inf:
            _, score, count = path[-1]
            n_tokens = len(word[end - 1].encode()) if self._has_byte_pieces else 1
            best_score = score + self._unknown
            best_count = count + n_tokens
        for start in reversed(range(end)):
            piece_score = self._endings.get(word[start:end])
            if piece_score is None:
                break
            score = path[start][1] + piece_score
            count = path[start][2] + 1
            if score > best_score or (score == best_score and count < best_count):
                best_score, best_count = score, count
        return {}, best_score, best_count


def compute_piece_scores(model: SentencePieceModel) -> dict[str, float]:
    """Return the log probability of each non-special piece in the model.

    A unigram model stores these directly. A BPE model stores only integer ranks, so its
    probabilities are derived from the ranks using Zipf's law.
    """
    processor = model.processor
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        piece: processor.get_score(piece_id)
        for piece_id, piece in enumerate(model.pieces)
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=lambda piece: -scores[piece])
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def count_tokens(
    docs: DataFrame,
    model_path: str = SENTENCEPIECE_MODEL_FILE,
    scores: Mapping[str, float] | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_pretokens`, `n_tokens` and the tokens' `log_probability` for each row.

    The SentencePiece model normalizes and pre-tokenizes the text. `scores` overrides the result of
    `compute_piece_scores`. BOS and EOS are not counted, so all metrics are 0 for null or empty text.
    """
    model = SentencePieceModel(model_path)
    unigram_model = UnigramModel(
        scores or compute_piece_scores(model), model.has_byte_pieces
    )
    metrics_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in METRIC_TYPES.items()
    )
    lexicon = Lexicon(
        model.marked_words,
        unigram_model.best_segmentations,
        StructType.fromDDL(metrics_ddl),
    )
    frequent_words = find_frequent_words(
        select_keyed_text(docs), lexicon, broadcast_bytes
    )

    def sum_frequent_word_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_metrics = frequent_words.column("value")
        # Rare words have row index -1, which maps to the appended zero.
        values = {
            name: np.append(word_metrics.field(name).to_numpy(), 0)
            for name in METRIC_TYPES
        }
        for block, row_indices, offsets, rare_words in lookup_words(
            batches, lexicon, frequent_words
        ):
            n_words = np.diff(offsets)
            doc_indices = np.repeat(np.arange(len(block)), n_words)
            sums = {
                name: np.bincount(doc_indices, column[row_indices], len(block)).astype(
                    column.dtype
                )
                for name, column in values.items()
            }
            columns = {
                KEY: block[KEY],
                "n_pretokens": n_words,
                **sums,
                "rare_words": rare_words,
            }
            yield pa.record_batch(columns)

    schema = f"{KEY_TYPE}, n_pretokens bigint, {metrics_ddl}, rare_words array<binary>"
    partial_sums = checkpoint(
        select_keyed_text(docs).mapInArrow(sum_frequent_word_metrics, schema)
    )
    totals = [
        coalesce(
            aggregate(f"rare_values.{name}", name, lambda acc, x: acc + x), name
        ).alias(name)
        for name in METRIC_TYPES
    ]
    rare_metrics = rare_values(partial_sums, lexicon)
    return partial_sums.join(rare_metrics, KEY, "left").select(
        doc_id_from_key(), "n_pretokens", *totals
    )
