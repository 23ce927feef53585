"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's working memory is a small multiple of this size, or of its longest text.
BLOCK_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with about `target_bytes` of data in `column`."""
    for batch in filter(len, batches):
        block_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their `len(texts) + 1` boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_numpy_rows(lists: pa.ListArray) -> list[np.ndarray]:
    """Return each numeric list as a NumPy view, treating null lists as empty."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets)]


def split_at_positions(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> EncodedWords:
    """Split the output of `flatten_to_bytes` before each of `positions`, preserving every byte."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary())
    return EncodedWords(
        distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split `texts` on ASCII whitespace (space and 0x09-0x0D), dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - empty_idx.searchsorted(offsets),
    )


def concat_word_values(
    values: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the per-word `values` into one list per text."""
    per_word = values.take(codes)
    return pa.ListArray.from_arrays(per_word.offsets.take(offsets), per_word.values)
