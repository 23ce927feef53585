"""Word shingling and signature generation for set similarity joins with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.blocks import split_on_whitespace

# Allocate more groups than two similar sets can differ in, so the smallest groups can be skipped.
GROUP_HEADROOM_FACTOR = 1.25


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased first. A text with fewer than `width` words yields a single
    shingle, and a text with no words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.codes
    ]
    window_hashes = _hash_windows(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield _hash_windows(hashes[start:end], max(1, end - start))


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Return signatures such that any two sets with at least `percent` similarity share one.

    Shingles are hash-partitioned into groups, and each signature hashes one group's contents.
    Similar sets differ in at most k shingles, and so in at most k groups. Emitting the first k + 1
    groups under a common ordering therefore guarantees a shared signature. The largest groups come
    first because they are unlikely to contain only boilerplate, such as a shared phrase or footer.

    Both sets must also use the same number of groups. It depends on the smaller set's power-of-two
    size class, so signatures are generated for every class that a smaller match could fall into.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64)
    min_match_size = -(-size * percent // 100)
    selected = []
    for size_class in range(min_match_size.bit_length(), size.bit_length() + 1):
        max_size = (1 << size_class) - 1
        n_groups = (
            int(GROUP_HEADROOM_FACTOR * _max_symmetric_difference(max_size, percent))
            + 1
        )
        group_ids = (shingles % n_groups).astype(np.int64)
        group_hashes = _splitmix64_finalize(
            np.arange(n_groups, dtype=np.uint64) + (size_class << 40)
        )
        np.add.at(group_hashes, group_ids, shingles)
        order = np.argsort(-np.bincount(group_ids, minlength=n_groups), kind="stable")
        selected.append(
            group_hashes[
                order[: _max_symmetric_difference(min(size, max_size), percent) + 1]
            ]
        )
    return np.concatenate(selected).view(np.int64)


def _max_symmetric_difference(smaller_size: int, percent: int) -> int:
    return smaller_size * (100 - percent) // percent


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(0, len(hashes) - width + 1)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined = _splitmix64_finalize(combined + hashes[offset : offset + n_windows])
    return combined


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
