"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE = " \t\n\v\f\r"


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def lower(text: str) -> str:
    return text.encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def shingles(tokens: list[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(1, len(tokens) - width + 1))
    return (
        {tuple(tokens[start : start + width]) for start in starts} if tokens else set()
    )


def remove_shared_lines(docs: list[tuple]) -> list[tuple]:
    """Deduplicate lines across documents and return (id, n_lines, n_dropped, remaining text)."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key := lower(line.strip(WHITESPACE))) >= 40 and doc_id is not None:
                doc_ids_by_line[key].add(doc_id)
    max_id_by_line = {
        key: max(ids) for key, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if max_id_by_line.get(lower(x.strip(WHITESPACE)), doc_id) == doc_id
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def quality_measures(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    root = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if root[src] != root[dst]:
                root[src] = root[dst] = min(root[src], root[dst])
                changed = True
    return root


def find_near_duplicates(
    docs: list[tuple], width: int, min_percent: int
) -> list[tuple]:
    """Return (id, shingle count, component id, degree) using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(words(lower(text or "")), width) for _, text in docs]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(docs)
        if doc_id is not None and shingle_sets[i]
    ]
    edges = []
    for left, right in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= min_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            edges.append((left, right))
    component_ids = roots([(docs[left][0], docs[right][0]) for left, right in edges])
    degrees = Counter(i for edge in edges for i in edge)
    return [
        (doc_id, len(shingle_sets[i]), component_ids.get(doc_id, doc_id), degrees[i])
        for i, (doc_id, _) in enumerate(docs)
    ]


def contained_items(
    docs: list[tuple], items: list[tuple], min_percent: int = 80
) -> list[tuple]:
    def to_shingle_sets(rows: list[tuple]) -> list[tuple]:
        distinct = {(row_id, text or "") for row_id, text in rows}
        return [
            (i, shingles(re.findall(r"[^\W_]+", text.lower()), 5))
            for i, text in distinct
        ]

    nonempty_items = [
        (item_id, item) for item_id, item in to_shingle_sets(items) if item
    ]
    return [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in to_shingle_sets(docs)
        for item_id, item in nonempty_items
        if 100 * len(item & doc) >= min_percent * len(item)
    ]


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_best_segmentation(
    word: str, scores: dict[str, float], unk_score: float
) -> tuple[float, int]:
    """Return the best segmentation's (score, token count); unknown characters use byte fallback."""
    if not word:
        return 0.0, 0
    candidates = []
    for split in range(len(word)):
        suffix = word[split:]
        if suffix in scores or len(suffix) == 1:
            score, count = find_best_segmentation(word[:split], scores, unk_score)
            n_tokens = 1 if suffix in scores else len(suffix.encode())
            candidates.append((score + scores.get(suffix, unk_score), count + n_tokens))
    return max(candidates, key=lambda candidate: (candidate[0], -candidate[1]))
