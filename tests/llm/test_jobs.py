"""Test the jobs end to end against brute force and the reference tokenizer libraries."""

from __future__ import annotations

import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.vocabularies import (
    BPE_MODEL_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_vocabulary,
)
from tests.llm import brute_force
from tests.llm.brute_force import pack_ids, sha256
from tests.llm.corpus import to_multiset, read_stored_rows


@pytest.fixture(scope="module")
def docs(medium_data) -> list[tuple]:
    return sorted(read_stored_rows(medium_data, "documents", "doc_id", "text"))


def test_deduplicated_lines(spark, medium_data, docs):
    expected = [
        (*row[:3], sha256(row[3])) for row in brute_force.remove_shared_lines(docs)
    ]
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert to_multiset(jobs.deduplicated_lines(spark, medium_data)) == to_multiset(
        expected
    )


def test_piece_round_trip(spark, medium_data, docs):
    tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary(SENTENCEPIECE_MODEL_FILE)
    )
    encoded = [
        (doc_id, tokenizer.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in docs
    ]
    expected = [
        (doc_id, len(ids), sha256(pack_ids(ids)), sha256(tokenizer.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert to_multiset(jobs.piece_round_trip(spark, medium_data)) == to_multiset(
        expected
    )


def test_near_duplicate_groups(spark, medium_data, docs):
    expected = [row[:3] for row in brute_force.find_near_duplicates(docs, 4, 85)]
    assert to_multiset(jobs.near_duplicate_groups(spark, medium_data)) == to_multiset(
        expected
    )


def test_stored_token_ids(spark, medium_data, docs):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BPE_MODEL_FILE))
    expected = []
    offset = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))))
        offset += len(ids)
    assert to_multiset(jobs.stored_token_ids(spark, medium_data)) == to_multiset(
        expected
    )


def test_quality_verdicts(spark, medium_data, docs):
    verdicts = jobs.quality_verdicts(spark, medium_data).collect()
    expected = [(doc_id, *brute_force.quality_measures(text)) for doc_id, text in docs]
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(expected)
    labels = dict(read_stored_rows(medium_data, "labels", "doc_id", "quality"))
    eval_rows = [row for row in verdicts if row.doc_id in labels and row.n_words >= 50]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_benchmark_contamination(spark, medium_data, docs):
    items = read_stored_rows(medium_data, "benchmark", "item_id", "text")
    contaminated_ids = {
        doc_id for doc_id, _, _ in brute_force.contained_items(docs, items)
    }
    flags = jobs.benchmark_contamination(spark, medium_data).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert to_multiset(flags) == to_multiset(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in docs
    )


def test_secret_findings(spark, medium_data, docs):
    expected = []
    for doc_id, text in docs:
        spans = brute_force.find_base_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert any(serialized_spans for *_, serialized_spans in expected)
    assert to_multiset(jobs.secret_findings(spark, medium_data)) == to_multiset(
        expected
    )


def test_url_verdicts(spark, medium_data):
    urls = dict(read_stored_rows(medium_data, "pages", "page_id", "url"))
    verdicts = jobs.url_verdicts(spark, medium_data).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = {
            rule["host"] + rule["path"]: rule["verdict"]
            for rule in jobs.URL_RULES
            if f".{host.lower()}".endswith(f".{rule['host']}")
            and path.startswith(rule["path"])
        }
        assert (row.host, row.path) == (host.lower(), path)
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if row.lower_bound > 0.5 else "allow"
        )
