"""Encode text with a `tokenizers` model, tokenizing each distinct word only once per batch."""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.blocks import (
    EncodedWords,
    blocks,
    split_at_positions,
    flatten_to_bytes,
    concat_word_values,
)
from riskloom.llm.documents import TEXT

# An optional space, then Latin, Greek or Cyrillic letters. The byte-level pre-tokenizer never
# splits such text.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ȯΑ-ΡΣ-ώЀ-џ]+$"


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, by_word: bool
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield each block of rows with its token ids. See `supports_word_encoding` for `by_word`."""

    def split_words(block: pa.RecordBatch) -> EncodedWords:
        data, offsets = flatten_to_bytes(block[TEXT])
        return split_at_positions(
            data, offsets, _find_word_starts(data) if by_word else offsets
        )

    for batch in filter(len, batches):
        block_words = [(block, split_words(block)) for block in blocks([batch], TEXT)]
        encoded = pa.concat_arrays(
            [words.distinct for _, words in block_words]
        ).dictionary_encode()
        chunks = blocks(
            [pa.record_batch({"word": encoded.dictionary})], "word", 1 << 16
        )
        chunk_tokens = (
            _encode_words(chunk["word"], tokenizer, by_word) for chunk in chunks
        )
        token_ids = pa.chunked_array(
            map(list, chunk_tokens), pa.list_(pa.int32())
        ).combine_chunks()
        word_indices = encoded.indices.to_numpy()
        for block, words in block_words:
            yield block, concat_word_values(
                token_ids, word_indices[words.codes], words.offsets
            )
            word_indices = word_indices[len(words.distinct) :]


def supports_word_encoding(tokenizer_json: bytes) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never cross `_find_word_starts`."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, by_word: bool
) -> Iterator[list[int]]:
    """Yield each word's token ids. Plain words use the model directly, which is 5x as fast."""
    # Build the byte-to-Unicode table: bytes in the model's alphabet map to themselves, and the
    # rest map to the next unused character above 0xFF.
    alphabet = ByteLevel.alphabet()
    tokenize = tokenizer.model.tokenize
    substitutes = (char for char in sorted(alphabet) if ord(char) > 0xFF)
    byte_to_char = "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )
    plain_mask = pc.match_substring_regex(words.view(pa.string()), PLAIN_WORD_PATTERN)
    for word, is_plain in zip(np.asarray(words), np.asarray(plain_mask) & by_word):
        if is_plain:
            yield [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(word, None, byte_to_char)[0]
                )
            ]
        else:
            yield tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines that start a whitespace run, and periods and commas after letters."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    whitespace_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # In UTF-8, all non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    after_whitespace = (
        (padded[whitespace_idx + 2] <= ord(" "))
        | (padded[whitespace_idx + 1] == 0xC2)
        | np.isin(padded[whitespace_idx], (0xE1, 0xE2, 0xE3))
    )
    punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = padded[punctuation_idx + 2] | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return np.concatenate(
        [whitespace_idx[~after_whitespace], punctuation_idx[after_letter]]
    )
