"""SentencePiece encoding via a lookup table of the corpus's distinct words, plus decoding.

No piece spans a word and the whitespace before the next word. A word with its leading boundary
markers therefore has the same token ids in any context and only needs to be tokenized once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, ShortType
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor

from riskloom.llm.blocks import (
    EncodedWords,
    blocks,
    split_at_positions,
    flatten_to_bytes,
    concat_word_values,
    lengths_to_offsets,
    concat_ranges,
    to_numpy_rows,
)
from riskloom.llm.documents import (
    ID,
    KEY,
    TEXT,
    doc_id_from_key,
    select_keyed_text,
    with_compact_keys,
)
from riskloom.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_vocabulary
from riskloom.llm.word_table import (
    BROADCAST_BYTES,
    Lexicon,
    find_frequent_words,
    lookup_words,
    rare_values,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Concatenating serialized protobuf messages merges them. This one disables normalization with a
# `normalizer_spec` that has an empty character map and turns off `add_dummy_prefix` and
# `remove_extra_whitespaces`.
NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


class SentencePieceModel:
    """SentencePiece wrapper that separates text normalization from word segmentation."""

    def __init__(self, path: str = SENTENCEPIECE_MODEL_FILE):
        proto = read_vocabulary(path)
        self.processor = SentencePieceProcessor(model_proto=proto)
        self._segmenter = SentencePieceProcessor(model_proto=proto + NO_NORMALIZATION)
        self.pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        ):
            raise ValueError(f"{path} has pieces that reach across words")
        # Use the narrowest id type that fits the vocabulary to reduce shuffle size.
        self.ids_type = ArrayType(
            ShortType() if len(self.pieces) <= 2**15 else IntegerType()
        )
        self.has_byte_pieces = self.processor.is_byte(
            self.processor.piece_to_id("<0x0A>")
        )
        vocab_byte_pairs = [
            _byte_pairs(np.frombuffer(piece.encode(), np.uint8))
            for piece in self.pieces
        ]
        # Never split before a UTF-8 continuation byte (10xxxxxx).
        self._is_gap = np.arange(1 << 16) & 0xC0 != 0x80
        self._is_gap[np.concatenate(vocab_byte_pairs)] = False

    def marked_words(self, texts: pa.Array) -> EncodedWords:
        """Normalize `texts` and split them before each run of word boundary markers.

        Also split between characters that are never adjacent in a piece, such as a letter and a
        comma, unless the model lacks byte fallback and would merge unknown characters into one id.
        """
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized = [self.processor.normalize(text) for text in raw_texts]
        data, offsets = flatten_to_bytes(pa.array(normalized, pa.large_binary()))
        byte0, byte1, byte2 = WORD_BOUNDARY_MARKER.encode()
        candidates = np.flatnonzero(data[:-2] == byte0)
        marker_positions = candidates[
            (data[candidates + 1] == byte1) & (data[candidates + 2] == byte2)
        ]
        split_positions = marker_positions[np.diff(marker_positions, prepend=-4) > 3]
        if self.has_byte_pieces:
            split_positions = np.append(
                split_positions, np.flatnonzero(self._is_gap[_byte_pairs(data)]) + 1
            )
        return split_at_positions(data, offsets, split_positions)

    def segment(self, words: pa.Array) -> pa.ListArray:
        ids = self._segmenter.encode(words.to_pylist(), num_threads=1)
        return pa.array(ids, to_arrow_type(self.ids_type))


def encode(
    docs: DataFrame,
    model_path: str = SENTENCEPIECE_MODEL_FILE,
    *,
    with_ends: bool = True,
    with_text: bool = False,
    as_bytes: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching SentencePiece on the full text.

    `with_ends` adds the model's BOS and EOS ids; null or empty text has no other tokens.
    `with_text` decodes the ids into a `text` column in the same pass. `as_bytes` returns the ids
    as packed little-endian unsigned 32-bit integers instead of an array.
    `broadcast_bytes` caps the size of the frequent-word table and does not affect the result.
    """
    model = SentencePieceModel(model_path)
    lexicon = Lexicon(model.marked_words, model.segment, model.ids_type)
    texts = with_compact_keys(select_keyed_text(docs))
    frequent_words = find_frequent_words(texts, lexicon, broadcast_bytes)
    bos_eos_ids = (model.processor.bos_id(), model.processor.eos_id())
    special_tokens = [
        [token_id] if with_ends and token_id >= 0 else [] for token_id in bos_eos_ids
    ]

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, word_indices, offsets, rare_words in lookup_words(
            batches, lexicon, frequent_words
        ):
            packed = _pack_word_indices(word_indices, offsets)
            yield pa.record_batch(
                {KEY: block[KEY], "rows": packed, "rare_words": rare_words}
            )

    def resolve_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_ids = frequent_words.column("value").cast(pa.list_(pa.int32()))
        for block in blocks(batches, "rows", 1 << 19):
            word_indices, offsets = _unpack_word_indices(block["rows"])
            rare_ids = block["rare_values"].flatten().cast(frequent_ids.type)
            table = pa.concat_arrays(
                [frequent_ids, rare_ids, pa.array(special_tokens, frequent_ids.type)]
            )
            word_indices[word_indices < 0] = len(frequent_ids) + np.arange(
                len(rare_ids)
            )
            doc_boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
            word_indices = np.insert(
                word_indices,
                doc_boundaries,
                [len(table) - 2, len(table) - 1] * len(block),
            )
            ids = concat_word_values(
                table, word_indices, offsets + 2 * np.arange(len(offsets))
            )
            text_column = {TEXT: _decode(model.processor, ids)} if with_text else {}
            if as_bytes:
                ids = pa.array(
                    [row.astype("<u4").tobytes() for row in to_numpy_rows(ids)],
                    pa.binary(),
                )
            yield pa.record_batch({ID: block[ID], "ids": ids, **text_column})

    key_type = f"{KEY} {texts.schema[KEY].dataType.simpleString()}"
    # Both sides of the join recompute the word indices, which is cheaper than materializing them.
    indexed_df = texts.mapInArrow(
        index_words, f"{key_type}, rows binary, rare_words array<binary>"
    )
    schema = f"{ID} bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        indexed_df.select(KEY, "rows")
        .join(rare_values(indexed_df, lexicon), KEY, "left")
        .select(doc_id_from_key(), "rows", "rare_values")
        .mapInArrow(
            resolve_token_ids, f"{schema}, {TEXT} string" if with_text else schema
        )
    )


def decode_ids(ids: Column, model_path: str = SENTENCEPIECE_MODEL_FILE) -> Column:
    """Decode SentencePiece token `ids` to text. A null or empty array gives an empty string."""
    processor = SentencePieceProcessor(model_proto=read_vocabulary(model_path))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(processor, id_lists)

    return decode(ids)


def _decode(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    texts = (
        processor.decode(row.tolist()) if len(row) else ""
        for row in to_numpy_rows(id_lists)
    )
    return pa.array(texts, pa.string())


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _pack_word_indices(word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each text's word table indices as compressed varints to reduce shuffle size."""
    values = word_indices + 1
    lengths = 1 + np.searchsorted(
        [1 << 7, 1 << 14, 1 << 21, 1 << 28], values, side="right"
    )
    shifted = np.repeat(values, lengths) >> 7 * concat_ranges(0, lengths)
    data = (shifted & 0x7F | (shifted > 0x7F) << 7).astype(np.uint8).tobytes()
    compress = zstandard.ZstdCompressor(1).compress
    byte_offsets = lengths_to_offsets(lengths)[offsets]
    return pa.array(
        [compress(data[start:end]) for start, end in pairwise(byte_offsets)],
        pa.binary(),
    )


def _unpack_word_indices(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    frames = map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
    data, offsets = flatten_to_bytes(pa.array(frames, pa.binary()))
    varint_starts = np.append(0, np.flatnonzero(data <= 0x7F) + 1)
    shifted = (data & 0x7F) << 7 * concat_ranges(0, np.diff(varint_starts))
    return np.diff(
        lengths_to_offsets(shifted)[varint_starts]
    ) - 1, varint_starts.searchsorted(offsets)
