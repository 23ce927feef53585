"""Binary storage for token ids, with single-seek random access to any document.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on the corpus's token ids. A store is a directory containing:

- `shards/*.bin`: `MAGIC`, the dictionary's SHA-256, and the frames sorted by document id. Each
  frame has a checksum and holds little-endian 16-bit token ids (32-bit for larger vocabularies).
- `index`: Parquet; each document's `doc_id`, `start`, `n_tokens`, `shard`, `offset` and `length`.
- `manifest`: Parquet; one row with the dictionary. It is written last and marks the store complete.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from riskloom.llm.blocks import lengths_to_offsets, to_numpy_rows
from riskloom.llm.byte_pairs import encode_batches, supports_word_encoding
from riskloom.llm.documents import ID, KEY, TEXT, bounded_sample, select_keyed_text
from riskloom.llm.vocabularies import BPE_MODEL_FILE, read_vocabulary
from riskloom.operators.skew import lookup_small_table
from riskloom.session import checkpoint
from riskloom.sources.files import Files
from riskloom.sources.literals import create_local_df

MAGIC = b"RLTOKEN1"
INDEX_ENTRY_SCHEMA = f"{ID} bigint, start bigint, n_tokens bigint"
MANIFEST_SCHEMA = (
    "dictionary binary, dictionary_sha256 string, id_type string, end_id bigint, "
    "tokenizer_sha256 string"
)
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 << 10

# Train the dictionary only on texts up to this size; longer ones compress well without it.
SHORT_TEXT_BYTES = 8 << 10

DOCUMENTS_PER_BATCH = 256


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str = BPE_MODEL_FILE,
    dictionary_sample_size: int = 2_000,
) -> None:
    """Tokenize `docs`, append `end_id` to each, and write them to a new store at `path`.

    Null or empty text is stored as just `end_id`. Duplicate rows are kept, and null ids sort first.
    The dictionary is trained on at most `dictionary_sample_size` documents, which affects only
    file size. `path` must not exist and must be on a filesystem that PyArrow supports.

    Each task attempt writes its own file and the index references only successful attempts, so
    partial output from a lost executor is never visible to readers.
    """
    spark = docs.sparkSession
    files = Files(docs.sparkSession)
    if files.exists(path):
        raise FileExistsError(f"{path} already exists")
    tokenizer_json = read_vocabulary(tokenizer_path)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    by_word = supports_word_encoding(tokenizer_json)

    def encode_to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in encode_batches(batches, broadcast_tokenizer.value, by_word):
            rows = [
                np.append(row, end_id).astype(id_type).tobytes()
                for row in to_numpy_rows(ids)
            ]
            yield pa.record_batch(
                {ID: block[KEY].field(ID), "ids": pa.array(rows, pa.binary())}
            )

    short_docs = select_keyed_text(docs).filter(octet_length(TEXT) <= SHORT_TEXT_BYTES)
    sample = bounded_sample(short_docs, dictionary_sample_size)
    examples = sample.mapInArrow(encode_to_bytes, f"{ID} bigint, ids binary").toArrow()[
        "ids"
    ]
    dictionary = _train_dictionary(examples.to_pylist())
    shard_dir = f"{files.qualified(path)}/shards"
    entries = checkpoint(
        select_keyed_text(docs)
        .orderBy(f"{KEY}.{ID}", f"{KEY}.text_hash")
        .mapInArrow(
            lambda batches: _write_shard(
                encode_to_bytes(batches), shard_dir, dictionary, id_type
            ),
            f"{INDEX_ENTRY_SCHEMA}, shard string, offset bigint, length bigint",
        )
    )
    _with_global_offsets(entries).write.parquet(f"{path}/index")
    manifest = {
        "dictionary": dictionary,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer_json).hexdigest(),
    }
    schema = StructType.fromDDL(MANIFEST_SCHEMA)
    create_local_df(spark, [manifest], schema).write.parquet(f"{path}/manifest")


def read_tokens(
    spark: SparkSession, path: str, where: Column | None = None, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` from the store at `path`.

    `start` is the document's global token offset. `where` filters the index, so only matching
    frames are read. `as_bytes` returns the ids as packed little-endian uint32 instead of an array.
    The read fails on a corrupt frame or a shard written with a different dictionary.
    """
    manifest = spark.read.parquet(f"{path}/manifest").first()
    dictionary = bytes(manifest.dictionary)
    id_type = manifest.id_type
    shard_dir = f"{Files(spark).qualified(path)}/shards"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset in range(0, len(batch), DOCUMENTS_PER_BATCH):
                entries = batch.slice(row_offset, DOCUMENTS_PER_BATCH)
                rows = [
                    np.frombuffer(ids, id_type)
                    for ids in _read_frames(entries, shard_dir, dictionary)
                ]
                if as_bytes:
                    ids = pa.array(
                        [row.astype("<u4").tobytes() for row in rows], pa.binary()
                    )
                else:
                    ids = pa.array(
                        [row.astype(np.int32) for row in rows], pa.list_(pa.int32())
                    )
                yield entries.select([ID, "start", "n_tokens"]).append_column(
                    "ids", ids
                )

    index = spark.read.parquet(f"{path}/index")
    filtered_index = index if where is None else index.filter(where)
    # The index is tiny compared to the frames, so base parallelism on shard count, not index size.
    n_shards = max(1, filtered_index.select("shard").distinct().count())
    output_type = "binary" if as_bytes else "array<int>"
    return (
        filtered_index.repartitionByRange(n_shards, "start")
        .sortWithinPartitions("start")
        .mapInArrow(read_partition, f"{INDEX_ENTRY_SCHEMA}, ids {output_type}")
    )


def _train_dictionary(examples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the raw examples if there are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, examples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(examples)[:DICTIONARY_BYTES]


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return FileSystem.from_uri(uri.removeprefix("file:"))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    batches: Iterator[pa.RecordBatch], shard_dir: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one shard and yield its index entries with shard-relative `start`."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    fs, shard_dir = _resolve_filesystem(shard_dir)
    fs.create_dir(shard_dir)
    shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    token_offset = 0
    with fs.open_output_stream(f"{shard_dir}/{shard_name}") as file:
        file.write(_build_header(dictionary))
        for batch in chain([first_batch], batches):
            rows = batch["ids"].to_pylist()
            frames = [compressor.compress(row) for row in rows]
            n_tokens = (
                np.array([len(row) for row in rows]) // np.dtype(id_type).itemsize
            )
            lengths = np.array([len(frame) for frame in frames])
            entries = {
                ID: batch[ID],
                "start": token_offset + lengths_to_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
                "shard": [shard_name] * len(rows),
                "offset": file.tell() + lengths_to_offsets(lengths)[:-1],
                "length": lengths,
            }
            file.write(b"".join(frames))
            token_offset += n_tokens.sum()
            yield pa.record_batch(entries)


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert shard-relative `start` values to global token offsets.

    Shard names sort in document id order, so the running total needs only one row per shard.
    """
    shard_tokens = F.sum("n_tokens")
    shard_start = F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens
    shard_offsets = entries.groupBy("shard").agg(shard_start.alias("before"))
    joined = lookup_small_table(entries, shard_offsets, ["shard"])
    return joined.withColumn("start", col("before") + col("start")).select(
        *entries.columns
    )


def _read_frames(
    entries: pa.RecordBatch, shard_dir: str, dictionary: bytes
) -> Iterator[bytes]:
    fs, shard_dir = _resolve_filesystem(shard_dir)
    header = _build_header(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for shard, shard_entries in groupby(entries.to_pylist(), itemgetter("shard")):
        with fs.open_input_file(f"{shard_dir}/{shard}") as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(f"{shard} wasn't written with this store's dictionary")
            for entry in shard_entries:
                yield decompressor.decompress(
                    file.read_at(entry["length"], entry["offset"])
                )
