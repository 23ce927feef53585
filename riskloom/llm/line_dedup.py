"""Line-level deduplication of boilerplate such as licenses, menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    transform,
    unhex,
)

from riskloom.llm.documents import (
    KEY,
    TEXT,
    doc_id_from_key,
    select_keyed_text,
    text_or_empty,
    left_join_by_key,
)
from riskloom.llm.expressions import (
    WHITESPACE,
    ascii_lower,
    index_range,
    let,
    split_lines,
)
from riskloom.operators.skew import lookup_small_table
from riskloom.session import checkpoint


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines`, `n_dropped` and `dropped_lines`.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    `min_length` characters that appears in at least `min_documents` documents is kept only in the
    document with the largest id, which retains every occurrence. `n_lines` is the original line
    count, and `dropped_lines` lists the zero-based positions of the removed lines.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document. Rows with a null id are not counted, but their duplicate lines
    are still removed.
    """
    line_hashes = checkpoint(_hash_lines(docs, min_length))
    duplicate_hashes = (
        line_hashes.groupBy("line_hash")
        .agg(
            count_distinct(doc_id_from_key()).alias("n_documents"),
            F.max(doc_id_from_key()).alias("keeper"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    lines_to_drop = (
        lookup_small_table(line_hashes, duplicate_hashes, ["line_hash"])
        .filter(~doc_id_from_key().eqNullSafe(col("keeper")))
        .groupBy(KEY)
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    dropped_positions = coalesce("dropped_lines", array().cast("array<int>"))
    return left_join_by_key(docs, lines_to_drop).withColumns(
        {
            TEXT: let(
                split_lines(text_or_empty()),
                lambda lines: _reassemble_text(lines, dropped_positions),
            ),
            "dropped_lines": dropped_positions,
            "n_lines": size(split_lines(text_or_empty())).cast("bigint"),
            "n_dropped": size(dropped_positions).cast("bigint"),
        }
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Compute a 128-bit hash of each line meeting `min_length`, to avoid shuffling raw text."""
    trimmed = btrim(col("line"), lit(WHITESPACE))
    return (
        select_keyed_text(docs)
        .select(KEY, posexplode(split_lines(col(TEXT))).alias("position", "line"))
        .filter(length(trimmed) >= min_length)
        .select(KEY, "position", unhex(md5(ascii_lower(trimmed))).alias("line_hash"))
    )


def _reassemble_text(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = array_except(index_range(size(lines)), dropped_positions)
    return concat_ws(
        "\n", transform(retained_positions, lambda position: lines[position])
    )
