"""Finds benchmark items inside documents, so that a model isn't trained on its own tests.

A short item in a long document has a Jaccard similarity near 0, so sketches of one length can't
find it. Here the items are partitioned by size, and each partition has MinHash sketches of its own
length: the k smallest hashes of an item's shingles, with k above the number of shingles that its
largest item may lack. A document is sketched by all its hashes up to the largest one in any
partition that it is long enough to contain. So a contained item always shows in the sketches, and
the pairs that do are then checked on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    log2,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.documents import (
    KEY,
    TEXT,
    doc_id_from_key,
    select_keyed_text,
    only,
    text_or_empty,
    anti_join_by_key,
)
from riskloom.llm.expressions import map_sliding_windows, let, extract_words
from riskloom.operators.skew import KeyMembershipFilter, broadcast_if_small
from riskloom.session import checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Case, spacing and punctuation don't hide an item.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Hashes in a sketch beyond those that may be missing. Each makes a chance candidate less likely.
GUARANTEED_HITS = 3

# A shingle of more items than this is part of a template, and is sketched only for want of others.
TEMPLATE_ITEM_THRESHOLD = 8


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """`doc_id`, `item_id` and `containment` wherever a document has enough of an item's shingles.

    `items` has `item_id` and `text`. Shingles are the distinct runs of `width` words, and exactly
    `min_percent` of them is enough. A shorter text is one shingle, so an item of so few words is
    found only as a whole document. Texts without words match nothing. Repeated documents or items
    give one row; null ids are reported as they are.
    """
    return _matches(docs, items, width, min_percent).select(
        doc_id_from_key(), "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Per row: `doc_id`, `contaminated`, `n_items` and their greatest `containment`, else 0."""
    found = (
        _matches(docs, items, width, min_percent)
        .groupBy(KEY)
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    return (
        select_keyed_text(docs)
        .join(found, KEY, "left")
        .na.fill(0, ["n_items", "containment"])
        .select(
            doc_id_from_key(),
            (col("n_items") > 0).alias("contaminated"),
            "n_items",
            "containment",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """The rows of `docs` in which `contained_items` finds nothing, unchanged."""
    return anti_join_by_key(docs, _matches(docs, items, width, min_percent))


def _matches(
    docs: DataFrame, items: DataFrame, width: int, min_percent: int
) -> DataFrame:
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    shingles = _shingles(width, partial(concat_ws, " "))
    item_sets = checkpoint(
        items.select("item_id", text_or_empty().alias(TEXT))
        .distinct()
        .select(
            struct("item_id", xxhash64(TEXT).alias("text_hash")).alias("item"),
            array_distinct(shingles).alias("wanted"),
            array_distinct(_shingles(width, xxhash64)).alias("hashes"),
        )
    )
    hashed = select_keyed_text(docs).select(
        KEY, _shingles(width, xxhash64).alias("hashes")
    )
    candidates = checkpoint(
        _find_candidate_pairs(hashed, _build_item_sketches(item_sets, min_percent))
    )
    wanted = checkpoint(
        candidates.join(item_sets, "item").select(
            KEY,
            "item",
            F.size("wanted").alias("n_wanted"),
            explode("wanted").alias("shingle"),
        )
    )
    # A document is shingled once, however many items it may contain.
    asked = wanted.groupBy(KEY).agg(collect_set("shingle").alias("asked"))
    present = (
        select_keyed_text(only(docs, candidates))
        .join(asked, KEY)
        .select(KEY, explode(array_intersect(shingles, "asked")).alias("shingle"))
    )
    return checkpoint(
        wanted.join(present, [KEY, "shingle"], "left_semi")
        .groupBy(KEY, "item", "n_wanted")
        .count()
        .filter(100 * col("count") >= col("n_wanted").cast("bigint") * min_percent)
        .select(
            KEY, "item.item_id", (col("count") / col("n_wanted")).alias("containment")
        )
    )


def _shingles(width: int, combine: Callable[..., Column]) -> Column:
    def of_words(words: Column) -> Column:
        whole = array(combine(concat_ws(" ", words)))
        is_short = F.size(words).between(1, width - 1)
        return when(is_short, whole).otherwise(
            map_sliding_windows(words, width, combine)
        )

    return let(extract_words(lower(TEXT), WORD_PATTERN), of_words)


def _build_item_sketches(item_sets: DataFrame, min_percent: int) -> DataFrame:
    """A row per item and hash of its sketch, with the `min_hits` that containment guarantees."""

    def needed(size: Column) -> Column:
        return ceil(size.cast("bigint") * min_percent / 100)

    hashes = item_sets.select(
        "item", F.size("wanted").alias("size"), explode("hashes").alias("hash")
    )
    templates = (
        hashes.groupBy("hash").count().filter(col("count") > TEMPLATE_ITEM_THRESHOLD)
    )
    size = col("size")
    partition = ceil(log2("size"))
    largest = F.pow(2, partition).cast("bigint")
    length = (largest - needed(largest) + GUARANTEED_HITS).cast("int")
    sketch = F.slice(col("ranked.hash"), 1, length)
    return checkpoint(
        hashes.join(templates, "hash", "left")
        .groupBy("item", "size")
        .agg(sort_array(collect_list(struct("count", "hash"))).alias("ranked"))
        .select(
            "item",
            partition.alias("partition"),
            needed(size).alias("needed"),
            (F.size(sketch) - (size - needed(size))).alias("min_hits"),
            explode(sketch).alias("hash"),
        )
    )


def _find_candidate_pairs(hashed: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs of key and item whose sketches share enough hashes."""
    # Partitions double in size, so there are at most 32.
    partitions = (
        sketches.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    ceilings = [when(F.size("hashes") >= needed, top) for _, needed, top in partitions]
    return (
        hashed.withColumn("ceiling", array_max(array(*ceilings)))
        # A plain explode would add a filter for empty arrays that hashes the text once more.
        .select(KEY, "ceiling", explode_outer("hashes").alias("hash"))
        .filter(col("hash") <= col("ceiling"))
        .transform(KeyMembershipFilter(sketches.select("hash")).passing, col("hash"))
        .join(broadcast_if_small(sketches.select("hash", "item", "min_hits")), "hash")
        .groupBy(KEY, "item", "min_hits")
        .count()
        .filter(col("count") >= col("min_hits"))
        .select(KEY, "item")
    )
