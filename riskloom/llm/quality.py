"""Document quality filtering with adaptive thresholds per language and source."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    grouping,
    length,
    lit,
    log,
    percentile,
    posexplode,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from riskloom.llm.documents import (
    KEY,
    TEXT,
    doc_id_from_key,
    select_keyed_text,
    anti_join_by_key,
)
from riskloom.llm.expressions import (
    WORD_PATTERN,
    map_sliding_windows,
    let,
    split_lines,
    extract_words,
)
from riskloom.operators.skew import lookup_small_table
from riskloom.session import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Fixed thresholds for the base rules, applied regardless of a group's distribution.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class QualitySignal(NamedTuple):
    """A ratio of two metrics. Values within `tolerance` of the group quartiles are never outliers."""

    name: str
    numerator: str
    denominator: str
    tolerance: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 1.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.1),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.2),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_filled_lines", 0.4),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.4),
)


class OutlierConfig(NamedTuple):
    """Settings for outlier bounds, placed `reach` interquartile ranges beyond a group's quartiles.

    Unlike a fixed quantile cutoff, this rejects nothing from a clean group. A source with fewer
    than `min_documents` in a language falls back to the language's bounds, and a language with
    fewer falls back to the corpus's. `sketch_error` is the maximum relative error of a quartile.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    min_documents: int = 100
    sketch_error: float = 0.002


def assess_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return each document's id, metrics, `base_failed`, `outliers` (signal names) and `kept`.

    `docs` must also have `lang` and `source`, where null is treated as a regular value. A text with
    no words has all-zero metrics and fails the base rules. Duplicate rows each count toward the
    quartiles, and bounds are inclusive.
    """
    return _apply_quality_rules(docs, config).select(doc_id_from_key(), "*").drop(KEY)


def filter_by_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, unchanged."""
    return anti_join_by_key(
        docs, _apply_quality_rules(docs, config).filter(~col("kept"))
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the quality rules, with each row's key and `group`."""
    text = col(TEXT)
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = select_keyed_text(
        docs, struct("lang", "source").alias("group")
    ).withColumns({"words": extract_words(text), "lines": non_blank_lines})
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_filled_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return tokenized_df.select(
        KEY,
        "group",
        *(expr.cast("bigint").alias(name) for name, expr in metrics.items()),
    )


def build_quantile_sketches(
    metrics_df: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Build a quantile sketch per signal, `lang` and `source` (DDSketch; Masson et al., 2019).

    A sketch has one row per `bucket` with its count. Bucket widths grow geometrically, so there are
    at most a few thousand, and a large source is distributed across that many keys. Sketches merge
    by union, so those from earlier batches can be stored and combined with a new batch's.
    """
    if not 0 < config.sketch_error < 1:
        raise ValueError("sketch_error must lie between 0 and 1")
    gamma = (1 + config.sketch_error) / (1 - config.sketch_error)
    value = col("value")
    bucket_value = (1 - config.sketch_error) * F.pow(
        gamma, ceil(log(value) / math.log(gamma))
    )
    signal_values = array(*(signal.value() for signal in config.signals))
    return (
        metrics_df.select(
            "group.*", "n_words", posexplode(signal_values).alias("signal_no", "value")
        )
        .withColumn("bucket", when(value > 0, bucket_value).otherwise(value))
        .groupBy("lang", "source", "signal_no", "bucket")
        .agg(count_if(col("n_words") > 0).alias("n"))
    )


def compute_group_bounds(
    sketches: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return one row per `group`, with each signal's `low` and `high` bounds in `limits`.

    Sketches are merged by summing counts, so the bounds do not depend on row order or partitioning.
    """
    bucket_cols = ["signal_no", "bucket"]
    group_levels = (["lang", "source"], ["lang"], [])
    merged = sketches.groupingSets(
        [[*cols, *bucket_cols] for cols in group_levels], *group_levels[0], *bucket_cols
    ).agg((grouping("lang") + grouping("source")).alias("level"), F.sum("n").alias("n"))

    def mask_by_signal(signal_index: int, column: str) -> Column:
        return when(col("signal_no") == signal_index, col(column))

    quartile_aggs = [
        percentile(
            mask_by_signal(signal_index, "bucket"), [0.25, 0.75], col("n")
        ).alias(signal.name)
        for signal_index, signal in enumerate(config.signals)
    ]
    level_stats = checkpoint(
        merged.groupBy("level", "lang", "source")
        .agg(
            (F.sum(mask_by_signal(0, "n")) >= config.min_documents).alias("is_large"),
            struct(*quartile_aggs).alias("quartiles"),
        )
        .withColumn("language", struct("lang"))
    )
    source_stats, lang_stats, corpus_stats = (
        level_stats.filter(col("level") == level) for level in range(3)
    )
    lang_fallback = lang_stats.filter("is_large").select(
        "language", col("quartiles").alias("wider")
    )
    quartiles = coalesce(
        when(col("is_large"), col("quartiles")),
        "wider",
        corpus_stats.select("quartiles").scalar(),
    )
    bounds = [
        _outlier_bounds(signal, config.reach).alias(signal.name)
        for signal in config.signals
    ]
    return (
        source_stats.join(lang_fallback, "language", "left")
        .withColumn("quartiles", quartiles)
        .select(
            struct("lang", "source").alias("group"), struct(*bounds).alias("limits")
        )
    )


def _apply_quality_rules(docs: DataFrame, config: OutlierConfig) -> DataFrame:
    metrics_df = checkpoint(compute_quality_metrics(docs))
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | too_repetitive
    outliers = array_compact(array(*map(_name_if_outlier, config.signals)))
    bounds_df = compute_group_bounds(
        build_quantile_sketches(metrics_df, config), config
    )
    return lookup_small_table(metrics_df, bounds_df, ["group"]).select(
        *(name for name in metrics_df.columns if name != "group"),
        base_failed.alias("base_failed"),
        outliers.alias("outliers"),
        (~base_failed & (size(outliers) == 0)).alias("kept"),
    )


def _outlier_bounds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1, q3 = (col("quartiles")[signal.name][i] for i in (0, 1))
    margin = greatest(iqr_multiplier * (q3 - q1), lit(signal.tolerance))
    low = q1 - margin if signal.two_sided else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high"))


def _name_if_outlier(signal: QualitySignal) -> Column:
    bounds = col("limits")[signal.name]
    return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Duplicates are found by sorting. Integers sort quickly, so each n-gram is first packed into one,
    with its hash in the high 32 bits and its position in the low 32 bits. Only n-grams with a
    repeated hash are then sorted by their text to rule out hash collisions.
    """
    position_mask = (1 << 32) - 1
    packed = transform(
        map_sliding_windows(words, WINDOW_WORDS, F.hash),
        lambda ngram_hash, start: shiftleft(ngram_hash.cast("bigint"), 32) + start,
    )
    candidate_starts = transform(
        _filter_repeated(packed, lambda x: shiftright(x, 32)),
        lambda x: x.bitwiseAND(position_mask).cast("int"),
    )
    candidate_ngrams = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(
                " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
            ).alias("words"),
            start.alias("start"),
        ),
    )
    covered_positions = transform(
        _filter_repeated(candidate_ngrams, lambda ngram: ngram["words"]),
        lambda ngram: array(
            *(ngram["start"] + offset for offset in range(WINDOW_WORDS))
        ),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_repeated(items: Column, key_fn) -> Column:
    """Return the `items` with a duplicate key. `key_fn` must extract the leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key_fn(item) == key_fn(get(sorted_items, i - 1)))
            | (key_fn(item) == key_fn(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)
