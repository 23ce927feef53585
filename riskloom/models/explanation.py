"""Decomposes a tree model's log-odds into feature contributions along each decision path.

A node's mean is the mean leaf value of the applicants who pass through it. Each step from a node to
a child attributes the change in that mean to the split feature, so the contributions along a path
sum to the leaf value minus the root's mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    element_at,
    greatest,
    lit,
    when,
)

from riskloom.models.forest import Forest
from riskloom.models.scoring import StoredModels
from riskloom.operators.as_of import model_inputs
from riskloom.schemas import APPLICANT_ID_COL, FEATURES
from riskloom.session import checkpoint

CONTRIBUTION_COLUMNS = [f"from_{feature}" for feature in FEATURES]
EXPLANATION_COLUMNS = ["log_odds", "base_value", *CONTRIBUTION_COLUMNS]

# Smaller contributions are rounding noise and are never reported as the main reason.
MIN_REASON_CONTRIBUTION = 1e-9


def explain_predictions(features: DataFrame, model: StoredModels) -> DataFrame:
    """Return each applicant's id, `EXPLANATION_COLUMNS` and `main_reason` for one run's model.

    Takes two passes: one to count leaf visits and one to sum the contributions.
    """
    df = features.select(
        APPLICANT_ID_COL,
        *model_inputs(),
        *(lit(0.0).alias(c) for c in EXPLANATION_COLUMNS),
    )
    for slice_id in range(model.n_slices):
        df = checkpoint(df)
        forest = Forest.from_nodes(model.slice_nodes(slice_id))
        forest_bc = df.sparkSession.sparkContext.broadcast(tuple(forest))
        contributions = _compute_path_contributions(
            forest, _count_leaf_visits(df, forest_bc)
        )
        sums = _sum_over_trees(
            forest_bc, df.sparkSession.sparkContext.broadcast(contributions)
        )
        updates = {
            name: col(name) + col("sums")[i]
            for i, name in enumerate(EXPLANATION_COLUMNS)
        }
        df = df.withColumn("sums", sums).withColumns(updates).drop("sums")
    max_contribution = greatest(*CONTRIBUTION_COLUMNS)
    position = array_position(array(*CONTRIBUTION_COLUMNS), max_contribution).cast(
        "int"
    )
    reason = when(
        max_contribution > MIN_REASON_CONTRIBUTION, element_at(lit(FEATURES), position)
    )
    return df.select(
        APPLICANT_ID_COL, *EXPLANATION_COLUMNS, reason.alias("main_reason")
    )


def _count_leaf_visits(df: DataFrame, forest_bc: Broadcast) -> np.ndarray:
    """Count the rows that end in each node, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(*forest_bc.value)
        counts = np.zeros(len(forest.value), np.int64)
        for batch in batches:
            for leaves in forest.leaves(
                np.array([column.to_numpy() for column in batch.columns])
            ):
                np.add.at(counts, leaves, 1)
        yield pa.record_batch({"node": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = df.select(*FEATURES).mapInArrow(
        count_partition, "node bigint, n bigint"
    )
    nodes, totals = partial_counts.groupBy("node").sum("n").toArrow().columns
    return np.bincount(
        nodes.to_numpy(), totals.to_numpy(), len(Forest(*forest_bc.value).value)
    )


def _compute_path_contributions(forest: Forest, visits: np.ndarray) -> np.ndarray:
    """Compute `EXPLANATION_COLUMNS` for the path to each node. Parents must precede children."""
    split_nodes = np.flatnonzero(forest.left != np.arange(len(visits))).tolist()
    totals = np.column_stack([visits, visits * forest.value])
    for node in reversed(split_nodes):
        totals[node] = totals[forest.left[node]] + totals[forest.left[node] + 1]
    means = forest.value.copy()
    means[split_nodes] = totals[split_nodes, 1] / np.maximum(totals[split_nodes, 0], 1)
    contributions = np.zeros((len(means), len(EXPLANATION_COLUMNS)))
    contributions[forest.roots, 1] = means[forest.roots]
    for node in split_nodes:
        children = slice(forest.left[node], forest.left[node] + 2)
        contributions[children] = contributions[node]
        contributions[children, 2 + forest.feature[node]] += (
            means[children] - means[node]
        )
    contributions[:, 0] = forest.value
    return contributions


def _sum_over_trees(forest_bc: Broadcast, contributions_bc: Broadcast) -> Column:
    @arrow_udf("array<double>")
    def sum_contributions(*columns: pa.Array) -> pa.Array:
        features = np.array([column.to_numpy() for column in columns])
        sums = np.zeros((features.shape[1], len(EXPLANATION_COLUMNS)))
        for leaves in Forest(*forest_bc.value).leaves(features):
            sums += contributions_bc.value[leaves]
        return pa.array(list(sums), pa.list_(pa.float64()))

    return sum_contributions(*FEATURES)
