"""Scores DataFrames with tree models. The models are broadcast to avoid shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, when, xxhash64

from riskloom.functions.arithmetic import sigmoid
from riskloom.models.forest import Forest
from riskloom.operators.as_of import (
    Histories,
    has_features,
    model_inputs,
    with_point_in_time_features,
)
from riskloom.schemas import APPLICANT_ID_COL, SCHEMAS
from riskloom.session import checkpoint, get_int_conf

# Maximum number of tree nodes per broadcast, at 32 bytes each.
BROADCAST_NODES_CONF_KEY = "spark.riskloom.broadcastNodes"
BROADCAST_NODES = 2_000_000


class NoModelError(LookupError):
    """Raised when the requested stage or run has no stored model."""


class StoredModels:
    """Models for the given runs, loaded from a table with one row per tree node.

    Nodes are counted first. If they exceed the broadcast limit, the trees are partitioned into
    slices, and each row's leaf values are accumulated one slice at a time.
    """

    def __init__(self, model_trees: DataFrame, run_ids: Collection[str]):
        self.run_ids = sorted(set(run_ids))
        self.nodes = model_trees.filter(col("run_id").isin(self.run_ids))
        node_counts = dict(self.nodes.groupBy("run_id").count().collect())
        missing = [run_id for run_id in self.run_ids if run_id not in node_counts]
        if missing:
            raise NoModelError(f"no model is stored for run {', '.join(missing)}")
        max_nodes = get_int_conf(
            model_trees.sparkSession, BROADCAST_NODES_CONF_KEY, BROADCAST_NODES
        )
        self.n_slices = max(1, math.ceil(sum(node_counts.values()) / max_nodes))
        self._first_slice = self._slice_margin(0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `margin` and `score` using the model for each row's `run_id`, or nulls if unset."""
        df = df.withColumn("margin", self._first_slice)
        for slice_id in range(1, self.n_slices):
            margin = col("margin") + self._slice_margin(slice_id)
            df = checkpoint(df).withColumn("margin", margin)
        return df.withColumn("score", sigmoid(col("margin")))

    def slice_nodes(self, slice_id: int) -> pa.Table:
        in_slice = pmod(xxhash64("run_id", "tree_no"), lit(self.n_slices)) == slice_id
        return self.nodes.filter(in_slice).toArrow()

    def _slice_margin(self, slice_id: int) -> Column:
        nodes = self.slice_nodes(slice_id)
        models = {
            run_id: nodes.filter(pc.field("run_id") == run_id)
            for run_id in self.run_ids
        }
        return _margin(self.nodes.sparkSession, models, col("run_id"))


def score_request_batch(
    requests: DataFrame,
    histories: Histories,
    models: StoredModels,
    skewed_ids: list[int],
) -> DataFrame:
    """Score each request with its `model_version` and `run_id`, using features at its `as_of` time.

    Every request gets an `outcome`: `no_model`, `no_features` or `scored`. `skewed_ids` is the
    result of `find_skewed_applicants` for the requests and histories.
    """
    spine = requests.select(
        "request_id", APPLICANT_ID_COL, "as_of", "model_version", "run_id"
    )
    features = with_point_in_time_features(spine, col("as_of"), histories, skewed_ids)
    outcome = (
        when(col("model_version").isNull(), "no_model")
        .when(has_features(), "scored")
        .otherwise("no_features")
    )
    scored = models.score(
        features.withColumn("run_id", when(has_features(), col("run_id")))
    )
    return scored.withColumn("outcome", outcome).select(
        *SCHEMAS["request_scores"].names
    )


def tree_score(spark: SparkSession, nodes: pa.Table) -> Column:
    """Return the probability of default predicted by a newly fitted model."""
    return sigmoid(_margin(spark, {"": nodes}, lit("")))


def _margin(
    spark: SparkSession, models: Mapping[str, pa.Table], model_name: Column
) -> Column:
    # Use plain tuples, because broadcast variables don't serialise class definitions.
    forests = {name: tuple(Forest.from_nodes(nodes)) for name, nodes in models.items()}
    forests_bc = spark.sparkContext.broadcast(forests)

    @arrow_udf("double")
    def tree_margin(names: pa.Array, *columns: pa.Array) -> pa.Array:
        features = np.array([column.to_numpy() for column in columns])
        margin = np.zeros(len(names))
        for name in names.drop_null().unique():
            indices = pc.indices_nonzero(pc.equal(names, name)).to_numpy()
            margin[indices] = Forest(*forests_bc.value[name.as_py()]).margin(
                features[:, indices]
            )
        return pc.if_else(names.is_valid(), margin, None)

    return tree_margin(model_name, *model_inputs())
