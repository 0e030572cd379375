"""Conjugate gradient solver for large sparse linear systems stored as DataFrames."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from touchline.session import get_task_count
from touchline.sources.scratch import materialize_with_metrics

_STATE_SCHEMA = (
    "node bigint, block bigint, diagonal double, value double, residual double, "
    "direction double, direction_image double, correction double"
)


def solve_linear_system(
    nodes: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Solve a symmetric positive definite system and return the `value` of each `node`.

    `nodes` has one row per equation: `node`, `diagonal`, `target` and `block`. `off_diagonal` has
    the entries of both the upper and lower triangle: `node`, `other`, `weight`. On return, no
    equation's absolute residual exceeds `tolerance`.

    Uses a block Jacobi preconditioner: each block, of at most a few thousand nodes, is solved
    exactly within a task. Blocks only affect speed: fewer cross-block entries mean fewer
    iterations, down to one. The recurrence follows Chronopoulos and Gear (1989), which computes
    both dot products in a single pass.
    """
    entries, entry_metrics = materialize_with_metrics(
        off_diagonal.join(nodes.select("node", "block"), "node")
        .join(nodes.select("node", "block").toDF("other", "other_block"), "other")
        .withColumn("crosses", col("block") != col("other_block")),
        crossing=count_if("crosses"),
    )
    intra_block = entries.where(~col("crosses"))
    cross_block = entries.where("crosses")
    zeros = [lit(0.0).alias(name) for name in ("value", "direction", "direction_image")]
    state = nodes.select(
        "node", "block", "diagonal", col("target").alias("residual"), *zeros
    )
    if not entry_metrics["crossing"]:
        return _apply_preconditioner(state, intra_block).select(
            "node", col("correction").alias("value")
        )

    alpha, prev_gamma = 1.0, None
    for _ in range(max_iterations):
        state, residual_metrics = materialize_with_metrics(
            _apply_preconditioner(state, intra_block), worst=F.max(F.abs("residual"))
        )
        if residual_metrics["worst"] <= tolerance:
            return state.select("node", "value")
        state, dot_products = materialize_with_metrics(
            _with_matrix_product(state, cross_block),
            energy=F.sum(col("correction") * col("residual")),
            curvature=F.sum(col("correction") * col("image")),
        )
        gamma = dot_products["energy"]
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (dot_products["curvature"] - beta * gamma / alpha)
        prev_gamma = gamma
        state = _update_state(state, alpha, beta)
    raise ArithmeticError(
        f"No solution within {tolerance} after {max_iterations} steps."
    )


def _apply_preconditioner(state: DataFrame, intra_block: DataFrame) -> DataFrame:
    """Add `correction`, the preconditioned residual, by solving each block independently."""
    num_partitions = get_task_count(state.sparkSession)
    nodes, entries = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (state, intra_block)
    )
    return nodes.cogroup(entries).applyInPandas(_solve_block, _STATE_SCHEMA)


def _solve_block(nodes: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    get_indices = pd.Index(nodes["node"]).get_indexer
    matrix = np.diag(nodes["diagonal"].to_numpy(float))
    matrix[get_indices(entries["node"]), get_indices(entries["other"])] = entries[
        "weight"
    ]
    return nodes.assign(
        correction=np.linalg.solve(matrix, nodes["residual"].to_numpy(float))
    )


def _with_matrix_product(state: DataFrame, cross_block: DataFrame) -> DataFrame:
    """Add `image`, the matrix times `correction`. Its intra-block part equals the residual."""
    cross_block_sums = (
        cross_block.join(
            state.select(col("node").alias("other"), "correction"), "other"
        )
        .groupBy("node")
        .agg(F.sum(col("weight") * col("correction")).alias("pull"))
    )
    product = col("residual") + coalesce("pull", lit(0.0))
    return (
        state.join(cross_block_sums, "node", "left")
        .withColumn("image", product)
        .drop("pull")
    )


def _update_state(state: DataFrame, alpha: float, beta: float) -> DataFrame:
    direction = col("correction") + beta * col("direction")
    direction_product = col("image") + beta * col("direction_image")
    return state.select(
        "node",
        "block",
        "diagonal",
        (col("value") + alpha * direction).alias("value"),
        (col("residual") - alpha * direction_product).alias("residual"),
        direction.alias("direction"),
        direction_product.alias("direction_image"),
    )
