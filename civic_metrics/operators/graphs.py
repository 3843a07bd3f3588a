"""Graph algorithms implemented as iterative joins.

Intermediate results are checkpointed to shared storage to truncate lineage and limit recomputation on executor loss.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from civic_metrics.execution import cached
from civic_metrics.functions.numbers import or_zero
from civic_metrics.operators.joins import join_dimension, union_all
from civic_metrics.session import temporary_settings
from civic_metrics.storage import intermediate_tables, materialize

# Number of PageRank steps planned as a single query between checkpoints.
STEPS_PER_WRITE = 6

# Number of checkpoints that Anderson acceleration combines to initialise the next batch of steps.
ANDERSON_HISTORY_SIZE = 4

# Keeps the Anderson weights finite when the residuals are linearly dependent.
ANDERSON_REGULARISATION = 1e-12

# Below this, floating-point error from non-deterministic summation order could prevent PageRank from converging.
MIN_TOLERANCE = 1e-12

# Each node's outgoing edges are salted into groups (`lane`) of about this size, then hashed into buckets (`slot`).
LANE_LINKS = 2**16
BUCKETS_PER_PARTITION = 32

# Lets tables partitioned by `slot` be joined and grouped by `slot` and `node` without a shuffle. Adaptive query
# execution (AQE) is disabled because it would submit and re-plan each step separately, with no benefit here.
PAGERANK_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # The steps have similar plans, so they can reuse generated code, and there are no filters to infer.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

# Maximum edges per task in each step, and the edge count that justifies another task while cores are idle.
PARTITION_LINKS = 2**21
EDGES_PER_SALT = 2**15

_SALTED_NODE_KEYS = ["slot", "node", "lane"]

# Anderson history, newest first: a node's score at each checkpoint and its residual (change over that batch of steps).
_RESULT_COLUMNS = [f"result_{lag}" for lag in range(ANDERSON_HISTORY_SIZE)]
_RESIDUAL_COLUMNS = [f"move_{lag}" for lag in range(ANDERSON_HISTORY_SIZE)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a two-column undirected edge list with the minimum node ID in its component.

    Returns `node` and `root` for every non-root node. Alternates the large-star and small-star steps of
    Kiveris et al. (2014). The number of iterations grows logarithmically with the longest path,
    and adjacency lists are never collected.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    with intermediate_tables(edges.sparkSession, "components") as checkpoint:
        links = checkpoint(links.where(col("node") != col("root")).distinct())
        while not _is_star_forest(links):
            links = checkpoint(_small_star(_large_star(links)))
        return materialize(links, "components")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    joined_df = join_dimension(
        links, _find_min_neighbours(links).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_dimension(links, _find_min_neighbours(links), ["node"])
    larger_endpoint = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return joined_df.select(
        larger_endpoint.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = links.unpivot([], ["node", "root"], "role", "end")
    is_invalid_leaf = (count_if(col("role") == "node") > 0) & (count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_invalid_leaf.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute PageRank over distinct `source` to `target` edges, returning `node`, `incoming`, `outgoing` and `rank`.

    Dangling nodes distribute their rank across all nodes. This only rescales the solution of
    `score = 1 + damping * received`, so that system is solved instead and normalised at the end. Only nodes
    with both incoming and outgoing edges then need iterating; a final pass scores the rest.
    Iteration stops when no score's relative change between checkpoints exceeds `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance < MIN_TOLERANCE:
        raise ValueError(
            f"The damping must be from 0 to below 1, and the tolerance at least {MIN_TOLERANCE}."
        )
    with intermediate_tables(links.sparkSession, "pagerank") as checkpoint:
        links = checkpoint(links.select("source", "target"))
        degrees_df = checkpoint(_compute_degrees(links))
        sources_df = degrees_df.where(col("outgoing") > 0).select(
            col("node").alias("source"),
            (damping / col("outgoing")).alias("share"),
            when(col("incoming") > 0, ceil(col("outgoing") / LANE_LINKS)).alias(
                "lanes"
            ),
        )
        targets_df = sources_df.select(
            col("source").alias("target"), col("lanes").alias("target_lanes")
        )
        shares = checkpoint(
            join_dimension(
                join_dimension(links, sources_df, ["source"], "inner"),
                targets_df,
                ["target"],
            )
        )

        contribs_df = join_dimension(
            shares,
            _compute_inner_node_scores(shares, checkpoint, tolerance),
            ["source"],
        ).fillna({"score": 1.0})
        incoming_df = contribs_df.groupBy(col("target").alias("node")).agg(
            F.expr("sum(share * score) AS score")
        )
        scores_df = checkpoint(
            degrees_df.join(incoming_df, "node", "left").withColumn(
                "score", 1 + or_zero("score")
            )
        )
        rank = col("score") / scores_df.agg(F.sum("score")).scalar()
        return materialize(
            scores_df.select("node", "incoming", "outgoing", rank.alias("rank")),
            "pagerank",
        )


def _compute_degrees(links: DataFrame) -> DataFrame:
    endpoints_df = links.unpivot([], ["source", "target"], "role", "node")
    return endpoints_df.groupBy("node").agg(
        count_if(col("role") == "target").alias("incoming"),
        count_if(col("role") == "source").alias("outgoing"),
    )


def _compute_inner_node_scores(
    shares: DataFrame, checkpoint: Callable, tolerance: float
) -> DataFrame:
    """Return the converged `score` of each `source` with both incoming and outgoing edges (non-null `lanes`).

    Edges between these nodes are salted and partitioned by bucket once. Each node's score is replicated across its
    salts, so a high-degree node's edges are spread over many tasks and each step needs one shuffle of partial sums.
    """
    inbound_edges_df = shares.dropna(subset="target_lanes")
    inner_edges_df = inbound_edges_df.dropna(subset="lanes")
    num_partitions = _choose_partition_count(
        inner_edges_df.count(), shares.sparkSession.sparkContext.defaultParallelism
    )
    bucket_expr = (
        f"pmod(xxhash64(node, lane), {num_partitions * BUCKETS_PER_PARTITION}) AS slot"
    )

    def repartition_by_bucket(rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", bucket_expr).repartition(num_partitions, "slot")

    # `base` is the constant term of a score.
    incoming_df = inbound_edges_df.selectExpr(
        "target AS node", "target_lanes AS lanes", "if(lanes IS NULL, share, 0) AS base"
    )
    base_scores_df = incoming_df.groupBy("node", "lanes").agg(
        (1 + F.sum("base")).alias("base")
    )
    initial_cols = {"score": col("base")} | dict.fromkeys(
        _RESULT_COLUMNS + _RESIDUAL_COLUMNS, lit(0.0)
    )
    scores_df = checkpoint(_explode_salts(base_scores_df).withColumns(initial_cols))

    salt_expr = "pmod(xxhash64(target), lanes) AS lane"
    salted_edges_df = inner_edges_df.selectExpr(
        "source AS node", salt_expr, "target", "target_lanes", "share"
    )
    with (
        temporary_settings(shares.sparkSession, PAGERANK_SETTINGS),
        cached(
            repartition_by_bucket(salted_edges_df).sortWithinPartitions(
                *_SALTED_NODE_KEYS
            )
        ) as partitioned_df,
    ):
        converged_df = _iterate_until_converged(
            scores_df,
            partial(
                _pagerank_steps, links=partitioned_df, by_slot=repartition_by_bucket
            ),
            checkpoint,
            tolerance,
        )
    return converged_df.where("lane = 0").selectExpr("node AS source", "score")


def _choose_partition_count(links: int, num_cores: int) -> int:
    """Choose at least 2 partitions, since Spark reshuffles a single partition in every step if it estimates it is large."""
    return max(
        2, min(num_cores, links // EDGES_PER_SALT + 1), links // PARTITION_LINKS + 1
    )


def _explode_salts(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "* EXCEPT (lanes)", "explode(sequence(0, lanes - 1)) AS lane"
    )


def _iterate_until_converged(
    scores_df: DataFrame, run_steps: Callable, checkpoint: Callable, tolerance: float
) -> DataFrame:
    """Call `run_steps` and checkpoint the result until the scores converge.

    Anderson acceleration (Anderson, 1965) starts each batch from the combination of recent results that minimises
    the residual, removing slowly decaying errors in closed cycles. The sums it needs are observed during the write.
    """
    # Extrapolation can overshoot, but a true score is never below its base.
    normaliser = "greatest(score, base)"
    product_exprs = [" * ".join(pair) for pair in product(_RESIDUAL_COLUMNS, repeat=2)]
    metric_exprs = [
        F.expr(f"sum({expr} / {normaliser})").alias(expr) for expr in product_exprs
    ]
    metric_exprs.append(
        or_zero(F.expr(f"max(abs({_RESIDUAL_COLUMNS[0]}) / {normaliser})")).alias(
            "change"
        )
    )
    while True:
        observation = Observation()
        scores_df = checkpoint(run_steps(scores_df).observe(observation, *metric_exprs))
        metrics = observation.get
        if metrics["change"] <= tolerance:
            return scores_df
        weights = _solve_anderson_weights(
            np.reshape(
                [metrics[expr] for expr in product_exprs],
                (ANDERSON_HISTORY_SIZE, ANDERSON_HISTORY_SIZE),
            )
        )
        scores_df = scores_df.withColumn(
            "score",
            sum(col(name) * weight for name, weight in zip(_RESULT_COLUMNS, weights)),
        )


def _solve_anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of the combined residual. Zero residuals get zero weight."""
    norms = np.sqrt(np.diag(gram_matrix))
    scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    weights = scales * np.linalg.solve(
        gram_matrix * np.outer(scales, scales)
        + ANDERSON_REGULARISATION * np.eye(len(scales)),
        scales,
    )
    return (weights / weights.sum()).tolist()


def _pagerank_steps(
    written: DataFrame, links: DataFrame, by_slot: Callable
) -> DataFrame:
    """Run a batch of PageRank steps from the `written` checkpoint and prepend the result to the Anderson history.

    Constant columns are read from the checkpoint to keep plans shallow, and are only included in the last step.
    """
    shifted_history = {
        older: newer
        for names in (_RESULT_COLUMNS, _RESIDUAL_COLUMNS)
        for newer, older in zip(names, names[1:])
    }
    scores_df = by_slot(written.select("node", "lane", "score"))
    for step in range(1, STEPS_PER_WRITE + 1):
        projection = {"score": "base"} | (
            {"base": "base", "previous": "score", **shifted_history}
            if step == STEPS_PER_WRITE
            else {}
        )
        base_df = written.selectExpr(
            "node",
            "lane",
            *[f"{column} AS {name}" for name, column in projection.items()],
        )
        # Pre-aggregate within each bucket so a target produces one row per bucket, regardless of its in-degree.
        grouped = links.join(scores_df, _SALTED_NODE_KEYS).groupBy(
            "slot", "target", "target_lanes"
        )
        contribs_df = grouped.agg(F.expr("sum(share * score) AS score"))
        incoming_df = _explode_salts(
            contribs_df.selectExpr("target AS node", "target_lanes AS lanes", "score")
        )
        sum_exprs = [F.sum(name).alias(name) for name in projection]
        scores_df = (
            by_slot(union_all([base_df, incoming_df]))
            .groupBy(*_SALTED_NODE_KEYS)
            .agg(*sum_exprs)
        )
    return scores_df.selectExpr(
        "* EXCEPT (previous)",
        f"score AS {_RESULT_COLUMNS[0]}",
        f"score - previous AS {_RESIDUAL_COLUMNS[0]}",
    )
