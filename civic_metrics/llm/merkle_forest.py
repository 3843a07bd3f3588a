"""Merkle trees that store only every Nth level.

A stored level is a table of nodes with the columns `tree`, `index` (position within the level), `width` (the tree's
node count at this level) and `digest`. The descendants of a node in the next stored level form an aligned subtree that
fits in a single row. Both level construction and proof extraction compute the intermediate levels within that row,
without persisting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# The left and right sibling digests at each level, from a node up to the root.
PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"

MAX_SUBTREE_NODES = 2**16

_NODE_KEY = ["tree", "index"]


@dataclass(frozen=True)
class TreeShape:
    """Each parent has `fan_out` children (the last in a level may have fewer). Every `stride`th level is stored."""

    fan_out: int = 16
    stride: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.stride < 1 or self.span > MAX_SUBTREE_NODES:
            raise ValueError(
                f"A subtree between two stored levels must have from 2 to {MAX_SUBTREE_NODES} nodes."
            )

    @property
    def span(self) -> int:
        """Number of nodes in a stored level covered by one node of the next stored level."""
        return self.fan_out**self.stride

    def stored_levels(self, num_leaves: int) -> int:
        """Return the number of stored levels above the leaves needed to reach the root (at least one)."""
        return next(count for count in range(1, 64) if self.span**count >= num_leaves)


def next_stored_level(level: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute the root of each aligned subtree of `level`. A tree already reduced to its root is left unchanged."""
    subtrees = _recompute_levels(_build_subtrees(level, shape), shape)
    width = expr(f"(width - 1) DIV {shape.span} + 1").alias("width")
    return subtrees.select(
        *_NODE_KEY, width, col(f"level_{shape.stride}")[0].alias("digest")
    )


def extract_proofs(
    levels: Sequence[DataFrame], targets: DataFrame, roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add a `proof` from the stored `levels` to each leaf in `targets`, which must be unique by `tree` and `index`.

    `roots` has one row per `tree`, with the `proof` that continues above its root. Its other columns are propagated to
    the leaves. Only the few proofs of stored internal nodes are shuffled; leaf proofs are built where they are used.
    """
    parent_proofs = roots.withColumn("index", lit(0).cast("long"))
    for level in reversed(levels[1:-1]):
        parent_proofs = _extend_proofs(
            parent_proofs, level, level.select(*_NODE_KEY), shape
        )
    return _extend_proofs(parent_proofs, levels[0], targets, shape)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a `leaf` digest and the sibling digests in `proof`."""
    return aggregate(
        proof, leaf, lambda node, step: _hash_digests(step["left"], node, step["right"])
    )


def proof_siblings(proof: Column) -> Column:
    """Flatten `proof` into its sibling digests, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


def _hash_digests(*digests: Column) -> Column:
    return sha2(concat_ws("", *digests), 256)


def _group_by_subtree(nodes: DataFrame, shape: TreeShape):
    keyed_nodes = nodes.select(
        "tree",
        expr(f"index DIV {shape.span}").alias("index"),
        struct("*").alias("node"),
    )
    return keyed_nodes.groupBy(*_NODE_KEY)


def _build_subtrees(level: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per aligned subtree, with the `width` of `level` and the subtree's ordered digests as `level_0`."""
    ordered_digests = sort_array(collect_list(struct("node.index", "node.digest")))[
        "digest"
    ]
    return _group_by_subtree(level, shape).agg(
        F.max("node.width").alias("width"), ordered_digests.alias("level_0")
    )


def _has_parents(height: int, shape: TreeShape) -> Column:
    """Check whether the full tree has more than one node at `height` above the stored level."""
    return col("width") > shape.fan_out**height


def _recompute_levels(subtrees: DataFrame, shape: TreeShape) -> DataFrame:
    """Add the columns `level_1` through `level_<stride>`, each computed from the level below."""

    def hash_children(nodes: Column) -> Column:
        starts = sequence(lit(1), size(nodes), lit(shape.fan_out))
        return transform(
            starts, lambda start: _hash_digests(F.slice(nodes, start, shape.fan_out))
        )

    for height in range(shape.stride):
        children = col(f"level_{height}")
        parents = when(_has_parents(height, shape), hash_children(children)).otherwise(
            children
        )
        subtrees = subtrees.withColumn(f"level_{height + 1}", parents)
    return subtrees


def _extend_proofs(
    parent_proofs: DataFrame, level: DataFrame, targets: DataFrame, shape: TreeShape
) -> DataFrame:
    """Build proofs for the `targets` in `level` by prepending their siblings within the subtree to its root's proof."""

    def build_proof_step(node: Column, height: int) -> Column:
        nodes = col(f"level_{height}")
        position = (node["index"] % shape.span / shape.fan_out**height).cast("int")
        n_left = position % shape.fan_out
        left = F.slice(nodes, position - n_left + 1, n_left)
        right = F.slice(nodes, position + 2, shape.fan_out - n_left - 1)
        return when(
            _has_parents(height, shape),
            struct(left.alias("left"), right.alias("right")),
        )

    def with_proof_steps(node: Column) -> Column:
        steps = array_compact(
            array(*[build_proof_step(node, height) for height in range(shape.stride)])
        )
        return struct(node.alias("node"), steps.alias("steps"))

    passthrough_columns = parent_proofs.drop(*_NODE_KEY, "proof").columns
    requests = _group_by_subtree(targets, shape).agg(
        collect_list("node").alias("wanted")
    )
    subtrees = _recompute_levels(
        _build_subtrees(level, shape)
        .join(requests, _NODE_KEY)
        .join(parent_proofs, _NODE_KEY),
        shape,
    )
    proofs = subtrees.select(
        *passthrough_columns, "proof", inline(transform("wanted", with_proof_steps))
    )
    return proofs.select(
        "node.*", *passthrough_columns, concat("steps", "proof").alias("proof")
    )
