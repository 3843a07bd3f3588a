"""Connected components: run union-find within each partition, then merge the resulting forests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civic_metrics.operators.graphs import connected_components


def group_links(links: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest ID in its component."""
    rebalanced = links.toDF("node", "root").hint("rebalance", "root")
    return connected_components(
        rebalanced.mapInArrow(_build_partition_forests, "node long, root long")
    )


def find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest member of each node's component, given edges from `left[i]` to `right[i]`."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _build_partition_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one forest per partition. Rebalancing bounds its size, and output is deterministic across task retries."""
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        ids, endpoints = np.unique(
            np.concatenate([links["node"], links["root"]]), return_inverse=True
        )
        roots = ids[
            find_roots(endpoints[: len(links)], endpoints[len(links) :], len(ids))
        ]
        yield pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})
