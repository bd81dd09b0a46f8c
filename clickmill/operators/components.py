"""Connected components of a graph.

Applies randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020) until no edges remain. Each pass removes a constant fraction of the nodes
regardless of topology, so even a long chain takes a logarithmic number of passes.

In each pass, every task finds the components of its local edges, and each node is then mapped to
the lowest-hash node that any task connected it to. Dense components therefore contract
immediately, and the edges of a high-degree node never need to be collected in one task.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from clickmill.operators.arrays import coalesce_batches
from clickmill.operators.lookup import lookup_join
from clickmill.operators.sizing import Sized, materialize
from clickmill.session import get_max_task_rows


def connected_components(edges: DataFrame) -> Sized:
    """Return ``node`` and ``component`` for undirected edges between bigints ``a`` and ``b``.

    Each component is labelled with the id of one of its nodes.
    """
    passes = []
    edges = materialize(edges).packed().frame
    for seed in count():
        passes.append(materialize(_representatives(edges, seed)).packed())
        remaining_edges = materialize(_contract(edges, passes[-1])).packed()
        if remaining_edges.rows == 0:
            break
        edges = remaining_edges.frame

    labels = passes.pop()
    for representatives in reversed(passes):
        next_pass_labels = labels.select(component="node", later="component")
        merged = lookup_join(
            representatives.frame, {"component": next_pass_labels}, "left"
        )
        component = coalesce("later", "component").alias("component")
        labels = materialize(merged.select("node", component))
    return labels


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    block_rows = get_max_task_rows(edges.sparkSession)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_rows):
            yield _local_representatives(block, seed)

    candidates = edges.mapInArrow(
        find_candidates, "node bigint, choice bigint, hash bigint"
    )
    return candidates.groupBy("node").agg(min_by("choice", "hash").alias("component"))


def _local_representatives(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the lowest-hash node of its component within this block of edges."""
    codes, nodes = pd.factorize(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    )
    hashes = pd.util.hash_array(pd.util.hash_array(nodes) + seed).view(np.int64)
    order = np.argsort(hashes)
    nodes = nodes[order]
    hashes = hashes[order]
    endpoints = np.argsort(order)[codes].reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch(
        {"node": nodes, "choice": nodes[roots], "hash": hashes[roots]}
    )


def _contract(edges: DataFrame, representatives: Sized) -> DataFrame:
    lookups = {
        "a": representatives.select(a="node", new_a="component"),
        "b": representatives.select(b="node", new_b="component"),
    }
    crossing_edges = lookup_join(edges, lookups).where(col("new_a") != col("new_b"))
    return crossing_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
