"""Connected components of a graph whose nodes are 64-bit integers."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelane.llm.frames import store


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one (node, root) edge per non-root node, preserving connectivity. For use within a task."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) rows for (left, right) edges, labelling each component with one of its nodes.

    Uses randomised contraction: each step maps every node to the minimum-hash node among itself and its neighbours,
    with a new hash per step. This shrinks any graph by a constant fraction on average (Boegeholz, Brand and Todor,
    2020). Neighbours are never collected: their minimum is aggregated before the shuffle. Nodes with only self-loops
    are omitted.
    """
    mappings = []
    for step in count():
        ordered = edges.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges = store(ordered.filter("left != right").distinct())
        if edges.isEmpty():
            break
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(c, F.lit(step)), F.col(c).alias("label"))
                for c in edges.columns
            )
        )
        candidates = edges.select(
            F.explode(F.array("left", "right")).alias("node"),
            min_endpoint.alias("offer"),
        )
        mappings.append(
            store(
                candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))
            )
        )
        for side in ("left", "right"):
            edges = (
                edges.join(mappings[-1].toDF(side, "label"), side)
                .drop(side)
                .withColumnRenamed("label", side)
            )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels
