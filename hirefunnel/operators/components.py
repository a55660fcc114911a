"""Connected components of nodes that are linked directly or transitively.

Large graphs are reduced by randomized contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each round merges every node into the neighbour with the smallest hash, which
removes a constant fraction of the nodes regardless of topology, so long chains and large stars both need
only a logarithmic number of rounds.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.settings import SINGLE_TASK_EDGE_LIMIT
from hirefunnel.storage.scratch import materialize


def components_by_shared_key(node_links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes that share a ``link`` with another node. Null links are ignored.

    Each node is connected to the smallest node with the same link, so a link shared by n nodes produces n edges.
    """
    valid_links = node_links.where(isnotnull("link")).select("node", "link")
    node_ranges = valid_links.groupBy("link").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = node_ranges.where(col("hub") != col("last"))
    return connected_components(
        skew_safe_join(valid_links, hubs, "link", how="inner").select("hub", "node")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for both endpoints of every edge, ignoring self-loops.

    The component id is an arbitrary node of that component.
    """
    edge_limit = SINGLE_TASK_EDGE_LIMIT.of(edges.sparkSession)
    graph = _build_simple_graph(edges)
    contractions = []
    while graph.count() > edge_limit:
        node_mapping = materialize(
            _label_by_min_neighbour(graph, seed=len(contractions)), "contraction"
        )
        contractions.append(node_mapping)
        graph = _build_simple_graph(
            relabel(relabel(graph, "a", node_mapping), "b", node_mapping)
        )

    labels = materialize(_label_small_graph(graph), "components")
    for node_mapping in reversed(contractions):
        labels = materialize(relabel(node_mapping, "component", labels), "components")
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their component ids. Unlabelled nodes keep their own id."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        skew_safe_join(df, lookup_df, column)
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def _build_simple_graph(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    undirected_edges = edges.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    )
    return materialize(undirected_edges.where(col("a") != col("b")).distinct(), "edges")


def _label_by_min_neighbour(graph: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _label_small_graph(graph: DataFrame) -> DataFrame:
    """Run union-find in a single task. The caller must check that the graph is within the edge limit."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(b)] = find_root(a)
        if nodes := list(parent):
            columns = [
                pa.array(values, node_type) for values in (nodes, map(find_root, nodes))
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    return graph.coalesce(1).mapInArrow(
        union_find, graph.toDF("node", "component").schema
    )
