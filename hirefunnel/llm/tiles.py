"""Connected components within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded byte size, and a task processes one tile (a pair of blocks) at a time. It
flood-fills the tile, comparing each member only with unvisited ones, and emits at most one edge per member. The first
pass pairs every block with the group's first block, which connects a large cluster of similar members at linear cost.
The second pass compares members still outside the group's largest component with all others, so no link is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hirefunnel.llm.batches import as_list
from hirefunnel.operators.components import connected_components, relabel
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize

# The factory takes a tile's payloads. Its predicate returns a mask of the candidates that are linked to a given member.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]
EdgePredicateFactory = Callable[[list[bytes]], EdgePredicate]

_EDGES_PER_BATCH = 50_000


def find_components_within_groups(
    members: DataFrame, make_predicate: EdgePredicateFactory, block_bytes: int
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that is linked to another node in at least one group.

    ``members`` has ``group``, ``node`` and a binary ``payload``, and is scanned several times. Each block holds about
    ``block_bytes`` of payloads.
    """
    num_blocks = _block_count(block_bytes, lit(True)).alias("blocks")
    large_groups = materialize(
        members.groupBy("group").agg(num_blocks).where("blocks > 1"), "large-groups"
    )
    blocked = (
        skew_safe_join(members, large_groups, "group")
        .fillna(1, ["blocks"])
        .withColumn("block", _hash_to_block("blocks"))
    )
    other_blocks = sequence(lit(1), greatest(col("blocks") - 1, lit(1)))
    tile_ids = when(col("block") > 0, array("block")).otherwise(other_blocks)
    labels = connected_components(
        _find_tile_edges(blocked.withColumn("tile", explode(tile_ids)), make_predicate)
    )

    if large_groups.where("blocks > 2").isEmpty():
        return labels
    remaining = _assign_remaining_tiles(
        blocked.where("blocks > 2").select(members.columns), labels, block_bytes
    )
    return connected_components(
        labels.union(_find_tile_edges(remaining, make_predicate))
    )


def _assign_remaining_tiles(
    members: DataFrame, labels: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign tiles that cover every pair of members, except pairs within their group's largest component."""
    labelled = materialize(
        relabel(members.withColumn("component", col("node")), "component", labels),
        "labelled",
    )
    component_sizes = labelled.groupBy("group", "component").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("core")
    )
    flagged = skew_safe_join(labelled, largest_components, "group").withColumn(
        "loose", col("component") != col("core")
    )
    block_counts = flagged.groupBy("group").agg(
        _block_count(block_bytes, col("loose")).alias("loose_blocks"),
        _block_count(block_bytes, ~col("loose")).alias("core_blocks"),
    )
    pending = skew_safe_join(
        flagged,
        materialize(block_counts.where("loose_blocks > 0"), "unsettled-groups"),
        "group",
        how="inner",
    )

    outside_core = col("loose")
    block = col("block")
    other = col("other")
    block_id = when(outside_core, _hash_to_block("loose_blocks")).otherwise(
        col("loose_blocks") + _hash_to_block("core_blocks")
    )
    last_block = (
        col("loose_blocks") + when(outside_core, col("core_blocks")).otherwise(0) - 1
    )
    paired = pending.withColumn("block", block_id).withColumn(
        "other", explode(sequence(lit(0), last_block))
    )
    return paired.where(other != block).withColumn(
        "tile", array(least(block, other), greatest(block, other))
    )


def _block_count(block_bytes: int, condition: Column) -> Column:
    total_bytes = F.sum(when(condition, octet_length("payload")).otherwise(0))
    return least(ceil(total_bytes / block_bytes), count_if(condition))


def _hash_to_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node", "group"), col(num_blocks_col))


def _find_tile_edges(
    tiled_members: DataFrame, make_predicate: EdgePredicateFactory
) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
        edges = set()
        for _, tile in groupby(rows, itemgetter(0)):
            _, nodes, payloads = zip(*tile)
            edges.update(
                (nodes[root], nodes[member])
                for root, member in _flood_fill(len(nodes), make_predicate(payloads))
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.record_batch(list(zip(*edges)), names=["a", "b"])
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), names=["a", "b"])

    tiles = tiled_members.select(
        xxhash64("group", "tile").alias("tile"), "node", "payload"
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(emit_edges, "a long, b long")
    )


def _flood_fill(
    num_members: int, is_linked: EdgePredicate
) -> Iterator[tuple[int, int]]:
    """Yield ``(root, member)`` for each non-root member, where the root is the first member of its component."""
    unvisited = np.arange(num_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            linked = is_linked(frontier.pop(), unvisited)
            if neighbors := unvisited[linked].tolist():
                frontier += neighbors
                unvisited = unvisited[~linked]
                yield from ((root, member) for member in neighbors)
