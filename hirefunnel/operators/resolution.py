"""Entity resolution: identify the observations that describe the same job opening.

In processing order, each observation is matched to the entity with the same exact key ('exact'). Otherwise,
it is matched to the entity whose key is the only one starting with its ``company::role`` prefix ('prefix').
Otherwise, it creates an entity with its exact key: 'new' if no key has that prefix, and 'ambiguous' if
several do. The prefix has no trailing delimiter, so a truncated title matches the full title.

Keys from different companies never match, so company is used as the blocking key:

* Blocks within the row limit are shuffled once and replayed sequentially.
* Skewed blocks are never sent to a single task. :mod:`hirefunnel.operators.prefix_spans` produces the same
  decisions for them using aggregations and joins.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Iterator, Tuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    when,
)

from hirefunnel.functions.keys import exact_key, blocking_key, match_prefix
from hirefunnel.functions.text import empty_to_null, slugify
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.operators.prefix_spans import resolve_by_spans
from hirefunnel.settings import SKEWED_GROUP_ROW_LIMIT
from hirefunnel.storage.scratch import materialize, packed_scratch

# Source fields for the match keys.
IDENTIFYING_FIELDS = ("company", "role", "location", "jd_url")

_KEY_COLUMNS = ("position", "block", "exact_key", "match_prefix")


@dataclass(frozen=True)
class Resolution:
    """Observations with ``entity_key`` and ``decision``, split into two DataFrames with no entity in common.

    ``ordinary`` holds the blocks within the row limit, each contiguous within a single partition. Its rows also have
    ``turn``, a numeric sort key that orders a block the same way as ``position``. ``hot`` holds the skewed blocks, if any.
    """

    ordinary: DataFrame
    hot: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        ordinary_df = self.ordinary.drop("turn")
        return ordinary_df if self.hot is None else ordinary_df.unionByName(self.hot)


def with_match_keys(observations: DataFrame) -> DataFrame:
    """Add ``company_slug``, ``role_slug``, ``exact_key``, ``match_prefix`` and ``block``."""
    slugs = {f"{name}_slug": slugify(name) for name in ("company", "role", "location")}
    location_or_url = when(col("location_slug") != "", col("location_slug")).otherwise(
        slugify("jd_url")
    )
    match_keys = {
        "exact_key": exact_key("company_slug", "role_slug", "place_slug"),
        "match_prefix": match_prefix("company_slug", "role_slug"),
    }
    return (
        observations.withColumns(slugs)
        .withColumn("place_slug", location_or_url)
        .withColumns(match_keys)
        .withColumn("block", blocking_key("exact_key"))
        .drop("location_slug", "place_slug")
    )


@packed_scratch()
def resolve(observations: DataFrame, keep: Sequence[str] | None = None) -> Resolution:
    """Assign every observation to its entity. ``keep`` selects the input columns to pass through (default: all)."""
    columns = dict.fromkeys(
        [*_KEY_COLUMNS, *(observations.columns if keep is None else keep)]
    )
    # The blocking key is the first non-empty slug, so coalesce can skip computing the remaining ones.
    block = coalesce(
        *[empty_to_null(slugify(name)) for name in IDENTIFYING_FIELDS], lit("")
    )
    keyed = with_match_keys(observations).withColumn("block", block).select(*columns)
    return resolve_keyed(materialize(drop_derivable_keys(keyed), "observations"))


def drop_derivable_keys(keyed: DataFrame) -> DataFrame:
    """Drop ``exact_key`` and ``match_prefix`` if they can be recomputed, which is cheaper than shuffling or writing them."""
    return (
        keyed.drop("exact_key", "match_prefix")
        if set(IDENTIFYING_FIELDS) <= set(keyed.columns)
        else keyed
    )


def _restore_match_keys(df: DataFrame) -> DataFrame:
    if "exact_key" in df.columns:
        return df
    return with_match_keys(df).select(*df.columns, "exact_key", "match_prefix")


@packed_scratch()
def resolve_keyed(keyed: DataFrame) -> Resolution:
    """Like :func:`resolve`, for observations that are already materialized with their match keys."""
    block_sizes = keyed.groupBy("block").count()
    oversized_df = block_sizes.where(
        col("count") > SKEWED_GROUP_ROW_LIMIT.of(keyed.sparkSession)
    ).select("block")
    skewed_blocks = materialize(oversized_df, "hot-blocks")
    if skewed_blocks.isEmpty():
        return Resolution(_with_replay_order(resolve_by_replay(keyed)), None)
    skewed_df = _restore_match_keys(
        skew_safe_join(keyed, skewed_blocks, "block", how="left_semi")
    )
    return Resolution(
        _with_replay_order(
            resolve_by_replay(
                skew_safe_join(keyed, skewed_blocks, "block", how="left_anti")
            )
        ),
        resolve_by_spans(materialize(skewed_df, "hot-observations")),
    )


def _with_replay_order(replayed_df: DataFrame) -> DataFrame:
    """Add the ``turn`` sort key. Each block is sorted within one task, so the numbering is stable on recomputation."""
    return replayed_df.withColumn("turn", monotonically_increasing_id())


def resolve_by_replay(keyed: DataFrame) -> DataFrame:
    """Resolve blocks of bounded size by processing each block's rows sequentially.

    Only the three key columns are sent to the Python worker, which holds the keys of one block at a time.
    """

    def resolve_batches(
        batches: Iterator[Tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_block, seen_keys, sorted_keys = None, set(), []
        for batch in batches:
            blocks, entity_keys, prefixes = (
                column.to_numpy(zero_copy_only=False).tolist() for column in batch
            )
            decisions = ["exact"] * len(entity_keys)
            for i, (block, key, prefix) in enumerate(
                zip(blocks, entity_keys, prefixes)
            ):
                if block != current_block:
                    current_block, seen_keys, sorted_keys = block, set(), []
                if key in seen_keys:
                    continue
                start = bisect_left(sorted_keys, prefix)
                prefix_matches = [
                    candidate
                    for candidate in sorted_keys[start : start + 2]
                    if candidate.startswith(prefix)
                ]
                decisions[i] = ("new", "prefix", "ambiguous")[len(prefix_matches)]
                if len(prefix_matches) == 1:
                    entity_keys[i] = prefix_matches[0]
                else:
                    seen_keys.add(key)
                    insort(sorted_keys, key)
            result_arrays = [
                pa.array(values, pa.string()) for values in (entity_keys, decisions)
            ]
            yield pa.StructArray.from_arrays(result_arrays, ["entity_key", "decision"])

    # Each row's result depends on the preceding rows. Marking the UDF as nondeterministic stops Spark from
    # removing the sort or pushing a downstream filter below the UDF.
    resolve_udf = arrow_udf(
        resolve_batches, "entity_key string, decision string"
    ).asNondeterministic()
    sorted_df = (
        drop_derivable_keys(keyed)
        .repartition("block")
        .sortWithinPartitions("block", "position")
    )
    df = _restore_match_keys(sorted_df)
    return df.withColumn(
        "outcome", resolve_udf("block", "exact_key", "match_prefix")
    ).select(*df.columns, "outcome.*")
