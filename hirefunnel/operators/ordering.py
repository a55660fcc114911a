"""Row numbering and window functions that avoid sending a whole table or a skewed group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    max_by,
    median,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.settings import SKEWED_GROUP_ROW_LIMIT
from hirefunnel.storage.scratch import materialize


def top_n_with_rank(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows in ascending order with a 1-based ``rank_no``. Each task emits at most ``n`` rows."""
    top_df = (
        df.select(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
        .orderBy("key")
        .limit(n)
    )
    collected_df = top_df.agg(
        sort_array(collect_list(struct("key", "row")))["row"].alias("rows")
    )
    return collected_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("rank_no"), "col.*"
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers. The ``order_by`` columns must uniquely identify a row.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions.
    There is one size per shuffle partition, so the sizes are safe to collect and broadcast.
    """
    partitioned_df = _range_partition(df, order_by)
    partition_sizes = partitioned_df.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    stats = partition_sizes.toArrow().sort_by("_slice")
    last_row_numbers = stats["size"].to_numpy().cumsum() + (start - 1)
    offsets = pa.table(
        {
            "_slice": stats["_slice"],
            "_shift": last_row_numbers - stats["last_place"].to_numpy(),
        }
    )
    joined_df = partitioned_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_slice"
    )
    return joined_df.select(
        (col("_place") + col("_shift")).alias(output_col), *df.columns
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into balanced range partitions. The result is materialized because each sort samples new boundaries."""
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_columns), "sorted")


def has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the largest group exceeds both the skew row limit and the average shuffle partition size."""
    spark = df.sparkSession
    max_group_size, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return total_rows is not None and max_group_size > max(
        SKEWED_GROUP_ROW_LIMIT.of(spark), total_rows / num_partitions
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """Window functions over groups of any size.

    With ``split=False``, these are standard windows. With ``split=True``, the table is range-partitioned,
    the window runs on each group within each partition, and values that cross a partition boundary are carried
    over from a summary of the neighbouring partitions. Only the last group of a partition can continue into
    the next, so the summary has at most two rows per shuffle partition and is safe to broadcast.

    Keys and values must not be null; wrap nullable values in a struct.
    """

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _crossing_keys: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, split: bool
    ) -> SkewAwareWindow:
        """Create a window grouped by ``keys``. Use :func:`has_skewed_group` to decide if ``split`` is worth the extra sort."""
        if not split:
            return cls(df, list(keys), list(order_by))
        partitioned_df = _range_partition(df, [*keys, *order_by]).drop("_place")
        boundary_keys = (
            partitioned_df.groupBy("_slice")
            .agg(F.max(struct(*keys)).alias("last"))
            .select("last.*")
        )
        return cls(
            partitioned_df,
            list(keys),
            list(order_by),
            materialize(boundary_keys, "crossing-keys"),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> SkewAwareWindow:
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, output_col: str, value: Column | str) -> SkewAwareWindow:
        """Add the value from the group's previous row (``lag``), or null for its first row."""
        last_value = max_by(value, struct(*self._order))
        return self._with(
            output_col,
            value,
            last_value,
            lambda v, window: lag(v).over(window),
            coalesce,
        )

    def with_next(self, output_col: str, value: Column | str) -> SkewAwareWindow:
        """Add the value from the group's next row (``lead``), or null for its last row."""
        first_value = min_by(value, struct(*self._order))
        return self._with(
            output_col,
            value,
            first_value,
            lambda v, window: lead(v).over(window),
            coalesce,
        )

    def with_total_before(
        self, output_col: str, value: Column | str
    ) -> SkewAwareWindow:
        """Add the running total over the group's preceding rows, or 0 for its first row."""

        def sum_preceding(column: Column | str, window: WindowSpec) -> Column:
            return zeroifnull(
                F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
            )

        return self._with(
            output_col,
            value,
            F.sum(value),
            sum_preceding,
            lambda local, carry: local + zeroifnull(carry),
        )

    def _with(
        self,
        output_col: str,
        value: Column | str,
        partition_agg: Column,
        window_fn: Callable[[Column | str, WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        group_window = Window.partitionBy(*self._keys)
        if self._crossing_keys is None:
            return replace(
                self,
                _rows=self._rows.withColumn(
                    output_col, window_fn(value, group_window.orderBy(self._order))
                ),
            )

        partition_cols = [*self._keys, "_slice"]
        boundary_df = self._rows.join(
            broadcast(self._crossing_keys), self._keys, "left_semi"
        )
        summaries = boundary_df.groupBy(partition_cols).agg(
            partition_agg.alias("summary")
        )
        carry_df = summaries.select(
            *partition_cols,
            window_fn("summary", group_window.orderBy("_slice")).alias("_carried"),
        )
        result_df = (
            self._rows.withColumn(
                output_col,
                window_fn(
                    value, Window.partitionBy(partition_cols).orderBy(self._order)
                ),
            )
            .join(broadcast(materialize(carry_df, "carried")), partition_cols, "left")
            .withColumn(output_col, combine_fn(col(output_col), col("_carried")))
        )
        return replace(self, _rows=result_df.drop("_carried"))


def exact_median_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` per key. The column must not contain nulls.

    Spark's built-in median holds all of a group's values in one task. If any group is too large for that,
    the middle values are selected by rank instead.
    """
    if not has_skewed_group(df, keys):
        return df.groupBy(*keys).agg(median(value_col).alias("median"))
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("_ties"))
    ranked_df = (
        SkewAwareWindow.of(histogram, keys, [value_col], split=True)
        .with_total_before("_below", "_ties")
        .rows
    )
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    count_below = col("_below")
    cum_count = col("_below") + col("_ties")
    size = col("_size")
    middle_values = skew_safe_join(ranked_df, group_sizes, *keys).where(
        (2 * count_below <= size) & (2 * cum_count >= size)
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
