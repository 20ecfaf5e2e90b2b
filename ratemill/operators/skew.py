"""Skew-resistant windows, medians and joins for data with hot keys.

Spark processes each window partition in a single task. That is safe for a daily series, which has at most one row
per day, but not for job runs or object versions. :class:`OrderedGroups` range-partitions such groups into slices,
applies the window within each slice, and broadcasts small per-slice aggregates to combine the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    rand,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratemill.functions.evaluation import evaluate_once
from ratemill.settings import MIN_SLICE_ROWS, TILE_ROWS, shuffle_partitions

# These limit the sample size, and therefore the size of everything this module collects or broadcasts.
SAMPLES_PER_SLICE = 16
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 4
MAX_SAMPLE_TASKS = 64

TILE_KEY = ("tile_row", "tile_column")


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and then merged.

    ``over`` is applied twice: to the rows within a slice, and across a group's slices after ``summary`` aggregates
    each to one value. ``combine`` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> SlicedWindowFunction:
    """Build a sliced ``lag`` that returns the previous row's value. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: lag(v).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Build a sliced ``lead`` that returns the next row's value. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: lead(v).over(window), min_by, coalesce
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Build a running maximum over the preceding rows."""
    return SlicedWindowFunction(
        value,
        lambda v, window: F.max(v).over(_preceding_rows(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def count_before(condition: Column) -> SlicedWindowFunction:
    """Build a running count of the preceding rows that match ``condition``."""
    return SlicedWindowFunction(
        condition.cast("bigint"),
        lambda v, window: zeroifnull(F.sum(v).over(_preceding_rows(window))),
        lambda v, _: F.sum(v),
        lambda slice_count, prior_count: slice_count + zeroifnull(prior_count),
    )


def count_overall(condition: Column) -> SlicedWindowFunction:
    """Build a count of all rows in the group that match ``condition``."""
    return SlicedWindowFunction(
        condition.cast("bigint"),
        lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda v, _: F.sum(v),
        lambda slice_count, group_count: coalesce(group_count, slice_count),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class OrderedGroups:
    """Apply window functions to groups of any size, sorted in ascending order.

    ``rows`` is sampled eagerly to find hot groups and their slice boundaries. The sample affects only partitioning,
    never results, so any cheap DataFrame with the same columns and a similar distribution can be used.
    Without hot groups, the plan is a regular window. ``order`` must uniquely identify rows within a group.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        boundaries = _sample_slice_boundaries(
            rows.select(struct(*keys).alias("_key"), struct(*order).alias("_position"))
        )
        arrow_table = boundaries.toArrow()
        self._most_cuts = (
            pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py() or 0
        )
        self._cuts = (
            rows.sparkSession.createDataFrame(arrow_table, boundaries.schema)
            if self._most_cuts
            else None
        )

    def annotate(self, rows: DataFrame, **columns: SlicedWindowFunction) -> DataFrame:
        """Add window function columns. Further calls on the result reuse the shuffle, even after filtering."""
        if self._cuts is None:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return rows.withColumns(
                {
                    name: spec.over(spec.value, group_window)
                    for name, spec in columns.items()
                }
            )

        sliced = rows if "_slice" in rows.columns else self._slice(rows)
        sort_key = struct(*self._order)
        cross_slice_window = Window.partitionBy("_hot_group").orderBy("_slice")
        cross_slice_values = (
            sliced.filter(col("_hot_group").isNotNull())
            .groupBy("_hot_group", "_slice")
            .agg(
                *(
                    spec.summary(spec.value, sort_key).alias(name)
                    for name, spec in columns.items()
                )
            )
            .select(
                "_hot_group",
                "_slice",
                struct(
                    *(
                        spec.over(col(name), cross_slice_window).alias(name)
                        for name, spec in columns.items()
                    )
                ).alias("_carried"),
            )
        )
        slice_window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        combined = {
            name: spec.combine(
                spec.over(spec.value, slice_window), col("_carried")[name]
            )
            for name, spec in columns.items()
        }
        joined = sliced.join(
            broadcast(cross_slice_values), ["_hot_group", "_slice"], "left"
        )
        return joined.withColumns(combined).drop("_carried")

    def _slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its group's boundaries, or 0 if there are none."""
        sliced = rows.join(
            broadcast(self._cuts), struct(*self._keys) == col("_key"), "left"
        )
        sliced = sliced.withColumns(
            {"_slice": lit(0), "_position": struct(*self._order)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = col("_slice") + (1 << bit)
            reaches_boundary = get("_cuts", candidate_slice - 1) <= col("_position")
            sliced = sliced.withColumn(
                "_slice",
                when(reaches_boundary, candidate_slice).otherwise(col("_slice")),
            )
        # Stop Spark from inlining the expressions that derive this join key, which would take exponential time.
        return sliced.drop("_key", "_cuts", "_position").withColumn(
            "_slice", evaluate_once(col("_slice"))
        )


def _sample_slice_boundaries(positions: DataFrame) -> DataFrame:
    """Estimate slice boundaries from a bounded uniform sample, for groups large enough to fill at least two slices."""
    spark = positions.sparkSession
    num_partitions = shuffle_partitions(spark)
    sample = (
        positions.withColumn("draw", rand(seed=1))
        .filter(col("draw") < SAMPLES_PER_SLICE / MIN_SLICE_ROWS.of(spark))
        .repartition(min(num_partitions, MAX_SAMPLE_TASKS))
        .orderBy("draw")
        .limit(
            SAMPLES_PER_SLICE * min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
        )
    )
    step = min(SAMPLES_PER_SLICE, MIN_SLICE_ROWS.of(spark))
    return (
        sample.groupBy("_key")
        .agg(sort_array(collect_list("_position")).alias("sampled"))
        .filter(size("sampled") >= 2 * step)
        .select(
            "_key",
            monotonically_increasing_id().alias("_hot_group"),
            F.filter(
                "sampled", lambda _, index: (index > 0) & (index % step == 0)
            ).alias("_cuts"),
        )
    )


def mark_median_rows(
    rows: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``middle``, which holds the value for each group's one or two median rows and is null otherwise.

    Its mean per group is the exact median of the non-null values. Spark's built-in ``median`` would buffer all
    of a group's values in a single task's memory.
    """
    is_not_null = col(value_col).isNotNull()
    ranked = OrderedGroups(rows, keys, [value_col, id_col]).annotate(
        rows, _below=count_before(is_not_null), _counted=count_overall(is_not_null)
    )
    is_median_row = F.abs(2 * col("_below") + 1 - col("_counted")) <= 1
    return ranked.select(
        *rows.columns, when(is_median_row, col(value_col)).alias("middle")
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split hot keys in ``rows``.

    AQE requires both sides to come directly from a shuffle, which a lookup just aggregated on the join keys
    does not. Adding the key hash to the join condition forces that shuffle and makes the sort cheaper.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def replicate_to_tiles(
    rows: DataFrame, columns: DataFrame, key_col: str, member_col: str
) -> tuple[DataFrame, DataFrame]:
    """Partition each key's ``rows`` by ``columns`` matrix into tiles of bounded size.

    Return both inputs with the ``TILE_KEY`` columns added and each row replicated to every tile that needs it.
    Partitioning by tile balances the work regardless of matrix size.
    """
    tile_size = TILE_ROWS.of(rows.sparkSession)
    combined = rows.select(key_col, lit(True).alias("is_row")).union(
        columns.select(key_col, lit(False))
    )
    tile_counts = combined.groupBy(key_col).agg(
        greatest(ceil(count_if("is_row") / tile_size), lit(1)).alias("tiles_down"),
        greatest(ceil(count_if(~col("is_row")) / tile_size), lit(1)).alias(
            "tiles_across"
        ),
    )

    def hash_to_tile(count_col: str) -> Column:
        return pmod(xxhash64(member_col), col(count_col))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def assign_tiles(df: DataFrame, tile_row: Column, tile_column: Column) -> DataFrame:
        return df.join(tile_counts, key_col).select(
            *df.columns, tile_row.alias(TILE_KEY[0]), tile_column.alias(TILE_KEY[1])
        )

    return (
        assign_tiles(rows, hash_to_tile("tiles_down"), explode_tiles("tiles_across")),
        assign_tiles(
            columns, explode_tiles("tiles_down"), hash_to_tile("tiles_across")
        ),
    )


def matrix_cells(rows: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Self-join each key's members into pairwise matrix cells, with structs ``a`` (row) and ``b`` (column).

    Use this only for reports that output the full matrix; no other job does an all-pairs comparison within a group.
    """
    entries = rows.select(
        key_col,
        struct(*(name for name in rows.columns if name != key_col)).alias("entry"),
    )
    row_entries, column_entries = replicate_to_tiles(
        entries, entries, key_col, f"entry.{member_col}"
    )
    # Set the partition count explicitly: Spark would size it from the input, which is too low for the output.
    return (
        row_entries.withColumnRenamed("entry", "a")
        .repartition(shuffle_partitions(rows.sparkSession), key_col, *TILE_KEY)
        .join(column_entries.withColumnRenamed("entry", "b"), [key_col, *TILE_KEY])
        .drop(*TILE_KEY)
    )
