"""Compute exact running medians per group without loading a large group into a single task.

Each group is split into segments by time and bins by value, both of bounded size. A segment can shift the median's
rank by at most its own value count, so it only needs the few bins around the median of the preceding values.
Lower bins only contribute a count.
"""

from bisect import insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lead,
    posexplode,
    sequence,
    sort_array,
    struct,
    udf,
    zeroifnull,
)

from ratemill.operators.skew import OrderedGroups, count_before
from ratemill.settings import MIN_SLICE_ROWS
from ratemill.sources.workspace import materialize, ship_package


def running_medians(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, id_col: str
) -> DataFrame:
    """Return the count (``n_known``) and ``median`` of each group's non-null values up to and including each time.

    Uses the upper median for even counts, and null when there are no values. Keys must not be null, values must not
    be NaN, and ``id_col`` must be unique within a group.
    """
    ship_package(df.sparkSession)
    size = MIN_SLICE_ROWS.of(df.sparkSession)
    has_value = col(value_col).isNotNull()
    indexed = OrderedGroups(df, keys, [time_col, id_col]).annotate(
        df, _place=count_before(has_value)
    )
    by_value = OrderedGroups(df, keys, [value_col, id_col])
    ranked = by_value.annotate(
        indexed.select(*df.columns, "_place"), _rank=count_before(has_value)
    )
    bucket_cols = floor(col("_place") / size).alias("_stretch"), floor(
        col("_rank") / size
    ).alias("_bin")
    ranked = materialize(
        ranked.select(*keys, time_col, value_col, "_place", *bucket_cols), "ranks"
    )

    values = ranked.filter(has_value).withColumn(
        "_value", col(value_col).cast("double")
    )
    time_ordered_values = sort_array(collect_list(struct("_place", "_value")))["_value"]
    segments = values.groupBy(*keys, "_stretch").agg(
        time_ordered_values.alias("_arriving")
    )
    prior_count = col("_stretch") * size
    segment_medians = udf(_compute_running_medians, "array<double>", useArrow=False)(
        "_arriving", "_middle", prior_count, zeroifnull("_below")
    )
    medians = (
        segments.join(
            _prior_median_candidates(values, keys, size), [*keys, "_stretch"], "left"
        )
        .select(*keys, "_stretch", posexplode(segment_medians).alias("_step", "median"))
        .select(*keys, (prior_count + col("_step") + 1).alias("n_known"), "median")
    )
    counts = ranked.groupBy(*keys, time_col).agg(
        F.max(col("_place") + has_value.cast("int")).alias("n_known")
    )
    return counts.join(medians, [*keys, "n_known"], "left").select(
        *keys, time_col, "n_known", "median"
    )


def _prior_median_candidates(
    values: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Return up to ``3 * size`` prior median candidates and the count of lower values, per segment after the first."""
    segment = col("_stretch")
    bin_count = col("_held")
    count_below = col("_below")
    histogram = values.groupBy(*keys, "_stretch", "_bin").count()
    last_segments = (
        histogram.filter(segment > 0).groupBy(*keys).agg(F.max(segment).alias("_last"))
    )
    time_window = Window.partitionBy(*keys, "_bin").orderBy(segment)
    value_window = Window.partitionBy(*keys, "_stretch").orderBy("_bin")
    max_median_rank = floor((segment + 1) * size / 2)
    candidate_bins = (
        histogram.join(last_segments, list(keys))
        .withColumn("_held", F.sum("count").over(time_window))
        .withColumn("_until", coalesce(lead(segment).over(time_window), "_last"))
        .filter(segment < col("_until"))
        .select(
            *keys,
            "_bin",
            bin_count,
            explode(sequence(segment + 1, "_until")).alias("_stretch")
        )
        .withColumn("_below", F.sum(bin_count).over(value_window) - bin_count)
        .filter(
            (count_below <= max_median_rank)
            & (count_below + bin_count > max_median_rank - size)
        )
    )
    return (
        values.select(*keys, "_bin", "_place", "_value")
        .join(candidate_bins, [*keys, "_bin"])
        .filter(col("_place") < segment * size)
        .groupBy(*keys, "_stretch")
        .agg(
            collect_list("_value").alias("_middle"), F.min(count_below).alias("_below")
        )
    )


def _compute_running_medians(
    arriving: list[float], middle: list[float] | None, before: int, below: int
) -> list[float]:
    sorted_values, medians = sorted(middle or ()), []
    for running_count, value in enumerate(arriving, before + 1):
        insort(sorted_values, value)
        medians.append(sorted_values[running_count // 2 - below])
    return medians
