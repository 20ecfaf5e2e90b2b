"""Statistics over daily rate series.

A series is one base/target pair with at most one rate per day. Duplicates are aggregated before any window
function runs, so a window partition has at most one row per calendar day, regardless of input skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ratemill.functions.codes import DEFAULT_BASE, DEFAULT_TARGETS
from ratemill.functions.dates import month_start
from ratemill.functions.evaluation import evaluate_once
from ratemill.functions.rates import is_positive, rate_column
from ratemill.operators.quotes import DAY_KEY, PAIR_KEY, latest_quotes, filter_by_base

# Daily log returns above this magnitude are treated as provider errors and excluded from the models.
MAX_PLAUSIBLE_MOVE = 0.2
NEGLIGIBLE_VOLATILITY = 1e-12
# Maximum growth factor of the smoothing weights before rescaling, well below double overflow.
MAX_WEIGHT = 1e30


def daily_series(
    staged: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Unpivot the staging table into daily series, with ``rate`` as the mean of each day's finite positive values.

    Days with no such value are dropped. Rows are repartitioned by base before unpivoting, while there is still one
    row for all targets. Downstream windows and aggregations by series or base reuse that partitioning.
    """

    def mean_rate_struct(code: str) -> Column:
        rate = col(rate_column(code))
        return struct(
            lit(code).alias("target_currency"),
            avg(when(is_positive(rate), rate)).alias("rate"),
        )

    return (
        staged.groupBy(*DAY_KEY)
        .agg(array(*map(mean_rate_struct, targets)).alias("means"))
        .repartition("base_currency")
        .select(*DAY_KEY, inline("means"))
        .filter(col("rate").isNotNull())
        .select(*PAIR_KEY, "end_date", "rate")
    )


def with_day_ratio(series: DataFrame) -> DataFrame:
    """Add ``day_ratio``: the rate divided by the previous calendar day's rate, or null if that day is missing."""
    is_consecutive_day = (
        datediff("end_date", lag("end_date").over(series_window())) == 1
    )
    return series.withColumn(
        "day_ratio",
        when(is_consecutive_day, try_divide("rate", lag("rate").over(series_window()))),
    )


def daily_moves(series: DataFrame, max_move: float = MAX_PLAUSIBLE_MOVE) -> DataFrame:
    """Compute each series' daily log return as ``move``, dropping outliers whose magnitude exceeds ``max_move``."""
    moves = with_day_ratio(series).select(
        *PAIR_KEY, "end_date", log("day_ratio").alias("move")
    )
    return moves.filter(F.abs("move") <= max_move)


def daily_moves_for_base(quotes: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Compute daily log returns for every target of ``base`` from the latest quotes, ignoring non-positive rates."""
    return daily_moves(
        latest_quotes(filter_by_base(quotes, base)).filter(col("rate") > 0)
    )


def filled_daily_rates(series: DataFrame) -> DataFrame:
    """Forward-fill each series from its first to its last date, adding each rate's source date and age."""
    days_to_next = datediff(lead("end_date").over(series_window()), "end_date")
    return (
        series.withColumn("greatest_age", zeroifnull(days_to_next - 1))
        .withColumn("age_days", explode(sequence(lit(0), "greatest_age")))
        .select(
            *PAIR_KEY,
            date_add("end_date", "age_days").alias("end_date"),
            "rate",
            col("end_date").alias("source_date"),
            "age_days",
        )
    )


def moving_rate_statistics(series: DataFrame, days: int = 30) -> DataFrame:
    """Compute the day ratio and rolling mean, range and volatility over each day plus ``days`` prior calendar days."""
    window = _calendar_range_window(-days, 0)
    volatility = col("volatility")
    return (
        with_day_ratio(series)
        .withColumn("move", log("day_ratio"))
        .select(
            *PAIR_KEY,
            "end_date",
            "rate",
            "day_ratio",
            count("*").over(window).alias("window_days"),
            avg("rate").over(window).alias(f"mean_{days}d"),
            F.min("rate").over(window).alias(f"min_{days}d"),
            F.max("rate").over(window).alias(f"max_{days}d"),
            stddev_samp("move").over(window).alias("volatility"),
        )
        .withColumn(
            f"volatility_{days}d",
            when(volatility < NEGLIGIBLE_VOLATILITY, 0.0).otherwise(volatility),
        )
        .drop("volatility")
    )


def smoothed_rates(
    series: DataFrame, fast: float = 0.2, slow: float = 0.02
) -> DataFrame:
    """Add two full-history exponential moving averages per series, with smoothing factors ``fast`` and ``slow``.

    The recurrence ``s = weight * rate + decay * s`` becomes a cumulative sum when each term is divided by a power
    of the decay. To avoid overflow, the sum restarts in each block and the final values of earlier blocks are
    carried forward. The result is neither truncated nor approximated.
    """
    weights = {"fast_rate": fast, "slow_rate": slow}
    if not all(0 < weight < 1 for weight in weights.values()):
        raise ValueError("Smoothing weights must lie between 0 and 1")
    block_size = int(math.log(MAX_WEIGHT) / -math.log(1 - max(weights.values())))
    index = col("index")
    offset = col("index") % block_size
    block_window = (
        Window.partitionBy(*PAIR_KEY, "block")
        .orderBy("end_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("block", "end_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def block_ema(weight: float) -> Column:
        def running_sum(condition: Column, scale_factor: float) -> Column:
            scale = F.pow(lit(1 - weight), offset) * scale_factor
            term = col("rate") * (when(index == 0, 1.0).otherwise(weight) / scale)
            return (
                F.sum(when(condition, term).otherwise(0.0)).over(block_window) * scale
            )

        # Only scale small rates up and large rates down, to avoid double underflow and overflow.
        return running_sum(col("rate") < 1, 1.0) + running_sum(
            col("rate") >= 1, MAX_WEIGHT
        )

    def carryover(name: str, decay: float) -> Column:
        block_end_values = collect_list(when(offset == block_size - 1, col(name))).over(
            preceding_window
        )
        prior_ema = aggregate(
            block_end_values, lit(0.0), lambda acc, x: acc * decay**block_size + x
        )
        return prior_ema * F.pow(lit(decay), offset + 1)

    return (
        series.withColumn("index", row_number().over(series_window()) - 1)
        .withColumn("block", index - offset)
        .withColumns({name: block_ema(weight) for name, weight in weights.items()})
        .withColumns(
            {
                name: col(name) + carryover(name, 1 - weight)
                for name, weight in weights.items()
            }
        )
        .drop("index", "block")
    )


def monthly_rate_bars(series: DataFrame) -> DataFrame:
    """Compute monthly OHLC bars with the mean rate and the month-over-month ratio of closing rates."""
    bars = series.groupBy(*PAIR_KEY, month_start("end_date").alias("rate_month")).agg(
        min_by("rate", "end_date").alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        max_by("rate", "end_date").alias("close_rate"),
        avg("rate").alias("mean_rate"),
        count("*").alias("day_count"),
    )
    month_window = Window.partitionBy(*PAIR_KEY).orderBy("rate_month")
    is_consecutive_month = lag("rate_month").over(month_window) == add_months(
        "rate_month", -1
    )
    month_ratio = try_divide("close_rate", lag("close_rate").over(month_window))
    return bars.withColumn("month_ratio", when(is_consecutive_month, month_ratio))


def top_movers(series: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top bases by absolute log return per target and day. Each task keeps its top N before the shuffle."""
    abs_move = F.abs(log("day_ratio"))
    rank_window = Window.partitionBy("target_currency", "end_date").orderBy(
        abs_move.desc(), "base_currency"
    )
    return (
        with_day_ratio(series)
        .filter(col("day_ratio").isNotNull())
        .withColumn("move_rank", row_number().over(rank_window))
        .filter(col("move_rank") <= top_n)
        .select(
            "target_currency", "end_date", "move_rank", "base_currency", "day_ratio"
        )
    )


def max_drawdown(series: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown and recovery date, breaking ties by earliest date."""
    running_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peak_rate = -col("peak.negated_rate")
    drawdown = struct(
        try_divide("rate", peak_rate).alias("trough_ratio"),
        col("end_date").alias("trough_date"),
        col("peak.end_date").alias("peak_date"),
        peak_rate.alias("peak_rate"),
    )
    is_recovered = (col("end_date") > col("trough_date")) & (
        col("rate") >= col("peak_rate")
    )
    return (
        series.withColumn(
            "peak",
            F.min(struct((-col("rate")).alias("negated_rate"), "end_date")).over(
                running_window
            ),
        )
        .withColumn("deepest", F.min(drawdown).over(full_window))
        .select("*", "deepest.*")
        .groupBy(*PAIR_KEY, "peak_date", "peak_rate", "trough_date", "trough_ratio")
        .agg(F.min(when(is_recovered, col("end_date"))).alias("recovery_date"))
    )


def rate_spikes(
    series: DataFrame, days: int = 7, min_neighbours: int = 4, factor: float = 1.25
) -> DataFrame:
    """Find rates that deviate by more than ``factor`` from the median of the ``days`` days before and after."""
    centred_window = _calendar_range_window(-days, days)
    rate = col("rate")
    sorted_rates = col("ranked")
    neighbour_count = size(sorted_rates) - 1

    def neighbour_at(position: Column) -> Column:
        """Return the sorted rate at ``position``, skipping the current row's own rate."""
        index = position.cast("int")
        return when(
            get(sorted_rates, index) < rate, get(sorted_rates, index)
        ).otherwise(get(sorted_rates, index + 1))

    def exceeds_threshold(lower: Column, upper: Column) -> Column:
        return (try_divide(rate, lower) > factor) | (
            try_divide(rate, upper) < 1 / factor
        )

    return (
        series.withColumn("around", collect_list("rate").over(centred_window))
        # The window's min and max bound the median, so pre-filter on them and sort only for candidate spikes.
        .filter(
            (size("around") > min_neighbours)
            & exceeds_threshold(array_min("around"), array_max("around"))
        )
        .withColumn("ranked", evaluate_once(sort_array("around")))
        .withColumn(
            "median_rate",
            (
                neighbour_at((neighbour_count - 1) / 2)
                + neighbour_at(neighbour_count / 2)
            )
            / 2,
        )
        .filter(exceeds_threshold(col("median_rate"), col("median_rate")))
        .select(
            *PAIR_KEY,
            "end_date",
            "rate",
            "median_rate",
            try_divide(rate, "median_rate").alias("ratio"),
            neighbour_count.cast("bigint").alias("neighbour_count"),
        )
    )


def frozen_rate_runs(series: DataFrame, min_days: int = 5) -> DataFrame:
    """Find streaks of consecutive days on which a pair's rate is unchanged, which indicate a stale feed."""
    same_rate_window = Window.partitionBy(*PAIR_KEY, "rate").orderBy("end_date")
    return (
        series.filter(col("base_currency") != col("target_currency"))
        .repartition(*PAIR_KEY)
        .withColumn("run", unix_date("end_date") - row_number().over(same_rate_window))
        .groupBy(*PAIR_KEY, "rate", "run")
        .agg(
            F.min("end_date").alias("first_date"),
            F.max("end_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
        )
        .filter(col("day_count") >= min_days)
        .select(*PAIR_KEY, "first_date", "last_date", "day_count", "rate")
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by pair and ordered by date. Rows must be unique per pair and day."""
    return Window.partitionBy(*PAIR_KEY).orderBy("end_date")


def _calendar_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy(*PAIR_KEY)
        .orderBy(unix_date("end_date"))
        .rangeBetween(start_offset, end_offset)
    )
