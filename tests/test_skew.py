"""Tests that skew handling splits hot keys across slices or tiles without changing the results."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lag, lead, lit, median, when

from ratemill.operators import skew
from ratemill.settings import MIN_SLICE_ROWS, TILE_ROWS
from tests.frames import collect_sorted_rows

ROW_COUNT = 30_000


@pytest.fixture
def rows(spark, set_conf):
    """Return a skewed DataFrame where a third of the rows have the key ``hot`` and a third have a null key."""
    set_conf(MIN_SLICE_ROWS.key, 500)
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 1000).cast("string")
    )
    return spark.range(ROW_COUNT).select(
        key.alias("key"), row_id, when(row_id % 7 > 0, row_id * 31 % 101).alias("value")
    )


def test_sliced_windows_match_native_windows(rows):
    value = col("value")
    row_id = col("id")
    ordered_window = Window.partitionBy("key").orderBy("id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expr_pairs = {
        "previous": (skew.lag_value(row_id), lag(row_id).over(ordered_window)),
        "following": (skew.lead_value(row_id), lead(row_id).over(ordered_window)),
        "greatest": (
            skew.max_before(value * row_id),
            F.max(value * row_id).over(preceding_window),
        ),
        "before": (
            skew.count_before(value > 50),
            count_if(value > 50).over(preceding_window),
        ),
        "overall": (
            skew.count_overall(value.isNull()),
            count_if(value.isNull()).over(Window.partitionBy("key")),
        ),
    }
    sliced_df = skew.OrderedGroups(rows, ["key"], ["id"]).annotate(
        rows, **{name: pair[0] for name, pair in expr_pairs.items()}
    )
    native_df = rows.withColumns({name: pair[1] for name, pair in expr_pairs.items()})
    assert collect_sorted_rows(sliced_df, "id", *expr_pairs) == collect_sorted_rows(
        native_df, "id", *expr_pairs
    )
    assert max(
        collect_sorted_rows(sliced_df.groupBy("key", "_slice").count(), "count")
    ) < (ROW_COUNT / 12,)


def test_thousands_of_slices_are_planned_quickly(rows, set_conf):
    set_conf(MIN_SLICE_ROWS.key, 1)
    set_conf("spark.sql.shuffle.partitions", 4000)
    hot_key_df = rows.filter(col("key") == "hot")
    groups = skew.OrderedGroups(hot_key_df, ["key"], ["id"])
    set_conf("spark.sql.shuffle.partitions", 8)

    start_time = time.monotonic()
    actual = collect_sorted_rows(
        groups.annotate(hot_key_df, before=skew.count_before(lit(True))),
        "id",
        "before",
        "_slice",
    )
    assert time.monotonic() - start_time < 30
    assert actual == [(3 * i, i, i) for i in range(ROW_COUNT // 3)]


def test_medians_are_exact(rows):
    medians_df = (
        skew.mark_median_rows(rows, ["key"], "value", "id")
        .groupBy("key")
        .agg(avg("middle"))
    )
    assert collect_sorted_rows(medians_df) == collect_sorted_rows(
        rows.groupBy("key").agg(median("value"))
    )


def test_tiles_have_bounded_size_and_cover_each_cell_once(spark, set_conf):
    set_conf(TILE_ROWS.key, 25)
    members_df = spark.range(203).withColumn("key", col("id") < 200)
    for replicated_df in skew.replicate_to_tiles(members_df, members_df, "key", "id"):
        assert max(
            collect_sorted_rows(
                replicated_df.groupBy("key", *skew.TILE_KEY).count(), "count"
            )
        ) < (50,)
    cells = collect_sorted_rows(
        skew.matrix_cells(members_df, "key", "id").select("a.id", "b.id").toDF("a", "b")
    )
    assert cells == [
        (a, b) for a in range(203) for b in range(203) if (a < 200) == (b < 200)
    ]


def test_aqe_splits_skewed_join_key(rows, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    joined_df = skew.skew_join(rows, rows.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == ROW_COUNT * 2 // 3
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_limits_must_be_positive(spark, set_conf):
    set_conf(TILE_ROWS.key, 0)
    with pytest.raises(ValueError, match="at least 1"):
        TILE_ROWS.of(spark)
