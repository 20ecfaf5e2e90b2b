"""Run a graph algorithm per day or month, choosing a single-task or distributed solver by each period's size."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratemill.settings import MAX_TASK_LINKS, shuffle_partitions
from ratemill.sources.workspace import materialize, ship_package

# Spark's byte-based partition sizing gives this work too few tasks. About this many links justify a task's overhead.
LINKS_PER_TASK = 10_000


@dataclass(frozen=True)
class Graph:
    """One period's links, with the currencies indexed in code point order."""

    links: pa.Table
    codes: pa.Array
    base: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, links: pa.Table) -> "Graph":
        endpoints = (links["base_currency"], links["target_currency"])
        codes = pc.unique(
            pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
        ).sort()
        return cls(
            links,
            codes,
            *(pc.index_in(endpoint, codes).to_numpy() for endpoint in endpoints),
        )

    def is_code(self, code: str) -> np.ndarray:
        """Return a boolean mask over the currencies that selects ``code``, or all false if it is not in the graph."""
        return pc.equal(self.codes, code).to_numpy(zero_copy_only=False)


def solve_each_period(
    links: DataFrame,
    period: str,
    schema: str,
    task_solver: Callable[[Graph], pa.Table],
    join_solver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Solve each period's graph and return the ``period`` column followed by the columns in ``schema``.

    Periods are independent, so those whose link count fits in one task are shuffled once and solved in parallel
    with ``task_solver``. Larger periods go to ``join_solver``, which computes the same result with iterative joins
    and never loads a whole period into one task.
    """
    spark = links.sparkSession
    ship_package(spark)
    links = materialize(links, "links")
    # Safe to collect: there is only one row per day or month.
    sizes = dict(links.groupBy(period).count().collect())
    limit = MAX_TASK_LINKS.of(spark)
    large_periods = [
        period_start for period_start, size in sizes.items() if size > limit
    ]
    is_large = col(period).isin(large_periods)
    num_tasks = min(
        shuffle_partitions(spark),
        1 + sum(n for n in sizes.values() if n <= limit) // LINKS_PER_TASK,
    )

    def solve_period(group: pa.Table) -> pa.Table:
        result = task_solver(Graph.of(group))
        return result.add_column(
            0, period, pa.repeat(group[period][0], result.num_rows)
        )

    small_period_links = links.filter(~is_large).repartition(num_tasks, period)
    result = small_period_links.groupBy(period).applyInArrow(
        solve_period, f"{period} date, {schema}"
    )
    return (
        result.unionByName(join_solver(links.filter(is_large)))
        if large_periods
        else result
    )
