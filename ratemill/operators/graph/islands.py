"""Connected components (islands) of the currency quote graph."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    pmod,
    posexplode,
    when,
)

from ratemill.functions.codes import DEFAULT_BASE
from ratemill.functions.dates import month_start
from ratemill.operators.graph.periods import Graph, solve_each_period
from ratemill.operators.quotes import PAIR_KEY
from ratemill.operators.skew import skew_join
from ratemill.settings import shuffle_partitions
from ratemill.sources.workspace import IntermediateResult


def currency_islands(links: DataFrame, anchor: str = DEFAULT_BASE) -> DataFrame:
    """Return each currency's component per month: its smallest code, its size and whether it contains ``anchor``."""
    monthly_links = links.select(
        month_start("end_date").alias("rate_month"), *PAIR_KEY
    ).distinct()
    schema = "currency_code string, island_code string, island_size bigint, has_anchor boolean"
    task_solver = partial(_components_in_task, anchor)
    join_solver = partial(islands_with_joins, "rate_month", anchor)
    components = solve_each_period(
        monthly_links, "rate_month", schema, task_solver, join_solver
    )
    return components.withColumnRenamed("has_anchor", f"reaches_{anchor.lower()}")


def label_components(graph: Graph) -> np.ndarray:
    """Label each node with the smallest node index in its component, using union-find with path compression."""
    root = np.arange(len(graph.codes))
    while (root[graph.base] != root[graph.target]).any():
        endpoint_roots = root[graph.base], root[graph.target]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _components_in_task(anchor: str, graph: Graph) -> pa.Table:
    labels = label_components(graph)
    return pa.table(
        {
            "currency_code": graph.codes,
            "island_code": graph.codes.take(labels),
            "island_size": np.bincount(labels)[labels],
            "has_anchor": np.isin(labels, labels[graph.is_code(anchor)]),
        }
    )


def islands_with_joins(period: str, anchor: str, links: DataFrame) -> DataFrame:
    """Find connected components of any size with the alternating star algorithm of Kiveris et al. (SoCC 2014).

    Edges point from the larger code to the smaller and are rewired until each component is a star rooted at its
    smallest code. Each iteration halves the length of a long chain.
    """
    child = col("child")
    parent = col("parent")
    lowest = col("lowest")

    def with_lowest_parent(endpoint: str, edges: DataFrame) -> DataFrame:
        lowest_parents = edges.groupBy(period, child.alias(endpoint)).agg(
            F.min(parent).alias("lowest")
        )
        return skew_join(edges, lowest_parents, [period, endpoint], "left")

    def is_star_forest(edges: DataFrame) -> bool:
        roles = edges.select(
            period, posexplode(array(child, parent)).alias("role", "code")
        )
        is_non_leaf_child = (F.min("role") == 0) & (count("*") > 1)
        return (
            roles.groupBy(period, "code")
            .agg(is_non_leaf_child.alias("busy"))
            .filter("busy")
            .isEmpty()
        )

    checkpoint = IntermediateResult("stars")
    edges = links.select(
        period, greatest(*PAIR_KEY).alias("child"), least(*PAIR_KEY).alias("parent")
    )
    while not is_star_forest(edges):
        large_star = (
            with_lowest_parent("parent", edges)
            .withColumn("parent", coalesce(lowest, parent))
            .drop("lowest")
        )
        small_star = with_lowest_parent("child", large_star).select(
            period,
            when(parent == lowest, child).otherwise(parent).alias("child"),
            lowest.alias("parent"),
        )
        edges = checkpoint.store(small_star.distinct())

    members = edges.union(
        edges.select(period, parent, parent).toDF(*edges.columns).distinct()
    )
    return _with_component_totals(
        members.toDF(period, "currency_code", "island_code"), period, anchor
    )


def _with_component_totals(members: DataFrame, period: str, anchor: str) -> DataFrame:
    """Add each component's size and anchor flag. The join is salted, as one component usually has nearly all nodes."""
    salted = members.withColumn(
        "salt", pmod(F.hash("currency_code"), shuffle_partitions(members.sparkSession))
    )
    join_keys = [period, "island_code", "salt"]
    component_window = Window.partitionBy(period, "island_code")
    totals = salted.groupBy(*join_keys).agg(
        F.sum(count("*")).over(component_window).alias("island_size"),
        F.max(bool_or(col("currency_code") == anchor))
        .over(component_window)
        .alias("has_anchor"),
    )
    return salted.join(totals, join_keys).drop("salt")
