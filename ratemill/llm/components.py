"""Find connected components and tree roots in graphs of any size using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from ratemill.llm.steps import CheckpointManager
from ratemill.operators.skew import skew_join


def find_connected_components(
    checkpoints: CheckpointManager, pairs_df: DataFrame
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Edges point to the smaller node and are rewired until every component is a star (Kiveris et al. 2014). Each
    iteration halves long chains, and a node's edges are only aggregated or joined, never collected into a list.
    """
    node = col("node")
    root = col("root")
    min_root = col("lowest")

    def with_min_root(join_key: str, edges_df: DataFrame) -> DataFrame:
        return skew_join(
            edges_df,
            edges_df.groupBy(node.alias(join_key)).agg(F.min(root).alias("lowest")),
            [join_key],
            "left",
        )

    def is_star_forest(edges_df: DataFrame) -> bool:
        endpoints_df = edges_df.select(
            posexplode(array(node, root)).alias("side", "end")
        )
        is_multi_edge_child = (F.min("side") == 0) & (count("*") > 1)
        return (
            endpoints_df.groupBy("end")
            .agg(is_multi_edge_child.alias("busy"))
            .filter("busy")
            .count()
            == 0
        )

    directed_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("root"),
    )
    edges_df = checkpoints.store(directed_df.filter(node != root).distinct())
    while not is_star_forest(edges_df):
        compressed_df = with_min_root("root", edges_df).select(
            node, coalesce(min_root, root).alias("root")
        )
        rewired_df = with_min_root("node", compressed_df).select(
            when(root == min_root, node).otherwise(root).alias("node"),
            min_root.alias("root"),
        )
        edges_df = checkpoints.store(rewired_df.distinct())
    return edges_df


def find_roots_and_depths(
    checkpoints: CheckpointManager, parents_df: DataFrame
) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest of (``node``, ``parent``) rows.

    Uses pointer jumping until every node reaches its root, so a chain of 1,000 nodes takes ten iterations.
    """
    columns = ["node", "root", "depth", "has_arrived"]
    is_resolved = col("has_arrived")
    pending_df = parents_df.select(
        "node", "parent", lit(1).cast("bigint"), lit(False)
    ).toDF(*columns)
    resolved_df = pending_df.limit(0)
    while not pending_df.isEmpty():
        ancestors_df = resolved_df.union(pending_df).toDF(
            "root", "higher", "steps", "is_root"
        )
        updated_df = pending_df.join(ancestors_df, "root", "left").select(
            "node",
            coalesce("higher", "root"),
            col("depth") + zeroifnull("steps"),
            coalesce("is_root", lit(True)),
        )
        updated_df = checkpoints.store(updated_df.toDF(*columns))
        resolved_df = resolved_df.union(updated_df.filter(is_resolved))
        pending_df = updated_df.filter(~is_resolved)
    return resolved_df.drop("has_arrived")
