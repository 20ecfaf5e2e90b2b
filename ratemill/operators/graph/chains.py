"""Contract the chains of a large graph so that a solver's iteration count does not grow with chain length.

A directed edge (*leg*) consists of ``NODE_KEY``, a ``neighbour`` and edge attributes. Linked currencies have one edge
in each direction. A *junction* is the anchor or a node of degree three or more; all other nodes lie on chains.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    struct,
    when,
)

from ratemill.sources.workspace import IntermediateResult, materialize

NODE_KEY = ["end_date", "currency_code"]
NEIGHBOUR_KEY = ["end_date", "neighbour"]
# Contraction only pays off if it removes at least this fraction, or this number, of the nodes on some day.
MIN_CHAIN_NODE_FRACTION = 0.1
MIN_CHAIN_NODES = 32


@dataclass(frozen=True)
class ContractedGraph:
    """Edges extended to the next junction, which becomes their ``neighbour``. Edges that reach none are dropped."""

    between_junctions: DataFrame
    from_chains: DataFrame


def contract_chains(
    edges: DataFrame,
    anchor: str,
    combine: Mapping[str, Callable[[Column, Column], Column]],
) -> ContractedGraph | None:
    """Extend each edge along its chain to the next junction, or return ``None`` if there are too few chain nodes.

    ``combine`` maps each attribute to a function that merges it across consecutive edges; other columns keep the
    first edge's values. Pointer jumping doubles the path length each iteration, so a 1,000-node chain takes ten.
    """
    neighbour = col("neighbour")
    is_junction = col("is_junction")
    nodes = edges.groupBy(*NODE_KEY).agg(
        ((count("*") > 2) | (col("currency_code") == anchor)).alias("is_junction"),
        array_distinct(array(F.min(neighbour), F.max(neighbour))).alias("ends"),
    )
    nodes = materialize(nodes, "nodes")
    num_chain_nodes = count_if(~is_junction)
    should_contract = num_chain_nodes >= least(
        MIN_CHAIN_NODE_FRACTION * count("*"), lit(MIN_CHAIN_NODES)
    )
    if (
        nodes.groupBy("end_date")
        .agg(should_contract.alias("worthwhile"))
        .filter("worthwhile")
        .isEmpty()
    ):
        return None

    # An edge into a chain node continues to that node's other neighbour. At a leaf there is no next hop.
    next_hop = when(~is_junction, get(array_remove("ends", col("currency_code")), 0))
    paths = edges.join(
        nodes.withColumnRenamed("currency_code", "neighbour"), NEIGHBOUR_KEY
    )
    state_cols = (
        neighbour.alias("first_step"),
        is_junction.alias("has_arrived"),
        next_hop.alias("beyond"),
    )
    with IntermediateResult("chains") as checkpoint:
        paths, prev_active = (
            checkpoint.store(paths.select(*edges.columns, *state_cols)),
            None,
        )
        # Paths on a cycle with no junction never terminate, so stop once the active count no longer decreases.
        while (num_active := paths.filter(col("beyond").isNotNull()).count()) not in (
            0,
            prev_active,
        ):
            paths, prev_active = (
                checkpoint.store(_pointer_jump(paths, combine)),
                num_active,
            )
        contracted = paths.filter(
            col("has_arrived") & (neighbour != col("currency_code"))
        )
        contracted = materialize(
            contracted.join(nodes, NODE_KEY).select(*edges.columns, is_junction), "legs"
        )
    return ContractedGraph(
        *(
            contracted.filter(cond).drop("is_junction")
            for cond in (is_junction, ~is_junction)
        )
    )


def _pointer_jump(
    paths: DataFrame, combine: Mapping[str, Callable[[Column, Column], Column]]
) -> DataFrame:
    """Extend each active path by its successor. The start node and ``first_step`` identify a path of any length."""
    update_cols = ["neighbour", "has_arrived", "beyond", *combine]
    successors = paths.select(*NODE_KEY, "first_step", struct(*update_cols)).toDF(
        *NEIGHBOUR_KEY, "beyond", "onward"
    )
    active_paths = paths.join(successors, [*NEIGHBOUR_KEY, "beyond"])
    updates = {
        name: combine.get(name, lambda _, new: new)(col(name), col("onward")[name])
        for name in update_cols
    }
    return paths.filter(col("beyond").isNull()).unionByName(
        active_paths.withColumns(updates).drop("onward")
    )
