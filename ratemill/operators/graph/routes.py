"""Multi-hop conversion routes between currencies that have no direct quote."""

from functools import partial
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from ratemill.functions.codes import DEFAULT_BASE
from ratemill.operators.graph.chains import NEIGHBOUR_KEY, NODE_KEY, contract_chains
from ratemill.operators.graph.periods import Graph, solve_each_period
from ratemill.operators.skew import skew_join
from ratemill.sources.workspace import IntermediateResult, materialize

NEXT_NODE = ["end_date", "next_currency"]
# Route columns, in the sort order used to rank routes.
ROUTE = ["hops", "next_currency", "value"]


def conversion_routes(links: DataFrame, anchor: str = DEFAULT_BASE) -> DataFrame:
    """Compute each currency's daily value in ``anchor`` along its shortest path, with no hop limit.

    Links are bidirectional: a leg uses the rate quoted in its direction, falling back to the inverse of the reverse
    rate. Ties are broken by the smallest ``next_currency``. If no path exists, all three result columns are null.
    """
    schema = "currency_code string, hops int, next_currency string, value double"
    routes = solve_each_period(
        links,
        "end_date",
        schema,
        partial(_routes_in_task, anchor),
        partial(_routes_with_joins, anchor),
    )
    return routes.withColumnRenamed("value", f"{anchor.lower()}_value")


def best_conversion_rates(
    links: DataFrame, to_currency: str = "EUR", max_legs: int = 4
) -> DataFrame:
    """Compute each currency's highest daily rate into ``to_currency`` using at most ``max_legs`` quoted legs.

    Routes are never enumerated. Each iteration keeps the best rate per currency and prepends one leg. Only the last
    iteration needs all currencies; earlier ones need only those that are the target of a leg, which are usually few.
    """
    legs = links.select("end_date", "base_currency", "target_currency", "rate").toDF(
        *NODE_KEY, "next_currency", "rate"
    )
    legs = materialize(legs.filter(col("currency_code") != to_currency), "legs")
    intermediate_nodes = legs.select(*NEXT_NODE).toDF(*NODE_KEY).distinct()
    intermediate_legs = materialize(
        skew_join(legs, intermediate_nodes, NODE_KEY, "left_semi"), "legs"
    )

    best_rates = None
    for step_legs in [intermediate_legs] * (max_legs - 1) + [legs]:
        best_rates = _relax_best_rates(step_legs, best_rates, to_currency)
    return best_rates


def _relax_best_rates(
    legs: DataFrame, best_rates: DataFrame | None, to_currency: str
) -> DataFrame:
    """Return each currency's best rate over a direct leg, or a leg followed by a route from ``best_rates``."""
    rate = col("rate")
    is_direct = col("next_currency") == to_currency
    routes = legs.filter(is_direct).withColumns(
        {"best_rate": lit(1.0), "fewest_legs": lit(0)}
    )
    if best_rates is not None:
        next_hop_rates = best_rates.drop("direct_rate").withColumnRenamed(
            "currency_code", "next_currency"
        )
        routes = routes.unionByName(
            skew_join(legs.filter(~is_direct), next_hop_rates, NEXT_NODE)
        )
    return routes.groupBy(*NODE_KEY).agg(
        F.max(rate * col("best_rate")).alias("best_rate"),
        F.min(col("fewest_legs") + 1).alias("fewest_legs"),
        F.max(when(is_direct, rate)).alias("direct_rate"),
    )


def _routes_in_task(anchor: str, graph: Graph) -> pa.Table:
    """Run a breadth-first search over legs sorted by priority, so each currency's first candidate leg is its best."""
    quoted_rate = graph.links["rate"].to_numpy()
    src = np.r_[graph.base, graph.target]
    dst = np.r_[graph.target, graph.base]
    rate = np.r_[quoted_rate, 1 / quoted_rate]
    remaining_legs = np.lexsort((dst, src))

    hops = np.where(graph.is_code(anchor), 0, -1).astype(np.int32)
    next_currency = np.zeros_like(hops)
    value = np.ones(len(hops))
    for distance in range(len(hops)):
        remaining_legs = remaining_legs[hops[src[remaining_legs]] < 0]
        frontier_legs = remaining_legs[hops[dst[remaining_legs]] == distance]
        if not len(frontier_legs):
            break
        reached, first_index = np.unique(src[frontier_legs], return_index=True)
        best_legs = frontier_legs[first_index]
        hops[reached], next_currency[reached] = distance + 1, dst[best_legs]
        value[reached] = rate[best_legs] * value[dst[best_legs]]
    return pa.table(
        {
            "currency_code": graph.codes,
            "hops": pa.array(hops, mask=hops < 0),
            "next_currency": graph.codes.take(pa.array(next_currency, mask=hops <= 0)),
            "value": pa.array(value, mask=hops < 0),
        }
    )


def _routes_with_joins(anchor: str, links: DataFrame) -> DataFrame:
    """Compute routes for all days at once with distributed joins, treating each leg as a one-hop route."""
    quoted = links.select(
        "end_date", "base_currency", "target_currency", lit(False), "rate"
    )
    inverted = links.select(
        "end_date", "target_currency", "base_currency", lit(True), 1 / col("rate")
    )
    bidirectional = quoted.union(inverted).toDF(
        *NODE_KEY, "neighbour", "is_inverted", "rate"
    )
    legs = bidirectional.groupBy(*NODE_KEY, "neighbour").agg(
        min_by("rate", "is_inverted").alias("value")
    )
    legs = materialize(
        legs.withColumns({"hops": lit(1), "next_currency": col("neighbour")}), "legs"
    )

    nodes = legs.select(*NODE_KEY).distinct()
    anchor_columns = {
        "hops": lit(0),
        "next_currency": lit(None).cast("string"),
        "value": lit(1.0),
    }
    initial_routes = nodes.filter(col("currency_code") == anchor).withColumns(
        anchor_columns
    )
    return nodes.join(_shortest_routes(anchor, initial_routes, legs), NODE_KEY, "left")


def _shortest_routes(
    anchor: str, initial_routes: DataFrame, legs: DataFrame
) -> DataFrame:
    """Find shortest routes on the contracted graph, then route each chain node through its better endpoint."""
    contracted = contract_chains(legs, anchor, {"hops": add, "value": mul})
    if contracted is None:
        return _propagate_routes(initial_routes, legs)
    contracted_legs = materialize(
        _best_routes(contracted.between_junctions, [*NODE_KEY, "neighbour"]), "legs"
    )
    junction_routes = _shortest_routes(anchor, initial_routes, contracted_legs)
    chain_routes = _best_routes(
        _extend_routes(contracted.from_chains, junction_routes), NODE_KEY
    )
    return materialize(junction_routes.unionByName(chain_routes), "routes")


def _propagate_routes(initial_routes: DataFrame, legs: DataFrame) -> DataFrame:
    """Iteratively propagate changed routes to neighbouring nodes until no route changes."""
    checkpoint = IntermediateResult("routes")
    route = struct(*ROUTE)
    is_known = col("is_known")
    routes = checkpoint.store(initial_routes.withColumn("has_changed", lit(True)))
    while not (changed := routes.filter("has_changed")).isEmpty():
        candidates = _extend_routes(legs, changed).withColumn("is_known", lit(False))
        # A candidate replaces an existing route with the same length and first leg, whose value may be stale.
        best = min_by(route, struct("hops", "next_currency", is_known))
        routes = checkpoint.store(
            candidates.unionByName(
                routes.select(*NODE_KEY, *ROUTE, lit(True).alias("is_known"))
            )
            .groupBy(*NODE_KEY)
            .agg(
                best.alias("best"),
                (~best.eqNullSafe(F.max(when(is_known, route)))).alias("has_changed"),
            )
            .select(*NODE_KEY, "best.*", "has_changed")
        )
    return routes.drop("has_changed")


def _extend_routes(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Prepend each leg to its neighbour's route."""
    onward = routes.select(*NODE_KEY, "hops", "value").toDF(
        *NEIGHBOUR_KEY, "onward_hops", "onward_value"
    )
    hops = col("hops") + col("onward_hops")
    value = col("value") * col("onward_value")
    return legs.join(onward, NEIGHBOUR_KEY).select(
        *NODE_KEY, hops.alias("hops"), "next_currency", value.alias("value")
    )


def _best_routes(routes: DataFrame, keys: list[str]) -> DataFrame:
    return (
        routes.groupBy(*keys)
        .agg(F.min(struct(*ROUTE)).alias("best"))
        .select(*keys, "best.*")
    )
