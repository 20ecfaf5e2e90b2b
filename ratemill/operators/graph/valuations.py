"""Least-squares valuations: one value per currency and day, fitted to all of that day's quotes.

In log space, each quote gives the equation ``value(base) - value(target) = rate``. The least-squares values solve
a linear system in the graph Laplacian, with the anchor fixed at zero. Both solvers use conjugate gradients with
the node degrees as the preconditioner. A link's ``weight`` is the number of quotes it represents.
"""

from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    exp,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ratemill.functions.codes import DEFAULT_BASE
from ratemill.operators.graph.chains import NEIGHBOUR_KEY, NODE_KEY, contract_chains
from ratemill.operators.graph.islands import label_components, islands_with_joins
from ratemill.operators.graph.periods import Graph, solve_each_period
from ratemill.operators.quotes import PAIR_KEY
from ratemill.operators.skew import skew_join
from ratemill.sources.workspace import IntermediateResult, materialize

# A day converges when its squared residual, weighted by inverse degree, falls to this fraction of its initial value.
CONVERGENCE_TOLERANCE = 1e-26
# In exact arithmetic, a day needs at most one iteration per currency. Exceeding this multiple means it has stalled.
MAX_STEPS_PER_CURRENCY = 20
NON_CONVERGENCE_MESSAGE = "The valuations of a day do not converge"
SOLUTION_SCHEMA = "currency_code string, log_value double, degree double"


def consistent_valuations(links: DataFrame, anchor: str = DEFAULT_BASE) -> DataFrame:
    """Compute the daily least-squares value in ``anchor`` and the quote count of each currency connected to it."""
    weighted = links.select(
        "end_date", *PAIR_KEY, log("rate").alias("log_rate"), lit(1.0).alias("weight")
    )
    task_solver = partial(_values_in_task, anchor)
    group_solver = partial(_values_by_neighbour_groups, anchor)
    return solve_each_period(
        weighted, "end_date", SOLUTION_SCHEMA, task_solver, group_solver
    ).select(
        *NODE_KEY,
        exp("log_value").alias(f"{anchor.lower()}_value"),
        col("degree").cast("bigint").alias("quote_count"),
    )


def _values_in_task(anchor: str, graph: Graph) -> pa.Table:
    num_nodes = len(graph.codes)
    weight = graph.links["weight"].to_numpy()
    component = label_components(graph)
    is_anchor = graph.is_code(anchor)
    is_connected = np.isin(component, component[is_anchor])
    is_unknown = is_connected & ~is_anchor
    degree = np.bincount(graph.base, weight, num_nodes) + np.bincount(
        graph.target, weight, num_nodes
    )

    def net_outflow(link_values: np.ndarray) -> np.ndarray:
        flow = weight * link_values
        return is_unknown * (
            np.bincount(graph.base, flow, num_nodes)
            - np.bincount(graph.target, flow, num_nodes)
        )

    log_value = np.zeros(num_nodes)
    direction = np.zeros(num_nodes)
    previous_error = np.inf
    residual = net_outflow(graph.links["log_rate"].to_numpy())
    initial_error = residual @ (residual / degree)
    for _ in range(MAX_STEPS_PER_CURRENCY * num_nodes):
        if (
            error := residual @ (residual / degree)
        ) <= CONVERGENCE_TOLERANCE * initial_error:
            solution = pa.table(
                {"currency_code": graph.codes, "log_value": log_value, "degree": degree}
            )
            return solution.filter(is_connected)
        direction = residual / degree + error / previous_error * direction
        laplacian_product = net_outflow(direction[graph.base] - direction[graph.target])
        step_size = error / (direction @ laplacian_product)
        previous_error = error
        log_value += step_size * direction
        residual -= step_size * laplacian_product
    raise ArithmeticError(NON_CONVERGENCE_MESSAGE)


def _values_by_neighbour_groups(anchor: str, links: DataFrame) -> DataFrame:
    """Reduce large daily graphs before solving them, without changing the result.

    Most currencies are quoted against the same few others. Currencies with identical neighbours are grouped into
    one node (``family``) that has the combined weight of their quotes. A member's log value then differs from its
    group's by the difference between their mean log rates.
    """
    # Fingerprint each neighbour set with two hash sums to avoid collecting the neighbours of high-degree nodes.
    fingerprint = (
        F.sum(xxhash64("neighbour", lit(seed)).cast("decimal(20)")) for seed in (0, 1)
    )
    group_id = when(col("currency_code") == anchor, anchor).otherwise(
        concat_ws("/", *fingerprint)
    )
    aggregates = (
        group_id.alias("family"),
        F.sum("weight").alias("degree"),
        avg("log_rate").alias("own_rate"),
    )
    members = materialize(
        _symmetrize_links(links).groupBy(*NODE_KEY).agg(*aggregates), "members"
    )

    def map_to_group(df: DataFrame, endpoint: str) -> DataFrame:
        groups = members.select(
            "end_date", col("currency_code").alias(endpoint), "family"
        )
        return (
            skew_join(df, groups, ["end_date", endpoint])
            .drop(endpoint)
            .withColumnRenamed("family", endpoint)
        )

    group_links = (
        map_to_group(map_to_group(links, "base_currency"), "target_currency")
        .groupBy("end_date", *PAIR_KEY)
        .agg(avg("log_rate").alias("log_rate"), F.sum("weight").alias("weight"))
    )
    task_solver = partial(_values_in_task, anchor)
    join_solver = partial(_values_with_joins, anchor)
    solution = solve_each_period(
        group_links, "end_date", SOLUTION_SCHEMA, task_solver, join_solver
    )
    offsets = (
        members.groupBy("end_date", "family")
        .agg(avg("own_rate").alias("family_rate"))
        .join(
            solution.withColumnRenamed("currency_code", "family"),
            ["end_date", "family"],
        )
        .select(
            "end_date",
            "family",
            (col("log_value") - col("family_rate")).alias("offset"),
        )
    )
    with_offsets = members.join(materialize(offsets, "offsets"), ["end_date", "family"])
    return with_offsets.select(
        *NODE_KEY, (col("own_rate") + col("offset")).alias("log_value"), "degree"
    )


def _values_with_joins(anchor: str, links: DataFrame) -> DataFrame:
    """Eliminate chains and dead ends exactly, solve the reduced graph, then back-substitute the eliminated nodes.

    Like resistors in series, a chain is equivalent to one link that sums its log rates and its inverse weights.
    """
    weight = col("weight")
    log_rate = col("log_rate")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    aggregates = weighted_mean(log_rate).alias("log_rate"), F.sum(weight).alias(
        "weight"
    )
    legs = materialize(
        _symmetrize_links(links).groupBy(*NODE_KEY, "neighbour").agg(*aggregates),
        "legs",
    )
    series_combiners = {
        "log_rate": add,
        "weight": lambda left, right: left * right / (left + right),
    }
    contracted = contract_chains(legs, anchor, series_combiners)
    if contracted is None:
        return _conjugate_gradients(anchor, links)

    canonical_legs = contracted.between_junctions.filter(
        col("currency_code") < col("neighbour")
    )
    solvers = partial(_values_in_task, anchor), partial(_values_with_joins, anchor)
    contracted_links = canonical_legs.toDF("end_date", *PAIR_KEY, "log_rate", "weight")
    solution = solve_each_period(
        contracted_links, "end_date", SOLUTION_SCHEMA, *solvers
    )
    degrees = legs.groupBy(*NODE_KEY).agg(F.sum(weight).alias("degree"))
    is_anchor = col("currency_code") == anchor
    anchors = degrees.filter(is_anchor).select(*NODE_KEY, lit(0.0))
    junctions = materialize(
        solution.filter(~is_anchor).select(*NODE_KEY, "log_value").union(anchors),
        "junctions",
    )
    endpoints = contracted.from_chains.join(
        junctions.toDF(*NEIGHBOUR_KEY, "log_value"), NEIGHBOUR_KEY
    )
    chain_values = endpoints.groupBy(*NODE_KEY).agg(
        weighted_mean(log_rate + col("log_value"))
    )
    return junctions.union(chain_values).join(degrees, NODE_KEY)


def _conjugate_gradients(anchor: str, links: DataFrame) -> DataFrame:
    """Solve all days at once with the Chronopoulos-Gear (1989) variant, which needs one per-day reduction per step."""
    connected = islands_with_joins("end_date", anchor, links).filter("has_anchor")
    legs = materialize(
        _symmetrize_links(links).join(connected, NODE_KEY, "left_semi"), "sides"
    )
    weight = col("weight")
    residual = col("residual")
    is_unknown = (col("currency_code") != anchor).cast("double")

    state = legs.groupBy(*NODE_KEY).agg(
        F.sum(weight).alias("degree"),
        (F.sum(weight * col("log_rate")) * is_unknown).alias("residual"),
        *(
            lit(0.0).alias(name)
            for name in ("log_value", "direction", "effect", "last_error", "last_step")
        ),
        lit(None).cast("double").alias("goal"),
    )
    correction = col("correction")
    checkpoint = IntermediateResult("valuations")
    max_nodes_per_day = (
        state.groupBy("end_date").count().agg(F.max("count")).first()[0] or 1
    )
    for _ in range(MAX_STEPS_PER_CURRENCY * max_nodes_per_day):
        state = state.withColumn("correction", residual / col("degree"))
        messages = legs.join(
            state.select(*NODE_KEY, correction).toDF(*NEIGHBOUR_KEY, "correction"),
            NEIGHBOUR_KEY,
        )
        neighbour_sums = messages.groupBy(*NODE_KEY).agg(
            F.sum(weight * correction).alias("around")
        )
        matvec = (residual - col("around")) * is_unknown
        nodes = checkpoint.store(
            state.join(neighbour_sums, NODE_KEY).select(
                *state.columns, matvec.alias("pull")
            )
        )
        error = F.sum(correction * residual)
        totals = nodes.groupBy("end_date").agg(
            error.alias("error"),
            F.sum(correction * col("pull")).alias("curvature"),
            coalesce(F.max("goal"), CONVERGENCE_TOLERANCE * error).alias("goal"),
        )
        if totals.filter(col("error") > col("goal")).isEmpty():
            return nodes.select(*NODE_KEY, "log_value", "degree")
        # Safe to broadcast: there is only one row per day.
        state = _conjugate_gradient_step(
            nodes.drop("goal").join(broadcast(totals), "end_date")
        ).select(*state.columns)
    raise ArithmeticError(NON_CONVERGENCE_MESSAGE)


def _conjugate_gradient_step(state: DataFrame) -> DataFrame:
    """Apply one conjugate gradient update to each day that has not converged."""
    error = col("error")
    step_size = col("last_step")
    beta = zeroifnull(try_divide(error, "last_error"))
    curvature = col("curvature") - zeroifnull(try_divide(beta * error, step_size))
    updated_state = state.withColumns(
        {
            "direction": col("correction") + beta * col("direction"),
            "effect": col("pull") + beta * col("effect"),
            "last_step": when(error > col("goal"), error / curvature).otherwise(0.0),
            "last_error": error,
        }
    )
    return updated_state.withColumns(
        {
            "log_value": col("log_value") + step_size * col("direction"),
            "residual": col("residual") - step_size * col("effect"),
        }
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, negating the log rate for the reverse direction."""
    forward = links.select(
        "end_date", "base_currency", "target_currency", "log_rate", "weight"
    )
    reverse = links.select(
        "end_date", "target_currency", "base_currency", -col("log_rate"), "weight"
    )
    return forward.union(reverse).toDF(*NODE_KEY, "neighbour", "log_rate", "weight")
