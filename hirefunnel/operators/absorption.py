"""Absorption probabilities for a Markov chain estimated from observed visits.

Visits are first aggregated into transition counts. If there are few enough distinct transitions, the chain is
solved directly as a linear system. Otherwise it is first reduced by state elimination, using joins to redirect a
state's incoming flow to its successors. This is exact and, unlike fixed-point iteration, does not slow down on
long paths or on cycles with a low exit probability.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.settings import DIRECT_CHAIN_TRANSITION_LIMIT
from hirefunnel.storage.scratch import materialize


def absorption_probabilities(visits: DataFrame, goal: str, dead_end: str) -> DataFrame:
    """Return each ``state`` with its ``visit_count`` and its probability of reaching ``goal`` (``chance``).

    ``visits`` has ``state`` and ``next_state`` columns. A walk succeeds at ``goal`` and fails at ``dead_end`` or a
    null ``next_state``. The input must contain complete walks, so that every state can reach an absorbing state.
    """
    transition_counts = materialize(
        visits.groupBy("state", "next_state").count(), "transitions"
    )
    transitions = transition_counts.where(~col("state").isin(goal, dead_end)).select(
        "state",
        coalesce("next_state", lit(dead_end)).alias("next_state"),
        col("count").alias("flow"),
    )
    transitions = _drop_self_loops(transitions)
    elimination_rounds = []
    while transitions.count() > DIRECT_CHAIN_TRANSITION_LIMIT.of(visits.sparkSession):
        out_edges = materialize(
            _select_states_to_eliminate(transitions, seed=len(elimination_rounds)),
            "exits",
        )
        elimination_rounds.append(out_edges)
        transitions = materialize(_eliminate_states(transitions, out_edges), "moves")

    probabilities = _solve_small_chain(transitions, goal, dead_end)
    for out_edges in reversed(elimination_rounds):
        successors = skew_safe_join(
            out_edges, probabilities.toDF("next_state", "chance"), "next_state"
        )
        solved_df = successors.groupBy("state").agg(
            least(F.sum(col("share") * col("chance")), lit(1.0))
        )
        probabilities = materialize(probabilities.union(solved_df), "chances")
    return (
        transition_counts.groupBy("state")
        .agg(F.sum("count").alias("visit_count"))
        .join(probabilities, "state")
    )


def _drop_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption and do not affect its probability."""
    return transitions.where(col("state") != col("next_state"))


def _select_states_to_eliminate(transitions: DataFrame, seed: int) -> DataFrame:
    """Return outgoing transition probabilities (``share``) for states cheaper to eliminate than all their neighbours.

    These states form an independent set, so they can be eliminated in one round. High-degree states are eliminated last.
    """
    endpoints = transitions.select("state", "flow").union(
        transitions.select("next_state", lit(None))
    )
    degree_product = count("flow") * count_if(isnull("flow"))
    cost = struct(
        degree_product.alias("routes"),
        xxhash64(lit(seed), "state").alias("lot"),
        "state",
    )
    state_stats = endpoints.groupBy("state").agg(
        cost.alias("cost"), F.sum("flow").alias("outflow")
    )
    states = materialize(state_stats.where(isnotnull("outflow")), "states")

    out_edges = skew_safe_join(transitions, states, "state")
    edge_costs = skew_safe_join(
        out_edges,
        states.toDF("next_state", "next_cost", "next_outflow"),
        "next_state",
        how="inner",
    )
    costlier_states = edge_costs.select(
        greatest("cost", "next_cost")["state"].alias("state")
    ).distinct()
    selected_edges = skew_safe_join(
        out_edges, costlier_states, "state", how="left_anti"
    )
    return selected_edges.select(
        "state", "next_state", (col("flow") / col("outflow")).alias("share")
    )


def _eliminate_states(transitions: DataFrame, out_edges: DataFrame) -> DataFrame:
    remaining_df = skew_safe_join(
        transitions, out_edges.select("state").distinct(), "state", how="left_anti"
    )
    rerouted_df = remaining_df.join(
        out_edges.toDF("next_state", "beyond", "share"), "next_state", "left"
    )
    flow = F.sum(col("flow") * coalesce("share", lit(1.0))).alias("flow")
    return _drop_self_loops(
        rerouted_df.groupBy(
            "state", coalesce("beyond", "next_state").alias("next_state")
        ).agg(flow)
    )


def _solve_small_chain(transitions: DataFrame, goal: str, dead_end: str) -> DataFrame:
    """Solve for each state's ``chance`` on the driver. The caller must check that the chain is within the size limit."""
    rows = transitions.collect()
    states = [goal, dead_end, *sorted({row["state"] for row in rows})]
    state_index = {state: i for i, state in enumerate(states)}
    flows = np.zeros((len(states), len(states)))
    for state, next_state, flow in rows:
        flows[state_index[state], state_index[next_state]] += flow

    # Exclude states that cannot reach the goal from the linear system, so that their probability is exactly 0.
    reaches_goal = frontier = flows[:, state_index[goal]] > 0
    while frontier.any():
        frontier = flows[:, frontier].any(axis=1) & ~reaches_goal
        reaches_goal = reaches_goal | frontier
    probabilities = np.zeros(len(states))
    probabilities[state_index[goal]] = 1.0
    coefficients = (
        np.diag(flows[reaches_goal].sum(axis=1))
        - flows[np.ix_(reaches_goal, reaches_goal)]
    )
    probabilities[reaches_goal] = np.linalg.solve(
        coefficients, flows[reaches_goal, state_index[goal]]
    ).clip(0, 1)
    return transitions.sparkSession.createDataFrame(
        pa.table({"state": states, "chance": probabilities})
    )
