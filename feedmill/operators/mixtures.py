"""Find latent groups of items that share users, such as movie tastes or text topics.

Each item starts in an arbitrary group. Fitting then alternates between two steps: each user gains
affinity for the groups in which their items are over-represented, and each item's weight is
distributed across groups by its users' affinities. The model is a DataFrame with one row per item,
so the number of items needs no cap.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.bipartite import BipartiteGraph


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture model, with groups numbered from 0.

    * `users` has each user's group proportions (`mix`), which sum to 1, and their `total_weight`.
    * `items` has, per item and `group`, the item's `share` of the group's weight and its
      `overall_share` of the total weight.
    * `average_mix` is the mean `mix` across all users.
    """

    users: DataFrame
    items: DataFrame
    average_mix: Sequence[float]


def fit_mixture(
    graph: BipartiteGraph, num_groups: int, iterations: int, damping: float
) -> Mixture:
    """Fit a mixture to edges with a `weight`. Items below `damping` weight have little effect."""
    if iterations < 1:
        raise ValueError(f"the number of iterations must be positive, not {iterations}")
    group_ids = range(num_groups)
    item_aggs = [F.expr(f"sum(weight * mix[{n}]) AS tally_{n}") for n in group_ids]
    user_aggs = [
        F.expr(f"greatest(sum(weight * excess_{n}), 1e-9) AS lean_{n}")
        for n in group_ids
    ]
    user_aggs += [F.sum("weight").alias("total_weight")]
    total_affinity = F.expr(" + ".join(f"lean_{n}" for n in group_ids))
    mix = F.array(*(F.expr(f"lean_{n} / leanings") for n in group_ids)).alias("mix")

    initial_group = F.pmod(F.hash(graph.item), F.lit(num_groups))
    initial_aggs = [
        F.when(initial_group == n, F.sum("weight")).otherwise(0.0).alias(f"tally_{n}")
        for n in group_ids
    ]
    items, totals = _store(
        graph.edges.groupBy(graph.item).agg(*initial_aggs), num_groups
    )
    for _ in range(iterations):
        users = (
            graph.to_users(_with_excess(items, totals, damping), user_aggs)
            .withColumn("leanings", total_affinity)
            .select(graph.user, "total_weight", mix)
        )
        items, totals = _store(graph.to_items(users, item_aggs), num_groups)

    shares = F.array(*(F.col(f"tally_{n}") / total for n, total in enumerate(totals)))
    overall_share = (F.col("tally") / sum(totals)).alias("overall_share")
    means = Observation()
    users = users.observe(
        means, *(F.avg(F.col("mix")[n]).alias(f"mix_{n}") for n in group_ids)
    )
    return Mixture(
        users=storage.materialize(users),
        items=items.select(
            graph.item, F.posexplode(shares).alias("group", "share"), overall_share
        ),
        average_mix=[means.get.get(f"mix_{n}") or 1 / num_groups for n in group_ids],
    )


def _store(items: DataFrame, num_groups: int) -> tuple[DataFrame, list[float]]:
    """Materialize the weights with per-item totals, and return them with non-zero group totals."""
    weight_cols = [f"tally_{n}" for n in range(num_groups)]
    totals = Observation()
    items = items.observe(totals, *(F.sum(name).alias(name) for name in weight_cols))
    items = storage.materialize(
        items.withColumn("tally", F.expr(" + ".join(weight_cols)))
    )
    return items, [total or 1e-9 for total in map(totals.get.get, weight_cols)]


def _with_excess(
    items: DataFrame, totals: Sequence[float], damping: float
) -> DataFrame:
    """Add the damped excess of each group's share of an item's weight over its global share."""
    group_shares = F.lit([total / sum(totals) for total in totals])
    excess_exprs = (
        f"(tally_{n} - tally * sizes[{n}]) / (tally + {damping}) AS excess_{n}"
        for n in range(len(totals))
    )
    return items.withColumn("sizes", group_shares).selectExpr("*", *excess_exprs)
