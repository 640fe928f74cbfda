"""Message passing on a bipartite graph, such as movies and users."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators import joins


@dataclass(frozen=True)
class BipartiteGraph:
    """Distinct edges between a high-cardinality `user` and a lower-cardinality `item` column."""

    edges: DataFrame
    user: str
    item: str
    item_count: int
    item_bytes: int

    @property
    def has_few_items(self) -> bool:
        """Whether a user's edges fit in one task in the worst case of one edge per item."""
        return joins.fits_broadcast(self.edges.schema, self.item_count, self.item_bytes)

    def to_users(self, items: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Join the edges to numeric item values and aggregate by user."""
        if joins.fits_broadcast(items.schema, self.item_count, self.item_bytes):
            joined = self.edges.join(F.broadcast(items), self.item)
        else:
            joined = joins.join_aggregate(self.edges, items, [self.item])
        return joined.groupBy(self.user).agg(*aggregates)

    def to_items(self, users: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Join the edges to user values and aggregate by item."""
        if self.has_few_items:
            joined = self.edges.join(users.hint("merge"), self.user)
        else:
            joined = joins.join_aggregate(self.edges, users, [self.user])
        return joined.groupBy(self.item).agg(*aggregates)

    def sweep(
        self,
        items: DataFrame,
        user_aggs: Sequence[Column],
        item_aggs: Sequence[Column],
        iterations: int,
    ) -> DataFrame:
        """Propagate values from items to users and back, checkpointing after each iteration."""
        items = storage.checkpoint(items)
        for _ in range(iterations):
            items = storage.checkpoint(
                self.to_items(self.to_users(items, user_aggs), item_aggs)
            )
        return items


@contextmanager
def bipartite(edges: DataFrame, user: str, item: str) -> Iterator[BipartiteGraph]:
    """Yield a graph over materialized edges, prepared for iterative processing.

    With few items, the edges are partitioned and sorted by user, then cached. They are never
    reshuffled, so a sweep shuffles only one partial sum per item and task. With more items, one
    user's edges might not fit in a task, so each pass uses a shuffle join that handles skew in
    both users and items.
    """
    total_bytes = F.zeroifnull(F.sum(F.octet_length(F.col(item).cast("string")) + 8))
    item_count, item_bytes = (
        edges.select(item).distinct().agg(F.count("*"), total_bytes).first()
    )
    graph = BipartiteGraph(edges, user, item, item_count, item_bytes)
    if graph.has_few_items:
        with storage.cached(
            edges.repartition(user).sortWithinPartitions(user)
        ) as cached_edges:
            yield replace(graph, edges=cached_edges)
    else:
        yield graph
