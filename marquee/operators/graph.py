"""Graph walks over a bipartite membership graph (items and the groups they belong to).

Two actors are linked when they share a film. Materialising actor-to-actor links would emit
every pair of a cast, quadratic in its size, so both walks run on the (group, item) membership
edges instead: a hop from actor to actor is a hop to a film and back. Each round is a pair of
joins and aggregations; the state is reliably checkpointed every round so lineage stays short
and a lost executor only costs the current round. The number of rounds is the graph's
diameter (in hops), and each round costs one small count on the driver to test for the end.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def connected_components(edges: DataFrame, group: str, item: str) -> DataFrame:
    """(item, component, component_size): component is the smallest item of its component.

    Min-label propagation: every group takes the smallest label among its items, every item
    the smallest label among its groups and then its label's label, until no label changes.
    Labels only ever name an item of the same component, so the result is exact.
    """
    links = reliable_checkpoint(edges.select(group, item).distinct())
    labels = reliable_checkpoint(links.select(item).distinct().withColumn("label", F.col(item)))
    while True:
        group_labels = links.join(labels, item).groupBy(group).agg(F.min("label").alias("label"))
        proposed = links.join(group_labels, group).groupBy(item).agg(F.min("label").alias("next"))
        hopped = labels.join(proposed, item, "left").select(
            item, F.least("label", F.coalesce("next", "label")).alias("label"), (F.col("next") < F.col("label")).alias("_moved")
        )
        # Pointer jumping: an item also takes its label's label, which halves the remaining
        # distance each round, so rounds grow with the log of the diameter.
        jump = hopped.select(F.col(item).alias("_via"), F.col("label").alias("_via_label"))
        step = reliable_checkpoint(
            hopped.join(jump, hopped["label"] == jump["_via"], "left").select(
                item,
                F.least("label", F.coalesce("_via_label", "label")).alias("label"),
                (F.col("_moved") | (F.col("_via_label") < F.col("label"))).alias("_moved"),
            )
        )
        moved = step.filter(F.col("_moved")).limit(1).count()
        labels = step.drop("_moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(item, F.col("label").alias("component"), "component_size")


def hops_from(edges: DataFrame, group: str, item: str, seed: DataFrame) -> DataFrame:
    """(item, hops): least number of item-to-item links from the seed items (hops 0).

    Breadth-first: each round expands the frontier to the groups it belongs to that were not
    used before, then to their items not reached before. Unreachable items are absent.
    """
    links = reliable_checkpoint(edges.select(group, item).distinct())
    reached = reliable_checkpoint(seed.select(item).distinct().withColumn("hops", F.lit(0)))
    frontier = reached
    used_groups = None
    for depth in count(1):
        groups = links.join(frontier.select(item), item).select(group).distinct()
        if used_groups is not None:
            groups = groups.join(used_groups, group, "left_anti")
        groups = reliable_checkpoint(groups)
        next_items = links.join(groups, group).select(item).distinct().join(reached.select(item), item, "left_anti")
        frontier = reliable_checkpoint(next_items.withColumn("hops", F.lit(depth)))
        if frontier.limit(1).count() == 0:
            return reached
        used_groups = groups if used_groups is None else reliable_checkpoint(used_groups.unionByName(groups))
        reached = reliable_checkpoint(reached.unionByName(frontier))
