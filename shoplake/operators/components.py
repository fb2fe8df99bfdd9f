"""Connected components of a graph held in tables.

The graph is a table of links. Each round rewires all links twice: first every
larger neighbour of a node is linked to the node's least neighbour, then every
smaller one is. Components stay connected, links point to ever smaller nodes,
and after a number of rounds that grows with the logarithm of the longest chain
each node is linked to the least node of its component alone. Rounds are
checkpointed to the shared checkpoint folder, which keeps lineage short and
survives lost executors. Nodes with very many links are only aggregated and
joined, never gathered.

Accounts linked through shared attributes (an email, a phone number, an
address) are never paired: each attribute links its accounts to the least one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import ensure_checkpoint_dir


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``component`` is the least node that can be reached. Links may repeat and
    point either way; nulls and links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = [F.col(a), F.col(b)]
    edges = links.select(F.greatest(*ends).alias("n"), F.least(*ends).alias("m")) \
        .filter(ends[0].isNotNull() & ends[1].isNotNull() & (F.col("n") != F.col("m"))).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("m").alias("n"), F.col("n").alias("m")))
        least = both.groupBy("n").agg(F.least(F.min("m"), F.first("n")).alias("least"))
        larger = both.join(least, "n").filter("m > n").select(F.col("m").alias("n"), F.col("least").alias("m")).distinct()
        least = larger.groupBy("n").agg(F.min("m").alias("least"))
        smaller = larger.join(least, "n").filter("m != least").select(F.col("m").alias("n"), F.col("least").alias("m"))
        edges = smaller.union(least.select("n", F.col("least").alias("m"))).distinct().checkpoint()
        # A sum of hashes tells whether the set of links is still the same.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("n", "m").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tops = edges.select(F.col("m").alias("node")).distinct()
    return edges.select(F.col("n").alias("node"), F.col("m").alias("component")).union(
        tops.select("node", F.col("node").alias("component")))


def hub_components(memberships: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """(node, component) for every node of ``memberships`` (node, hub) rows.

    ``component`` is the least node id reachable through shared hubs.
    """
    members = memberships.select(F.col(node).alias("n"), F.col(hub).alias("h")).distinct()
    links = members.join(members.groupBy("h").agg(F.min("n").alias("first")), "h")
    found = linked_components(links, "n", "first").withColumnRenamed("node", "n")
    return members.select("n").distinct().join(found, "n", "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
