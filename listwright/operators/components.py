"""Connected components of an undirected graph, as joins and grouped minima.

Every round links each node to its smallest smaller neighbour, which gives a
forest; pointer doubling (each node takes over its parent's parent) brings all
nodes to their tree's root in a logarithmic number of joins. Edges are then
redrawn between roots and the next round works on that smaller graph until no
edge is left. Only joins and map-side combined minima are used, each round's
tables are written out, and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.session import saved


def _links(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Distinct (high, low) pairs; loops and pairs with a NULL end are left out."""
    return (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
            .filter(a.isNotNull() & b.isNotNull() & (F.col("high") != F.col("low")))
            .distinct())


def _to_roots(parents: DataFrame) -> DataFrame:
    """(node, component) with every node's parent followed up to its root."""
    while True:
        above = parents.select(F.col("node").alias("component"), F.col("component").alias("above"))
        step = saved(parents.join(above, "component", "left")
                     .select("node", F.coalesce("above", "component").alias("component"),
                             F.col("above").isNotNull().alias("moved")), "parents")
        parents = step.select("node", "component")
        if step.filter("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that is not the smallest of its
    component; ``component`` is that smallest node. ``edges`` holds one
    undirected edge per row in columns ``a`` and ``b``. A node without a row in
    the result is its own component."""
    links = saved(_links(edges, F.col(a), F.col(b)), "links")
    found = links.select(F.col("high").alias("node"), F.col("low").alias("component")).limit(0)
    rounds = 0
    while not links.isEmpty():
        roots = _to_roots(saved(links.groupBy(F.col("high").alias("node"))
                                .agg(F.min("low").alias("component")), "parents"))
        high = roots.select(F.col("node").alias("high"), F.col("component").alias("high_root"))
        low = roots.select(F.col("node").alias("low"), F.col("component").alias("low_root"))
        links = saved(_links(links.join(high, "high").join(low, "low", "left"),
                             F.col("high_root"), F.coalesce("low_root", "low")), "links")
        if rounds:
            above = roots.select(F.col("node").alias("component"),
                                 F.col("component").alias("above"))
            roots = saved(found.join(above, "component", "left")
                          .select("node", F.coalesce("above", "component").alias("component"))
                          .unionByName(roots), "components")
        found, rounds = roots, rounds + 1
    return found
