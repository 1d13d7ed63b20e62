"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.session import materialize


def _star(links: DataFrame, smaller: bool) -> DataFrame:
    """Links every node's neighbours to the least node among them and itself.

    ``links`` holds each pair once, as ``high`` > ``low``. The small star takes
    only the neighbours below a node, the large star moves only those above it.
    The least neighbour is a minimum and comes back by a join, so a node with
    very many neighbours is never gathered in one place.
    """
    if smaller:
        near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    else:
        near = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("low"))
    moved = near if smaller else near.where("other > node")
    star = moved.join(least, "node").select(F.col("other").alias("high"), "low")
    if smaller:
        star = star.unionByName(least.select(F.col("node").alias("high"), "low"))
    return star.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from every node that has a link.

    ``links`` has two columns of one orderable type; direction and repeats do
    not matter. Returns ``node`` and ``component``, without the nodes that are
    their own component's least. Alternates large and small stars until nothing
    changes; each round is written to the shared folder, so lineage stays short.
    """
    a, b = links.columns
    links = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        links = materialize(_star(_star(links, smaller=False), smaller=True))
        now = links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long")),
                        F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
