"""Connected components of a graph too large for one machine, by contracting it in rounds.

In each round every node points to its smallest neighbour, or to itself if none is smaller, and the links move
to where their ends point. Links within one point vanish; the rounds end when none is left. Following the
pointers of all rounds gives each node's component. A long chain of links takes a number of rounds that grows
with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``): columns ``node`` and ``root``.

    ``root`` is one of the component's nodes, the same for all of them. Repeated links, links in both directions
    and links of a node to itself are allowed; a link with a null end is ignored.
    """
    ends = links.select("a", "b").dropna()
    links = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    hops: list[DataFrame] = []
    while not hops or not links.isEmpty():
        hop = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        hop = stored(hop.select("node", F.least("node", "root").alias("root")), "hops")
        hops.append(hop)
        moved = (
            links.join(hop.toDF("a", "to_a"), "a").join(hop.toDF("b", "to_b"), "b").filter("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        )
        links = stored(moved, "links")
    roots = hops[-1]
    for hop in reversed(hops[:-1]):
        further = roots.toDF("root", "further")
        roots = hop.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    return roots
