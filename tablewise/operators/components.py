"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links(a, b)``: rows ``(node, component)``.

    ``component`` is the smallest node reachable.  Each pass lets every node hand
    its larger neighbours, then its smaller ones, to the smallest neighbour it
    knows, so long chains shrink by halves.  Only per-node minima are shuffled
    (combined before the shuffle), never a node's neighbour list.  Nodes without a
    link to another node are not returned; NULL ends are ignored.
    """
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    links, mark = _marked(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = up.distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = (
            up.join(lowest, "u")
            .select(F.when(F.col("v") != F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.withColumnRenamed("m", "v"))
            .distinct()
        )
        links, after = _marked(down)
        if after == mark:
            break
        mark = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _marked(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The saved links with their number and an order-free digest, to tell when a pass changes nothing."""
    links = saved(links)
    mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return links, tuple(mark)
