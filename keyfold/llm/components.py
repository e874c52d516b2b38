"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges ``(a, b)``.

    ``root`` is the smallest node of the component.  Each step links every
    node's neighbours to the smallest of them, first the larger ones and then
    the smaller ones, until each component is a star; the number of steps grows
    with the logarithm of the component size.  Only minima are gathered for each
    node, so a node with very many neighbours needs no large group.  All joins are
    merge joins, as a broadcast would pass the nodes through the driver in every step.
    """
    edges = stored(edges.select("a", "b").where("a <> b"), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        # Larger neighbours of each node go to the smallest node of its neighbourhood.
        large = both.where("other > node").join(least.hint("merge"), "node").select(F.col("other").alias("node"), "root").distinct()
        # Then each node and its smaller neighbours go to the smallest of those.
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low.hint("merge"), "node")
        edges = stored(
            small.select(F.col("root").alias("a"), F.col("low").alias("b")).where("a <> b")
            .union(low.select("node", "low")).distinct(), "edges")
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    # Every edge now leads from a node to its root.
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
