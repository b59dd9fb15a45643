"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b), the smallest node it is connected with: columns node, component.

    Every node points to its smallest neighbour. Each round follows the pointers
    one step further and, where a link joins nodes with different pointers,
    moves all nodes with the higher one to the lower one. Once no link does,
    all nodes of a component point to its smallest. Links of a node with itself
    are allowed.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    label = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        further = label.select(F.col("node").alias("component"), F.col("component").alias("further"))
        label = stored(label.join(further, "component").select("node", F.col("further").alias("component")), "labels")
        ends = links.join(label.toDF("a", "la"), "a").join(label.toDF("b", "lb"), "b").where("la != lb")
        lower = ends.select(F.greatest("la", "lb").alias("component"), F.least("la", "lb").alias("lower"))
        moves = stored(lower.groupBy("component").agg(F.min("lower").alias("lower")), "label-moves")
        if moves.isEmpty():
            return label
        merged = label.join(moves, "component", "left")
        label = stored(merged.select("node", F.coalesce("lower", "component").alias("component")), "labels")
