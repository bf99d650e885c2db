"""Connected components of a graph of links, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtier.llm.tables import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): for every linked node but the smallest of its group, the smallest node it reaches.

    ``links`` has columns ``node`` and ``root``, two longs, in any direction.
    Each pass points every node and its neighbours at the smallest node among
    them, first for larger neighbours, then for smaller ones, until every node
    points straight at its root.  A pass ends in a table
    in the shared folder, so lost executors cost one pass at most.
    """
    links = links.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()
    while True:
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (links.select(F.col("root").alias("node"), F.col("node").alias("far")).join(least, "node")
                  .select(F.col("far").alias("node"), F.col("least").alias("root")).distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        links = staged(larger.join(smallest, "node").select(
            F.explode(F.array(F.struct(F.col("node"), F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link"))
            .select("link.*").filter("node != root").distinct(), "component-links")
        roots = links.select(F.col("root").alias("node"))
        if (links.join(roots, "node", "left_semi").isEmpty()
                and links.groupBy("node").count().filter("count > 1").isEmpty()):
            return links
