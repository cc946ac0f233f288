"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a, b): columns node, component.

    A component is named by its smallest node. Each pass points every node and its
    neighbours at the smallest node among them, first for larger neighbours, then for
    smaller ones; this halves the distance to the smallest node, so the number of passes
    grows with the logarithm of the longest chain. Passes are written to the shared
    checkpoint folder. A node linked to very many others is summed by partial aggregates
    and never gathered into one row.
    """
    edges = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        small = (
            small.where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .distinct()
        )
        small = materialise(small)
        # Nothing left to do when every node points at a node that points nowhere.
        if small.join(small.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty() and (
            small.groupBy("a").count().where("count > 1").isEmpty()
        ):
            break
        edges = small
    roots = small.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
