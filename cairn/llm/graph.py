"""Connected components of an edge table by alternating large-star and small-star steps, all in Spark.

Each step links a node's neighbours to the smallest of them, so the edges turn into one star per component in a
logarithmic number of rounds. No task and no driver ever holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.tables import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the folder all executors share and read it back, so later steps never recompute it."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Rows (node, other) and the smallest node among ``node`` and all of its others, as ``low``."""
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lows, "node").withColumn("low", F.least("node", "low"))


def _star_round(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    large = (_towards_smallest(both).where("other > node")
             .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
    small = _towards_smallest(large)
    return (small.select(F.col("other").alias("a"), F.col("low").alias("b"))
            .union(small.select(F.col("node").alias("a"), F.col("low").alias("b")))
            .where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b): root is the smallest node reachable from it.

    Nodes may be of any type that can be ordered. Edges may repeat, point either way or join a node to itself;
    rows with a null end are ignored. An empty edge table gives an empty result.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        edges = saved(_star_round(edges), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
