"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round renames every node to its smallest neighbour and drops links that became loops.
    Links shrink from round to round, and a chain of n nodes takes about log n rounds.  Direction,
    repeats and loops don't matter; nulls aren't allowed.
    """
    links = kept(links.select("a", "b").distinct(), "links")
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        renamed = kept(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).where("to < a"), "renamed")
        # names follow at once, so that only the current links and names are needed later
        names = kept(names.join(renamed.withColumnRenamed("a", "component"), "component", "left")
                     .select("node", F.coalesce("to", "component").alias("component")), "names")
        new = lambda side: renamed.select(F.col("a").alias(side), F.col("to").alias(f"new_{side}"))
        links = kept(links.join(new("a"), "a", "left").join(new("b"), "b", "left")
                     .select(F.coalesce("new_a", "a").alias("a"), F.coalesce("new_b", "b").alias("b"))
                     .where("a <> b").distinct(), "links")
    return names
