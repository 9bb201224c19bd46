"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Component of every node that ``links`` (columns a, b) names: ``node``, ``component``.

    The component is the smallest node that can be reached.  In each step every
    node points to its smallest neighbour and on to that one's, links
    are redrawn between the nodes pointed to, and those inside one node fall
    away.  A step at least halves the nodes left in a component, so few are
    needed; each writes its tables and reads them back.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    members = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy("a").agg(F.min("b").alias("b"))
        target = nearest.select("a", F.least("a", "b").alias("to"))
        onward = target.select(F.col("a").alias("to"), F.col("to").alias("next"))
        target = stored(target.join(onward, "to").select("a", F.col("next").alias("to")), "targets")
        if members is None:
            members = target.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = target.select(F.col("a").alias("component"), "to")
            members = stored(members.join(moved, "component", "left")
                             .select("node", F.coalesce("to", "component").alias("component")), "members")
        other = target.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = stored(links.join(target, "a").join(other, "b")
                       .select(F.col("to").alias("a"), F.col("to_b").alias("b"))
                       .where("a <> b").distinct(), "links")
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members
