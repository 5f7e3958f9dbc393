"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node of ``links`` (columns ``a`` and ``b``).

    In each round every node joins the neighbour (or itself) that comes first in a
    random order, and the links are rewritten between the nodes that are left, a
    constant share of them.  The rounds' choices are followed back at the end.
    Nothing but the number of remaining links reaches the driver.
    """
    steps, now = [], stage(links.select("a", "b").where("a <> b").distinct(), "links")
    if now.isEmpty():
        return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while not now.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("at"), F.col(c).alias("id"))
        both = now.select("a", "b").union(now.select("b", "a"))
        chosen = stage(both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("b"), F.min(order("a")).alias("a"))
                       .select("node", F.least("a", "b")["id"].alias("joined")), "choices")
        steps.append(chosen)
        to = lambda c: chosen.select(F.col("node").alias(c), F.col("joined").alias(f"{c}_joined"))
        now = stage(now.join(to("a"), "a").join(to("b"), "b").where("a_joined <> b_joined")
                    .select(F.least("a_joined", "b_joined").alias("a"), F.greatest("a_joined", "b_joined").alias("b"))
                    .distinct(), "links")
    found = steps.pop().withColumnRenamed("joined", "component")
    while steps:
        later = found.select(F.col("node").alias("joined"), "component")
        found = steps.pop().join(later, "joined", "left").select("node", F.coalesce("component", "joined").alias("component"))
    return found
