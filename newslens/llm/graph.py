"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newslens.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of the links ``a``, ``b``.

    Nodes are digests, so their order is random. Each round moves every node to
    its lowest neighbour, unless it is lower itself, and drops links that became
    loops: a star is done in two rounds, and a chain shrinks by a constant share
    a round. A hub with many links only adds to a minimum. ``component`` is the
    component's lowest node. Every round is checkpointed, so a lost executor
    costs one round at most.
    """
    work_dir(links.sparkSession)
    links = links.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        move = (links.union(links.select("b", "a")).groupBy(F.col("a").alias("from"))
                .agg(F.min("b").alias("to")).where(F.col("to") < F.col("from")).checkpoint())
        nodes = (nodes.join(move, F.col("component") == F.col("from"), "left")
                 .select("node", F.coalesce("to", "component").alias("component"))).checkpoint()
        ends = {end: move.select(F.col("from").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab"}
        a, b = (F.coalesce(f"{end}_to", end) for end in "ab")
        links = (links.join(ends["a"], "a", "left").join(ends["b"], "b", "left").where(a != b)
                 .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct().checkpoint())
    return nodes
