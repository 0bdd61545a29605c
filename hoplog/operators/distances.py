"""Smallest numbers of links between the nodes of many networks at once."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplog.session import materialize, materialize_partitioned

#: Rounds after which the table of reached nodes is stored as one piece again.
PIECES = 16


def hop_counts(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes reached from each source, with the smallest number of links on a way there.

    ``seeds`` holds ``(net, source, node)``, the nodes at distance 0 of each
    source; ``links`` holds ``(net, node, next)``, each followed from ``node``
    to ``next``.  A round follows one link from the nodes found in the round
    before, in all networks together, so there are as many rounds as the
    longest of the shortest ways has links.  Links are shuffled once.
    """
    links = materialize_partitioned(
        links.where(F.col("node") != F.col("next")).select("net", "node", "next").distinct(), "net", "node"
    )
    keys = ["net", "source", "node"]
    newest = materialize(seeds.select(*keys).distinct().withColumn("hops", F.lit(0)))
    reached = newest
    for hops in count(1):
        ahead = links.join(newest.drop("hops"), ["net", "node"]).select("net", "source", F.col("next").alias("node"))
        newest = materialize(ahead.distinct().join(reached, keys, "left_anti").withColumn("hops", F.lit(hops)))
        if newest.isEmpty():
            return reached
        reached = reached.unionByName(newest)
        if hops % PIECES == 0:
            reached = materialize(reached)
