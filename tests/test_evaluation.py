"""Jobs that judge runs and networks as a whole, against SQL and small made-up inputs."""

import pytest
from hoplog.operators.distances import hop_counts
from hoplog.plans import queries


def test_hop_counts_on_long_ways_and_cycles(spark):
    chain = [("n", i, i + 1) for i in range(20)] + [("n", 20, 0), ("n", 3, 3), ("other", 5, 99)]
    links = spark.createDataFrame(chain + chain, "net string, node long, next long")
    seeds = spark.createDataFrame([("n", "a", 0), ("n", "b", 18)], "net string, source string, node long")
    found = {(r.net, r.source, r.node): r.hops for r in hop_counts(seeds, links).collect()}
    assert found == {("n", "a", i): i for i in range(21)} | {("n", "b", i): (i + 3) % 21 for i in range(21)}
