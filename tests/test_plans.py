"""Plan shapes that matter on large inputs: pruned and filtered scans, parses done once, partial top-k limits."""

from __future__ import annotations

import os

from hoplog.operators import graph
from hoplog.sources import logs


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_checkpoint_times_are_parsed_once(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "checkpoint_records.parquet"))
    clean, quarantine = logs.ingest_stamp_log(raw)
    for df in (clean, quarantine):
        plan = _optimized(df)
        assert plan.count("try_to_timestamp") + plan.count("as timestamp)") <= 2, plan
        # the quarantine split filters the generated columns, above the generator
        lines = plan.splitlines()
        filt = next(i for i, line in enumerate(lines) if "Filter" in line and "exists(times" in line)
        gen = next(i for i, line in enumerate(lines) if "Generate inline" in line)
        assert filt < gen


def test_top_k_windows_limit_before_the_shuffle(spark, sf_dir):
    nodes = graph.graph_nodes_ingest(spark.read.parquet(os.path.join(sf_dir, "graph_nodes.parquet")))
    links = graph.graph_links_ingest(spark.read.parquet(os.path.join(sf_dir, "graph_links.parquet")))
    for df in (graph.top_nodes(nodes), graph.cap_parallel_links(links)):
        plan = _physical(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan, plan


def test_joins_do_not_shuffle_a_partitioned_table_again(spark):
    from hoplog.session import materialize_partitioned

    adaptive, threshold = "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(adaptive), spark.conf.get(threshold)
    hops = materialize_partitioned(spark.range(1_000).selectExpr("id % 7 AS run", "id", "id + 1 AS next_id"), "run", "id")
    assert spark.conf.get(adaptive) == before[0]
    frontier = spark.range(50).selectExpr("id % 7 AS run", "id", "'x' AS origin")
    spark.conf.set(threshold, "-1")
    try:
        joined = hops.join(frontier, ["run", "id"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert joined.count() == 50
    finally:
        spark.conf.set(threshold, before[1])


def test_a_late_round_shuffles_only_what_it_found(spark):
    from hoplog.operators.beacons import unvisited
    from hoplog.session import fixed_partitions, materialize, materialize_partitioned

    keys = ["run", "root_id", "id", "at"]
    rows = spark.range(40).selectExpr("id % 3 AS run", "id % 5 AS root_id", "id", "id % 2 AS at")
    visited = [materialize_partitioned(rows.where(f"id % 10 = {i}"), "run", "id") for i in range(8)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        with fixed_partitions(spark):
            found = unvisited(rows.unionByName(rows), visited, keys)
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange") == 1, plan
            visited.append(materialize(found))
            assert visited[-1].count() == 8 and unvisited(rows, visited, keys).isEmpty()
    finally:
        spark.conf.set(threshold, before)
