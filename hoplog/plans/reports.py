"""End-to-end jobs: each reads the experiment tables, writes its result tables and
returns the headline DataFrame.

A result is stored once in the checkpoint folder; the job writes from it and
returns it.  The returned frame neither recomputes the job nor depends on files
that a later run may replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplog.operators import beacons as b
from hoplog.operators import connectivity as c
from hoplog.operators import graph as g
from hoplog.operators import stages as st
from hoplog.operators import topology as t
from hoplog.operators import usage as u
from hoplog.operators.latency import METRIC_RULES, latency_summary, phase_totals
from hoplog.functions.stats import exact_quantiles
from hoplog.session import COMPILED_METHODS, SMALL_FILES, materialize, settings
from hoplog.sources import files as raw
from hoplog.sources.logs import device_logs, ingest_stamp_log
from hoplog.sources.results import write_and_keep, write_partitioned
from hoplog.sources.topologies import read_topology_files

SUMMARY_COLUMNS = ["run", "metric", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "p75_label"]


def phase_latency_report(phase_records: DataFrame, out_dir: str, rules=METRIC_RULES) -> DataFrame:
    """Per-row latency totals of every run and metric, then box statistics per run and metric.

    Writes ``<out_dir>/totals`` partitioned by run and metric (key columns kept
    in the rows) and ``<out_dir>/summary`` partitioned by run; rerunning a run
    replaces only that run's partitions.
    """
    runs = materialize(phase_records.select("run").distinct())
    totals = write_and_keep(phase_totals(phase_records, rules), f"{out_dir}/totals", ["run", "metric"], runs)
    return write_and_keep(latency_summary(totals), f"{out_dir}/summary", ["run"], runs).select(*SUMMARY_COLUMNS)


def connectivity_report(reach_lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse reachability files, write pair latencies, missing peers and the file audit; return the curves."""
    runs = materialize(reach_lines.select("run").distinct())
    lines = c.connectivity_lines(reach_lines)
    latency, missing = c.connectivity_latency_with_missing(lines)
    pairs = write_and_keep(latency, f"{out_dir}/pair_latency", ["run"], runs)
    write_partitioned(missing, f"{out_dir}/missing_peers", ["run"], rerun=runs)
    write_partitioned(c.connectivity_audit(reach_lines), f"{out_dir}/audit", ["run"], rerun=runs)
    curve = c.connectivity_cdf(pairs)
    return write_and_keep(curve, f"{out_dir}/curve", ["run"], runs)


def usage_report(usage: DataFrame, out_dir: str) -> DataFrame:
    """Normalise samples, write rejects, peak/median summaries per run and metric, and their curves."""
    runs = materialize(usage.select("run").distinct())
    clean, rejects = u.normalize_usage(usage)
    write_partitioned(rejects, f"{out_dir}/rejects", ["run"], rerun=runs)
    summary = write_and_keep(u.usage_peak_median(clean), f"{out_dir}/summary", ["run", "metric"], runs)
    write_partitioned(u.usage_cdf(summary), f"{out_dir}/curves", ["run", "metric"], rerun=runs)
    return summary


def stage_breakdown_report(checkpoint_records: DataFrame, out_dir: str) -> DataFrame:
    """Parse checkpoint logs, decide worker modes, write stage durations and quarantine; summarise stages."""
    runs = materialize(checkpoint_records.select("run").distinct())
    stamps, quarantine = ingest_stamp_log(checkpoint_records, store=True)
    write_partitioned(quarantine, f"{out_dir}/quarantine", ["run"], rerun=runs)
    durations = write_and_keep(st.stage_durations(stamps), f"{out_dir}/stage_durations", ["run"], runs)
    return st.stage_summary(durations)


def convergence_report(checkpoint_records: DataFrame, out_dir: str) -> DataFrame:
    """Per-origin convergence (written, with origins lacking arrivals reported) and the network value."""
    runs = materialize(checkpoint_records.select("run").distinct())
    stamps, _ = ingest_stamp_log(checkpoint_records)
    per_origin = write_and_keep(b.origin_convergence(b.beacon_events(stamps)), f"{out_dir}/origin_convergence", ["run"], runs)
    write_partitioned(
        per_origin.where("seconds IS NULL").withColumn("reason", F.lit("no arrival")),
        f"{out_dir}/origins_without_arrivals", ["run"], rerun=runs,
    )
    return b.network_convergence(per_origin)


def beacon_tree_report(checkpoint_records: DataFrame, out_dir: str) -> DataFrame:
    """Lineage tree of every originated beacon, written partitioned by run."""
    return write_and_keep(b.beacon_trees(checkpoint_records), f"{out_dir}/lineage", ["run"],
                       checkpoint_records.select("run"))


def graph_to_topology(graph_nodes: DataFrame, graph_links: DataFrame, out_dir: str) -> DataFrame:
    """Reduce each graph, write its AS table, dropped links and one topology document; return its links."""
    parts = g.reduce_graph(g.graph_nodes_ingest(graph_nodes), g.graph_links_ingest(graph_links))
    links = write_and_keep(parts["links"], f"{out_dir}/topology_links", ["graph"], graph_nodes)
    write_partitioned(parts["ases"], f"{out_dir}/ases", ["graph"], rerun=graph_nodes)
    write_partitioned(parts["dropped"], f"{out_dir}/dropped_links", ["graph"], rerun=graph_nodes)
    g.write_topologies(parts["ases"], links, f"{out_dir}/topologies")
    return links


def topology_build(files: DataFrame, ases: DataFrame, edges: DataFrame, out_dir: str) -> DataFrame:
    """Normalise topologies, quarantine rejects, write violations and per-AS documents; return interfaces."""
    _, bad_ases = t.normalize_ases(ases)
    _, bad_links = t.normalize_links(edges)
    _, unknown = t.half_edges(edges, files)
    write_partitioned(bad_ases, f"{out_dir}/quarantine_ases", ["topo"], rerun=ases)
    write_partitioned(bad_links.unionByName(unknown.select(
        "topo", "link_ord", F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"), "reason"
    )), f"{out_dir}/quarantine_links", ["topo"], rerun=edges)
    write_partitioned(t.audit_topology(ases, edges, files), f"{out_dir}/violations", ["topo"], rerun=edges)
    built = materialize(t.build_interfaces(edges, files))
    t.write_as_documents(t.as_documents(ases, edges, files, built), f"{out_dir}/as_documents")
    return write_and_keep(t.topology_interfaces(edges, files, built), f"{out_dir}/interfaces", ["topo"], edges)


# ---------------------------------------------------------------- raw files


def device_log_files(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Read the device logs of all run folders into one typed table; write the rejected records."""
    logs, rejected = device_logs(raw.read_phase_records(spark, root), raw.read_checkpoint_records(spark, root))
    write_partitioned(rejected, f"{out_dir}/rejected", ["run"], rerun=raw.run_folders(spark, root))
    return logs


def run_folder_evaluation(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Evaluate the raw folders of runs: number, median and maximum of every latency, reach and usage figure.

    Latency totals, pair latencies and pod summaries are written; they replace
    what an earlier evaluation of the same runs has left.
    """
    with settings(spark, COMPILED_METHODS | SMALL_FILES):
        return _run_figures(spark, root, out_dir)


def _run_figures(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    runs = raw.run_folders(spark, root)
    totals = write_and_keep(
        phase_totals(raw.read_phase_records(spark, root)), f"{out_dir}/latency_totals", ["run", "metric"], runs
    )
    pairs = write_and_keep(
        c.connectivity_latency(c.connectivity_lines(raw.read_reach_lines(spark, root))), f"{out_dir}/pair_latency",
        ["run"], runs,
    )
    pods = write_and_keep(
        u.usage_peak_median(u.normalize_usage(raw.read_usage_samples(spark, root))[0]), f"{out_dir}/usage_summary",
        ["run", "metric"], runs,
    )

    def values(df: DataFrame, kind: str, metric: str, device_type: str, value: str) -> DataFrame:
        return df.selectExpr("run", f"'{kind}' AS kind", f"{metric} AS metric", f"{device_type} AS device_type",
                             f"{value} AS value")

    figures = (
        values(totals, "latency", "metric", "'all'", "total")
        .unionByName(values(pairs, "reach", "'reach'", "'all'", "seconds"))
        .unionByName(values(pods, "usage", "metric", "device_type", "peak"))
    )
    return exact_quantiles(figures, ["run", "kind", "metric", "device_type"], "value", {"median": 0.5, "max": 1.0})


def graph_files_to_topologies(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Convert graph files to topology documents that the emulation can start from; return their ASes.

    Links that no document holds and warnings about incomplete elements are written as reports.
    """
    nodes, links = raw.read_graph_nodes(spark, root), raw.read_graph_links(spark, root)
    parts = g.reduce_graph(g.graph_nodes_ingest(nodes), g.graph_links_ingest(links))
    kept = materialize(parts["links"])
    ases = materialize(g.emulation_ases(parts["ases"], kept))
    write_partitioned(parts["dropped"], f"{out_dir}/dropped_links", ["graph"], rerun=nodes)
    write_partitioned(g.audit_graph(nodes, links), f"{out_dir}/warnings", ["graph"], rerun=nodes)
    g.write_topologies(ases, kept, f"{out_dir}/topologies")
    return ases


def topology_files(spark: SparkSession, pattern: str, out_dir: str) -> DataFrame:
    """Read all topology files that match ``pattern`` into one table of ASes and links.

    Files that can't be read are written as a report with the reason.
    """
    table, unreadable = read_topology_files(spark, pattern)
    unreadable.write.mode("overwrite").parquet(f"{out_dir}/unreadable")
    return table


def control_plane_usage(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Compare the CPU and memory that the devices of each control plane use, over the exports of all runs.

    Samples that are no numbers are written as a report with the reason.
    """
    samples = materialize(raw.read_usage_samples(spark, root).where(F.col("metric").isin("cpu", "mem")))
    clean, rejects = u.normalize_usage(samples)
    write_partitioned(rejects, f"{out_dir}/rejects", ["run"], rerun=raw.run_folders(spark, root))
    return u.control_plane_usage(clean)
