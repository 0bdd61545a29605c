"""The named queries: each takes a SparkSession and the folder holding the
experiment tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write result tables put them under the session's output folder
(``spark.hoplog.outputDir``, else ``hoplog-output`` beside
``spark.checkpoint.dir``), one sub-folder per query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplog.functions.names import profile_of
from hoplog.functions.stats import exact_quantiles
from hoplog.operators import (
    beacons, completeness, graph, head, stages, usage,
)
from hoplog.plans import reports
from hoplog.session import load_table, output_path, state_path
from hoplog.sources import logs
from hoplog.sources.results import write_and_keep, write_partitioned


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


# ---------------------------------------------------------------- phase log


def phase_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed phase log of all runs; rows without a time are quarantined with a reason."""
    raw = _t(spark, data_dir, "phase_records")
    clean, quarantine = logs.ingest_phase_log(raw)
    base = output_path(spark, "phase_log_ingest")
    write_partitioned(quarantine, f"{base}/quarantine", ["run"], rerun=raw)
    return write_and_keep(clean, f"{base}/log", ["run"], raw).select(*logs.PHASE_LOG_COLUMNS)


def phase_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole latency job: totals written per run and metric, then box statistics per run and metric."""
    return reports.phase_latency_report(
        _t(spark, data_dir, "phase_records"), output_path(spark, "phase_latency_report")
    )


# ---------------------------------------------------------- checkpoint log

def _stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.stamp_log(_t(spark, data_dir, "checkpoint_records"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return beacons.beacon_events(_stamps(spark, data_dir))


def stamp_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint log with parsed time arrays; unparsable rows quarantined with a reason."""
    raw = _t(spark, data_dir, "checkpoint_records")
    clean, quarantine = logs.ingest_stamp_log(raw)
    base = output_path(spark, "stamp_log_ingest")
    write_partitioned(quarantine, f"{base}/quarantine", ["run"], rerun=raw)
    return write_and_keep(clean, f"{base}/log", ["run"], raw)


def worker_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic or Static routing-algorithm workers per run."""
    return stages.worker_mode(_stamps(spark, data_dir))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named stage durations of every checkpoint row."""
    return stages.stage_durations(_stamps(spark, data_dir))


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics and mean per run, action and stage."""
    return stages.stage_summary(stages.stage_durations(_stamps(spark, data_dir)))


def stage_breakdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole checkpoint job: parse, worker mode, stage durations written, summary per run."""
    return reports.stage_breakdown_report(
        _t(spark, data_dir, "checkpoint_records"), output_path(spark, "stage_breakdown_report")
    )


def profile_stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled stage statistics per profile, action and stage."""
    return stages.profile_stage_comparison(stages.stage_durations(_stamps(spark, data_dir)))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean duration per action and run."""
    return stages.compare_runs(_stamps(spark, data_dir))


def device_diff(spark: SparkSession, data_dir: str, run_a: str | None = None, run_b: str | None = None) -> DataFrame:
    """Control services present in only one of two runs (by default the first and last run by name)."""
    raw = _t(spark, data_dir, "checkpoint_records")
    if run_a is None or run_b is None:
        bounds = raw.agg(F.min("run").alias("a"), F.max("run").alias("b")).first()
        run_a, run_b = run_a or bounds["a"], run_b or bounds["b"]
    return stages.device_diff(raw, run_a, run_b)


def unprocessed_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received beacons never processed by a worker, counted per run; the rows are written."""
    raw = _t(spark, data_dir, "checkpoint_records")
    rows = stages.unprocessed_received(raw)
    kept = write_and_keep(rows, output_path(spark, "unprocessed_beacons"), ["run"], raw)
    return stages.unprocessed_counts(raw, kept)


def approx_distinct_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and approximate distinct beacon ids per run and action."""
    return stages.approx_distinct_beacons(_t(spark, data_dir, "checkpoint_records"))


def beacon_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Originated, Received and Propagated rows with start, end and segment."""
    return _events(spark, data_dir)


def originations(spark: SparkSession, data_dir: str, origins: list[str] | None = None) -> DataFrame:
    """Originated beacon events of the given origin ASes (all origins by default)."""
    return beacons.originations(_events(spark, data_dir), origins)


def shared_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments originated by several devices of a run."""
    return beacons.shared_segments(_events(spark, data_dir))


def exclusive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments only one device of a run originates."""
    return beacons.exclusive_segments(_events(spark, data_dir))


def direct_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arrival per device of an origin's exclusive-segment beacons."""
    return beacons.direct_arrivals(_events(spark, data_dir))


def attribute_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-segment rows attributed to origins by following hops to the fixpoint."""
    return beacons.attribute_origin(_events(spark, data_dir))


def origin_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convergence seconds per origin device."""
    return beacons.origin_convergence(_events(spark, data_dir))


def network_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slowest origin's convergence per run."""
    return beacons.network_convergence(beacons.origin_convergence(_events(spark, data_dir)))


def convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole convergence job: per-origin values written, network value per run returned."""
    return reports.convergence_report(_t(spark, data_dir, "checkpoint_records"), output_path(spark, "convergence_report"))


def convergence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve of beacon arrival delays over origin and device pairs, per run."""
    return beacons.convergence_curve(_events(spark, data_dir))


def convergence_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network convergence of all runs compared per control-plane profile."""
    return beacons.convergence_by_profile(
        beacons.network_convergence(beacons.origin_convergence(_events(spark, data_dir)))
    )


def beacon_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device each beacon id came from."""
    return beacons.beacon_roots(_t(spark, data_dir, "checkpoint_records"))


def beacon_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole lineage job: the tree of every originated beacon, written by run."""
    return reports.beacon_tree_report(_t(spark, data_dir, "checkpoint_records"), output_path(spark, "beacon_tree_report"))


def hop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beacon hop time statistics per run and directed device pair."""
    return beacons.hop_delays(_events(spark, data_dir))


def beacon_reach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices and hops the beacon trees of each run reach."""
    return beacons.beacon_reach_summary(beacons.beacon_trees(_t(spark, data_dir, "checkpoint_records")))


def origin_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged lineage of everything each origin device sent."""
    return beacons.origin_span(_t(spark, data_dir, "checkpoint_records"))


# ------------------------------------------------------------- reachability


def connectivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole reachability job: latencies, missing peers and audit written; curves returned."""
    return reports.connectivity_report(_t(spark, data_dir, "reach_lines"), output_path(spark, "connectivity_report"))


# -------------------------------------------------------------------- usage


def _clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.normalize_usage(_t(spark, data_dir, "usage_samples"))[0]


def normalize_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage samples as numbers; unreadable samples written with a reason."""
    samples = _t(spark, data_dir, "usage_samples")
    clean, rejects = usage.normalize_usage(samples)
    write_partitioned(rejects, output_path(spark, "normalize_usage", "rejects"), ["run"], rerun=samples)
    return clean


def usage_peak_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and median per run, metric and device pod."""
    return usage.usage_peak_median(_clean_usage(spark, data_dir))


def pooled_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and P95 of pooled samples per run, metric and device type."""
    return usage.pooled_usage_summary(_clean_usage(spark, data_dir))


def approx_usage_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based P95 of pooled samples per run, metric and device type."""
    return usage.approx_usage_p95(_clean_usage(spark, data_dir))


def usage_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pod-summary series in a display unit shared across runs."""
    return usage.usage_series_summary(usage.usage_peak_median(_clean_usage(spark, data_dir)))


def rescale_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory samples in the binary unit of the smallest run mean per device type."""
    return usage.rescale_memory(_clean_usage(spark, data_dir))


def usage_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves of pod peaks and medians."""
    return usage.usage_cdf(usage.usage_peak_median(_clean_usage(spark, data_dir)))


def pooled_usage_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve of pooled samples per run, metric and device type."""
    return usage.pooled_usage_cdf(_clean_usage(spark, data_dir))


def usage_type_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type and one-minute window: pods reporting, summed and largest pod mean."""
    return usage.usage_type_windows(_clean_usage(spark, data_dir))


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole usage job: rejects, summaries and curves written; summaries returned."""
    return reports.usage_report(_t(spark, data_dir, "usage_samples"), output_path(spark, "usage_report"))


def device_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device dimension linking pods, log devices and ASes; rejected pods written with a reason."""
    log_devices = _t(spark, data_dir, "phase_records").select("run", "device").unionByName(
        _t(spark, data_dir, "checkpoint_records").select("run", "device")
    )
    samples = _t(spark, data_dir, "usage_samples")
    catalog, rejects = usage.device_catalog(samples, log_devices)
    write_partitioned(rejects, output_path(spark, "device_catalog", "rejected_pods"), ["run"], rerun=samples)
    return catalog


# -------------------------------------------------------------------- graphs


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_nodes_ingest(_t(spark, data_dir, "graph_nodes"))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_links_ingest(_t(spark, data_dir, "graph_links"))


def graph_nodes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph vertices with id, interface count and numeric properties."""
    return _nodes(spark, data_dir)


def graph_links_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph links in file order with their properties."""
    return _links(spark, data_dir)


def audit_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings for graph records with too few child elements."""
    return graph.audit_graph(_t(spark, data_dir, "graph_nodes"), _t(spark, data_dir, "graph_links"))


def top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 nodes per graph by interface count, and the rest."""
    return graph.top_nodes(_nodes(spark, data_dir))


def name_ases(spark: SparkSession, data_dir: str) -> DataFrame:
    """AS table of each graph."""
    return graph.name_ases(graph.top_nodes(_nodes(spark, data_dir)))


def induced_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between core nodes kept, the rest reported."""
    return graph.induced_links(_links(spark, data_dir), graph.top_nodes(_nodes(spark, data_dir)))


def cap_parallel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 50 links per unordered node pair."""
    return graph.cap_parallel_links(_links(spark, data_dir))


def number_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topology links with numbered router ports."""
    return graph.reduce_graph(_nodes(spark, data_dir), _links(spark, data_dir))["links"]


def core_network_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reachable core nodes and distances to them, per core node of each reduced graph."""
    return graph.core_network_reach(_nodes(spark, data_dir), _links(spark, data_dir))


def graph_to_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole graph job: AS table, dropped links and topology documents written; links returned."""
    return reports.graph_to_topology(
        _t(spark, data_dir, "graph_nodes"), _t(spark, data_dir, "graph_links"), output_path(spark, "graph_to_topology")
    )


def write_topologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One topology document per reduced graph; returns the written lines."""
    parts = graph.reduce_graph(_nodes(spark, data_dir), _links(spark, data_dir))
    return graph.write_topologies(parts["ases"], parts["links"], output_path(spark, "write_topologies"))


def write_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph links written as link elements per graph; returns the elements."""
    return graph.write_graph_links(_links(spark, data_dir), output_path(spark, "write_graph_links"))


# ---------------------------------------------------------------- topologies


def _topo(spark: SparkSession, data_dir: str):
    return (_t(spark, data_dir, "topo_files"), _t(spark, data_dir, "topo_ases"), _t(spark, data_dir, "topo_edges"))


def _topologies(*tables: DataFrame) -> DataFrame:
    """Names of all topologies that any of the tables holds."""
    return reduce(DataFrame.unionByName, [t.select("topo") for t in tables])


def topology_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole topology job: quarantine, violations and documents written; interfaces returned."""
    files, ases, edges = _topo(spark, data_dir)
    return reports.topology_build(files, ases, edges, output_path(spark, "topology_build"))


# ------------------------------------------------------------- cross-table


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and AS, whether its logs, usage samples and reachability records are all there."""
    return completeness.run_completeness(
        _t(spark, data_dir, "phase_records"), _t(spark, data_dir, "checkpoint_records"),
        _t(spark, data_dir, "usage_samples"), _t(spark, data_dir, "reach_lines"),
    )


# ------------------------------------------------- trial inputs and results


def head_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """First half of every device's phase and checkpoint log, written; per-log line counts returned."""

    out = []
    for table in ("phase_records", "checkpoint_records"):
        log = _t(spark, data_dir, table)
        kept, summary = head.head_fraction(head.with_file_order(log))
        write_partitioned(kept, output_path(spark, "head_fraction", table), ["run"], rerun=log)
        out.append(summary.select(F.lit(table).alias("log"), "run", "device", "n_lines", "n_kept"))
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------- streaming
#
# Each query keeps its progress by name and input folder; a later call over the
# same folder goes on from there and reads only files that are new.
