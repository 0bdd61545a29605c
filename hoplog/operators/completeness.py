"""Which ASes of a run left all the records that its evaluation needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplog.functions.names import isd_as_of_element, pod_device, pod_device_type
from hoplog.operators.connectivity import connectivity_audit

FLAGS = ("has_phase_log", "has_checkpoint_log", "has_usage", "reach_complete")


def _seen(table: DataFrame, name: Column, flag: str, value: Column | None = None) -> DataFrame:
    """One row per distinct run and element name of ``table``, with ``flag`` set to ``value`` (true by default)."""
    names = table.select("run", name.alias("_name"), (F.lit(True) if value is None else value).alias("_value"))
    return names.distinct().select(
        "run", isd_as_of_element("_name").alias("isd_as"),
        *[(F.col("_value") if f == flag else F.lit(False)).alias(f) for f in FLAGS],
    ).where(F.col("isd_as").isNotNull())


def missing_peers(reach_lines: DataFrame) -> DataFrame:
    """Per run and AS with a reachability file, how many other ASes with a file its own files never name."""
    stem = F.regexp_replace("file", r"\.txt$", "")
    line = F.trim("line")
    peer = F.when(line.contains("_"), F.regexp_extract(line, r"^(.*)_[^_]*$", 1))
    named = reach_lines.select("run", isd_as_of_element(stem).alias("isd_as"), peer.alias("peer")).where(
        F.col("isd_as").isNotNull()
    ).distinct()
    owners = named.select("run", "isd_as").distinct()
    sizes = owners.groupBy("run").agg(F.count(F.lit(1)).alias("_owners"))
    found = (
        named.where(F.col("peer") != F.col("isd_as"))
        .join(owners.withColumnRenamed("isd_as", "peer"), ["run", "peer"], "left_semi")
        .groupBy("run", "isd_as").agg(F.count(F.lit(1)).alias("_found"))
    )
    return owners.join(sizes, "run").join(found, ["run", "isd_as"], "left").select(
        "run", "isd_as", (F.col("_owners") - 1 - F.coalesce("_found", F.lit(0))).alias("missing_peers")
    )


def run_completeness(phase_log: DataFrame, checkpoint_log: DataFrame, usage: DataFrame,
                     reach_lines: DataFrame) -> DataFrame:
    """One row per run and AS seen in any table: which records it has and whether they suffice.

    Every table is reduced to its distinct names before anything is joined, so
    the joins see devices and ASes, never log rows.  Names that no element of
    the testbed bears are ignored.
    """
    pods = usage.where(pod_device_type("pod").isNotNull())
    files = connectivity_audit(reach_lines)
    seen = (
        _seen(phase_log, F.col("device"), "has_phase_log")
        .unionByName(_seen(checkpoint_log, F.col("device"), "has_checkpoint_log"))
        .unionByName(_seen(pods, pod_device("pod"), "has_usage"))
        .unionByName(_seen(files, F.regexp_replace("file", r"\.txt$", ""), "reach_complete", F.col("complete")))
    )
    flags = seen.groupBy("run", "isd_as").agg(*[F.bool_or(f).alias(f) for f in FLAGS])
    complete = F.coalesce(F.col("missing_peers") == 0, F.lit(False))
    for flag in FLAGS:
        complete = complete & F.col(flag)
    return flags.join(missing_peers(reach_lines), ["run", "isd_as"], "left").select(
        "run", "isd_as", *FLAGS, "missing_peers", complete.alias("complete")
    )
