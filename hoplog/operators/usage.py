"""Resource usage of the emulated devices: CPU cores, memory bytes, network rates.

Samples arrive as text (``0.0213``, ``24.1 MiB``, ``3.2 kB/s``).  They are
converted once with native expressions; unreadable text is split off with a
reason.  Summaries use the distributed exact statistics of
:mod:`hoplog.functions.stats`, so a pod or device type with most samples does
not land on one executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplog.functions.names import (
    isd_as_of_device, pod_device, pod_device_type, pod_hostname, pod_label, profile_of,
    device_type_of,
)
from hoplog.functions.parse import DECIMAL_TEXT, byte_factor, evaluated_once
from hoplog.functions.stats import ecdf, exact_quantiles, pooled_stats, small_side, stored_quantiles
from hoplog.session import materialize

CLEAN_COLUMNS = ["run", "metric", "time", "pod", "value"]
SIZE_TEXT = r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*([A-Za-z]*)$"


def _converted(usage: DataFrame) -> DataFrame:
    raw = F.trim("raw")
    metric = F.col("metric")
    text = F.when(metric.isin("net_rx", "net_tx"), F.regexp_replace(raw, r"/s$", "")).otherwise(raw)
    number = F.regexp_extract(text, SIZE_TEXT, 1)
    unit = F.regexp_extract(text, SIZE_TEXT, 2)
    sized = text.rlike(SIZE_TEXT)
    factor = byte_factor(unit)
    cpu_ok = raw.rlike(DECIMAL_TEXT)
    size_ok = sized & factor.isNotNull()
    value = (
        F.when(metric == "cpu", F.when(cpu_ok, raw.try_cast("double")))
        .when(metric.isin("mem", "net_rx", "net_tx"), F.when(size_ok, F.floor(number.try_cast("double") * factor).cast("double")))
    )
    ok = F.when(metric == "cpu", cpu_ok).when(metric.isin("mem", "net_rx", "net_tx"), size_ok).otherwise(F.lit(False))
    reason = (
        F.when(~metric.isin("cpu", "mem", "net_rx", "net_tx"), "unknown metric")
        .when(raw == "", "empty sample")
        .when(metric == "cpu", "not a decimal number")
        .when(~sized, "not a number with a unit")
        .otherwise("unknown unit")
    )
    return usage.select(
        "run", "metric", "time", "pod", "raw",
        evaluated_once(
            F.when(F.col("raw").isNull(), F.lit(None).cast("double")).otherwise(value).alias("value"),
            (F.col("raw").isNull() | ok).alias("_ok"),
        ),
    ).withColumn("_reason", reason)


def normalize_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Samples converted to cores, bytes or bytes per second; unreadable samples with a reason.

    A NULL sample stays as a NULL value.
    """
    conv = _converted(usage)
    clean = conv.where("_ok").select(*CLEAN_COLUMNS)
    rejects = conv.where(~F.col("_ok")).select(
        "run", "metric", "time", "pod", "raw", F.col("_reason").alias("reason")
    )
    return clean, rejects


def device_samples(clean: DataFrame) -> DataFrame:
    """Clean samples of device pods (``kathara-<cs|br|sd|rac>...``) with their device type."""
    return clean.withColumn("device_type", pod_device_type("pod")).where(F.col("device_type").isNotNull())


def usage_peak_median(clean: DataFrame) -> DataFrame:
    """Peak and exact median per run, metric and device pod (two pods of one device stay apart)."""
    keys = ["run", "metric", "device_type", "pod"]
    # peaks and ranks both read the converted samples; convert the text once
    s = materialize(device_samples(clean).select(*keys, "value"))
    peaks = s.groupBy(*keys).agg(F.max("value").alias("peak"))
    med = stored_quantiles(s.where(F.col("value").isNotNull() & ~F.isnan("value")), keys, "value", {"median": 0.5}).drop("n")
    return peaks.join(med, keys, "left").select(*keys, "peak", "median")


def usage_type_windows(clean: DataFrame, width: str = "1 minute") -> DataFrame:
    """Load per device type over a run: per tumbling window, pods reporting and their summed and largest mean.

    Each device pod's samples are first averaged within the window, so a pod
    sampled more often does not weigh more; both steps are combinable
    aggregates, so no pod or type is gathered in one task.
    """
    s = device_samples(clean).where(F.col("value").isNotNull())
    window = F.window("time", width)["start"].alias("window_start")
    per_pod = s.groupBy("run", "metric", "device_type", "pod", window).agg(F.avg("value").alias("_mean"))
    return per_pod.groupBy("run", "metric", "device_type", "window_start").agg(
        F.count(F.lit(1)).alias("n_pods"),
        F.sum("_mean").alias("total"),
        F.max("_mean").alias("max_pod"),
    )


def pooled_samples(clean: DataFrame) -> DataFrame:
    """Device samples pooled by type: daemons never count, workers not in scion runs."""
    s = device_samples(clean)
    excluded = (F.col("device_type") == "sd") | ((F.col("device_type") == "rac") & (profile_of("run") == "scion"))
    return s.where(~excluded)


def pooled_usage_summary(clean: DataFrame) -> DataFrame:
    """n, mean and exact P95 of pooled samples per run, metric and device type."""
    keys = ["run", "metric", "device_type"]
    return pooled_stats(pooled_samples(clean), keys, "value", {"p95": 0.95}).select(*keys, "n", "mean", "p95")


def control_plane_usage(clean: DataFrame) -> DataFrame:
    """What the devices of each control plane use: pooled samples of all its runs per metric and device type.

    ``n_runs`` counts the runs that have a value.
    """
    keys = ["profile", "metric", "device_type"]
    s = materialize(
        pooled_samples(clean).where(F.col("value").isNotNull()).select(profile_of("run").alias("profile"), "run", *keys[1:], "value")
    )
    runs = s.groupBy(*keys).agg(F.countDistinct("run").alias("n_runs"))
    stats = pooled_stats(s, keys, "value", {"median": 0.5, "p95": 0.95})
    return runs.join(stats, keys).select(*keys, "n_runs", "n", "mean", "median", "p95")


def approx_usage_p95(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact n and mean, sketch-based P95 of pooled samples per run, metric and device type."""
    s = pooled_samples(clean).where(F.col("value").isNotNull())
    return s.groupBy("run", "metric", "device_type").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.95, accuracy).alias("p95"),
    )


def pooled_usage_cdf(clean: DataFrame) -> DataFrame:
    """Curve of the pooled samples per run, metric and device type, p = i/(n-1)."""
    return ecdf(pooled_samples(clean), ["run", "metric", "device_type"], "value", unbiased=True)


def _series(pm: DataFrame) -> DataFrame:
    return pm.select(
        "run", "metric", "device_type",
        F.inline(F.array(
            F.struct(F.lit("peak").alias("statistic"), F.col("peak").alias("value")),
            F.struct(F.lit("median").alias("statistic"), F.col("median").alias("value")),
        )),
    ).where(F.col("value").isNotNull())


def usage_cdf(pm: DataFrame) -> DataFrame:
    """Curves of pod peaks and medians per run, metric, device type and statistic (p = i/n, last 1)."""
    return ecdf(_series(pm), ["run", "metric", "device_type", "statistic"], "value")


def usage_series_summary(pm: DataFrame) -> DataFrame:
    """Median and minimum of each pod-summary series in a display unit shared across runs.

    The unit follows the largest per-run median M of the series over all runs:
    GB above 1e9, MB above 1e6, KB above 1e3, else B; CPU is shown in percent.
    Worker (``rac``) peaks and medians share the unit of the larger M.
    """
    keys = ["run", "metric", "device_type", "statistic"]
    s = _series(pm)
    per_run = exact_quantiles(s, keys, "value", {"median": 0.5}).join(
        s.groupBy(*keys).agg(F.min("value").alias("min")), keys
    )
    m = per_run.groupBy("metric", "device_type", "statistic").agg(F.max("median").alias("_m"))
    m_rac = m.groupBy("metric", "device_type").agg(F.max("_m").alias("_m_all"))
    scale = (
        m.join(m_rac, ["metric", "device_type"])
        .select(
            "metric", "device_type", "statistic",
            F.when(F.col("device_type") == "rac", F.col("_m_all")).otherwise(F.col("_m")).alias("_m"),
        )
    )
    unit = (
        F.when(F.col("metric") == "cpu", "%")
        .when(F.col("_m") > 1e9, "GB").when(F.col("_m") > 1e6, "MB").when(F.col("_m") > 1e3, "KB")
        .otherwise("B")
    )
    divisor = (
        F.when(F.col("_m") > 1e9, 1e9).when(F.col("_m") > 1e6, 1e6).when(F.col("_m") > 1e3, 1e3)
        .otherwise(1.0)
    )

    def scaled(c: str):
        return F.when(F.col("metric") == "cpu", F.col(c) * 100.0).otherwise(F.col(c) / divisor)

    return per_run.join(scale, ["metric", "device_type", "statistic"]).select(
        *keys, unit.alias("unit"), scaled("median").alias("median"), scaled("min").alias("min")
    )


BINARY_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def rescale_memory(clean: DataFrame) -> DataFrame:
    """Memory samples per device type in the binary unit of the smallest run mean."""
    s = device_samples(clean).where((F.col("metric") == "mem") & F.col("value").isNotNull())
    means = s.groupBy("device_type", "run").agg(F.avg("value").alias("_mean"))
    m = means.groupBy("device_type").agg(F.min("_mean").alias("_m"))
    k = F.lit(0)
    for i in range(1, len(BINARY_UNITS)):
        k = F.when(F.col("_m") >= float(1024**i), F.lit(i)).otherwise(k)
    units = m.select(
        "device_type",
        F.element_at(F.array(*[F.lit(u) for u in BINARY_UNITS]), k + 1).alias("unit"),
        F.pow(F.lit(1024.0), k).alias("_size"),
    )
    return s.join(small_side(materialize(units)), "device_type").select(
        "run", "pod", "device_type", "time", (F.col("value") / F.col("_size")).alias("value"), "unit"
    )


CATALOG_COLUMNS = ["run", "pod", "hostname", "device", "label", "device_type", "isd_as"]


def device_catalog(usage: DataFrame, log_devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Device dimension linking usage pods and log devices per run, and the rejected pods.

    Pods are matched to log devices by the device name their pod name encodes;
    devices seen only in the logs keep NULL pod columns.
    """
    pods = usage.select("run", "pod").distinct()
    named = pods.select(
        "run", "pod",
        pod_hostname("pod").alias("hostname"),
        pod_device("pod").alias("device"),
        pod_label("pod").alias("label"),
    ).withColumn("device_type", device_type_of("device"))
    is_device_pod = F.col("pod").startswith("kathara-")
    good = named.where(is_device_pod & F.col("device_type").isNotNull())
    rejects = named.where(~is_device_pod | F.col("device_type").isNull()).select(
        "run", "pod",
        F.when(~is_device_pod, "not a device pod").otherwise("unknown device type").alias("reason"),
    )
    logs = log_devices.select("run", "device").distinct()
    joined = good.join(logs, ["run", "device"], "full_outer")
    return (
        joined.select(
            "run", "pod", "hostname", "device", "label",
            F.coalesce("device_type", device_type_of("device")).alias("device_type"),
            isd_as_of_device("device").alias("isd_as"),
        ),
        rejects,
    )
