"""Stage breakdown of beacon handling from the checkpoint log.

Each action lists named stages as spans between two checkpoint indexes
(zero-based; ``-1`` is the last time, ``-2`` the second-last).  The table is
compiled into one ``CASE`` that yields an array of ``(stage, seconds)`` structs
per row, which ``inline`` turns into rows -- a single narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplog.functions.names import profile_of
from hoplog.functions.stats import box_stats, pooled_stats, small_side
from hoplog.session import materialize

LAST, SECOND_LAST = -1, -2

# Stages per action as (stage, from index, to index); zero-based, -1 = last, -2 = second-last.
STAGE_RULES: dict[str, tuple[tuple[str, int, int], ...]] = {
    "Received": (
        ("Duration", 0, LAST), ("Validate", 1, 2), ("Verify", 2, 3), ("PreFilter", 3, 4),
        ("ValAlg", 4, 5), ("Insert", 6, 7),
    ),
    "Propagated": (
        ("Duration", 0, LAST), ("Propagate", 1, LAST), ("Check", 2, 3), ("Filter", 3, 4),
        ("Extend", 4, 5), ("PreMark", 5, 6), ("Sender", 6, 7), ("Send", 7, 8), ("Mark", 8, 9),
    ),
    "Originated": (("Duration", 0, LAST), ("Sender", 0, 1), ("Create", 2, 3), ("Send", 4, 5)),
    "Retrieved": (("Duration", 0, LAST), ("DbGetJob", 0, 1)),
    "Completed": (("Duration", 0, LAST),),
    "Executed": (
        ("Duration", 0, LAST), ("Create", 0, 1), ("PrepMem", 1, 2), ("Exec", 2, 3),
        ("LoadRes", 3, 4), ("ReqProp", 4, 5),
    ),
}

# Worker (Processed) stages common to both modes, then per worker mode.
PROCESSED_STAGES = (("Duration", 0, LAST), ("GetJob", 0, 1), ("JobComplete", SECOND_LAST, LAST))
PROCESSED_MODE_STAGES = {
    "Dynamic": (("GetAlg", 2, 3), ("ExecAlg", 3, 4)),
    "Static": (("ExecAlg", 2, 3),),
}

STAGE_COLUMNS = ["run", "device", "action", "id", "stage", "seconds"]


def _at(times: Column, i: int) -> Column:
    return F.try_element_at(times, F.lit(i + 1 if i >= 0 else i))


def span(times: Column, a: int, b: int) -> Column:
    """``times[b] - times[a]`` in seconds; NULL when either index is missing."""
    return (F.unix_micros(_at(times, b)) - F.unix_micros(_at(times, a))) / F.lit(1e6)


def _spans(times: Column, stages) -> Column:
    return F.array(*[F.struct(F.lit(s).alias("stage"), span(times, a, b).alias("seconds")) for s, a, b in stages])


def worker_mode(stamps: DataFrame) -> DataFrame:
    """``Dynamic`` when every Processed row of the run has exactly 6 times, else ``Static``."""
    return (
        stamps.where(F.col("action") == "Processed")
        .groupBy("run")
        .agg(F.bool_and(F.col("n_times") == 6).alias("_all6"))
        .select("run", F.when(F.col("_all6"), "Dynamic").otherwise("Static").alias("mode"))
    )


def stage_durations(stamps: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """One row per parsed checkpoint row and stage, with the stage's seconds.

    ``Written`` rows give one stage named after their id (first to last time);
    ``Algorithm`` rows give ``Exists`` with exactly two times and ``NotExists``
    with more; ``Processed`` rows take extra stages from their run's worker mode.
    """
    if modes is None:
        modes = worker_mode(stamps)
    t = F.col("times")
    action = F.col("action")
    spans = F.when(action == "Written", F.array(F.struct(F.col("id").alias("stage"), span(t, 0, LAST).alias("seconds"))))
    for act, stages in STAGE_RULES.items():
        spans = spans.when(action == act, _spans(t, stages))
    spans = spans.when(
        action == "Algorithm",
        F.when(F.size(t) == 2, _spans(t, (("Exists", 0, 1),)))
        .when(F.size(t) > 2, _spans(t, (("NotExists", 0, LAST),))),
    )
    dyn = _spans(t, PROCESSED_STAGES + PROCESSED_MODE_STAGES["Dynamic"])
    sta = _spans(t, PROCESSED_STAGES + PROCESSED_MODE_STAGES["Static"])
    spans = spans.when(action == "Processed", F.when(F.col("mode") == "Dynamic", dyn).otherwise(sta))
    with_mode = stamps.join(small_side(materialize(modes)), "run", "left")
    return with_mode.select("run", "device", "action", "id", F.inline_outer(spans)).where(
        F.col("stage").isNotNull()
    ).select(*STAGE_COLUMNS)


def stage_summary(durations: DataFrame) -> DataFrame:
    """Box statistics and mean of each stage per run, action and stage (Written excluded)."""
    keys = ["run", "action", "stage"]
    return box_stats(durations.where(F.col("action") != "Written"), keys, "seconds", with_mean=True)


def profile_stage_comparison(durations: DataFrame) -> DataFrame:
    """Pooled stage statistics per profile, action and stage over all runs (Written excluded)."""
    keys = ["profile", "action", "stage"]
    d = materialize(
        durations.where(F.col("action") != "Written").select(profile_of("run").alias("profile"), "run", "action", "stage", "seconds")
    )
    runs = d.groupBy(*keys).agg(F.countDistinct("run").alias("n_runs"))
    stats = pooled_stats(d, keys, "seconds", {"median": 0.5, "p95": 0.95})
    return runs.join(stats, keys).select(*keys, "n_runs", "n", "mean", "median", "p95")


def compare_runs(stamps: DataFrame) -> DataFrame:
    """Row count and mean first-to-last duration per action and run."""
    dur = span(F.col("times"), 0, LAST)
    return stamps.groupBy("action", "run").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("n_times") > 0, dur)).alias("mean_seconds"),
    )


def device_diff(stamps_or_raw: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Control services (devices starting with ``cs``) present in exactly one of two runs."""
    cs = stamps_or_raw.where(F.col("device").startswith("cs") & F.col("run").isin(run_a, run_b))
    per = cs.groupBy("device").agg(
        F.bool_or(F.col("run") == run_a).alias("_in_a"), F.bool_or(F.col("run") == run_b).alias("_in_b")
    )
    return per.where(F.col("_in_a") != F.col("_in_b")).select(
        "device", F.when(F.col("_in_a"), "a").otherwise("b").alias("present_in")
    )


def unprocessed_received(raw: DataFrame) -> DataFrame:
    """Received rows whose id has no Processed row on any device of the same run."""
    processed = raw.where(F.col("action") == "Processed").select("run", "id").distinct()
    received = raw.where(F.col("action") == "Received")
    return received.join(processed, ["run", "id"], "left_anti")


def unprocessed_counts(raw: DataFrame, unprocessed: DataFrame) -> DataFrame:
    """Per run with Received rows, how many of them were never processed (0 allowed)."""
    runs = raw.where(F.col("action") == "Received").select("run").distinct()
    counts = unprocessed.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return runs.join(counts, "run", "left").select("run", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def approx_distinct_beacons(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimate of distinct ids per run and action."""
    return raw.groupBy("run", "action").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"),
    )
