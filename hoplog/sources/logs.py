"""Typed ingestion of the per-device logs.

The phase log holds up to seven phase durations per logged step; the checkpoint
log holds a list of checkpoint times per beacon-handling step.  Both are typed
here once, with unusable rows split off into a quarantine table instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplog.functions.names import device_type_of, profile_of
from hoplog.functions.parse import evaluated_once, int_text, nan_to_null, parse_times, time_entries
from hoplog.session import materialize

PHASES = [f"d{i}" for i in range(7)]

PHASE_LOG_COLUMNS = [
    "run", "profile", "device", "device_type", "action", "id", "next_id", "n", "time", "size", *PHASES,
]

STAMP_LOG_COLUMNS = [
    "run", "device", "device_type", "action", "id", "seg_id", "next_id", "times", "n_times",
]


def type_phase_log(raw: DataFrame) -> DataFrame:
    """Type every phase-log row: item count as int, NaN phases as NULL, profile and device type."""
    return raw.select(
        "run",
        profile_of("run").alias("profile"),
        "device",
        device_type_of("device").alias("device_type"),
        "action",
        "id",
        "next_id",
        int_text("data").alias("n"),
        "time",
        F.col("size").cast("int").alias("size"),
        *[nan_to_null(F.col(d).cast("double")).alias(d) for d in PHASES],
    )


def ingest_phase_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed phase log and its quarantine (rows without a time, with a reason)."""
    typed = type_phase_log(raw)
    clean = typed.where(F.col("time").isNotNull())
    quarantine = typed.where(F.col("time").isNull()).withColumn("reason", F.lit("time is NULL"))
    return clean, quarantine


def segment_of(id_col) -> F.Column:
    """Second blank-separated token of a beacon id, NULL if there is none."""
    parts = F.split(F.trim(F.col(id_col) if isinstance(id_col, str) else id_col), r"\s+")
    return F.try_element_at(parts, F.lit(2))


def _parsed_stamps(raw: DataFrame) -> DataFrame:
    """Rows with their parsed ``times`` and a ``_bad`` flag, each time array parsed once."""
    times = parse_times(time_entries("time_array"))
    return raw.select(
        "run",
        "device",
        device_type_of("device").alias("device_type"),
        "action",
        "id",
        segment_of("id").alias("seg_id"),
        "next_id",
        "time_array",
        evaluated_once(times.alias("times")),
    ).withColumn("_bad", F.exists("times", lambda t: t.isNull()))


def ingest_stamp_log(raw: DataFrame, *, store: bool = False) -> tuple[DataFrame, DataFrame]:
    """Checkpoint log with parsed time arrays, and the rows whose arrays do not parse.

    The array text loses its brackets, is split on commas, entries are trimmed
    and blanks dropped, and each entry is parsed as a UTC instant.  A row with
    a non-blank entry that is not a time goes to quarantine with a reason.
    Jobs that read the log several times ``store`` the parsed rows first.
    """
    parsed = _parsed_stamps(raw)
    if store:
        # only rejected rows need their text again
        parsed = materialize(parsed.withColumn("time_array", F.when(F.col("_bad"), F.col("time_array"))))
    bad = F.col("_bad")
    clean = parsed.where(~bad).select(
        *STAMP_LOG_COLUMNS[:-1], F.size("times").alias("n_times")
    )
    quarantine = parsed.where(bad).select(
        "run", "device", "action", "id", "next_id", "time_array",
        F.lit("time entry does not parse").alias("reason"),
    )
    return clean, quarantine


def stamp_log(raw: DataFrame) -> DataFrame:
    """The parsed checkpoint log without its quarantine."""
    return ingest_stamp_log(raw)[0]


def device_logs(phase_records: DataFrame, checkpoint_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both kinds of device log as one typed table, and the records whose times don't parse.

    Columns that a kind of log lacks are NULL.  The parsed checkpoint records are
    stored, so both results take them from one reading.
    """
    common = ["run", "device", "action", "id", "next_id"]
    steps = type_phase_log(phase_records).select(
        *common, F.lit("phase").alias("log"), "n", "time", "size", F.array(*PHASES).alias("durations")
    )
    stamps, rejected = ingest_stamp_log(checkpoint_records, store=True)
    stamps = stamps.select(*common, F.lit("checkpoint").alias("log"), "times")
    return steps.unionByName(stamps, allowMissingColumns=True).select(
        "run", "device", "log", "action", "id", "next_id", "n", "time", "size", "durations", "times"
    ), rejected
