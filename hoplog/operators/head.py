"""Trial-run inputs: the first half of every device log file.

Log order is file order, taken from the scan itself (``_metadata.file_path``
and ``_metadata.row_index``), so no sort by time reorders late rows.  The cut
of each device log is found with the distributed ranking of
:mod:`hoplog.functions.stats`; rows are then kept with a join against one
threshold row per log, so no log is gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplog.functions.stats import group_ranks, small_side
from hoplog.session import materialize

def with_file_order(scan: DataFrame) -> DataFrame:
    """Add ``log_ord``: a key increasing in file order across all files of a parquet scan.

    The key is the struct ``(file path, row index in the file)``; structs compare
    field by field, so no window or numbering of files is needed.  ``scan`` must
    come straight from ``spark.read`` so the file metadata is available.
    """
    return scan.withColumn(
        "log_ord",
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def head_fraction(ordered: DataFrame, file_keys: Sequence[str] = ("run", "device"),
                  fraction: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Rows among the first ``floor(L * fraction)`` lines of each log, where ``L`` counts the header line.

    Returns the kept rows (without ``log_ord``) and a per-log summary
    ``(<file_keys>, n_lines, n_kept)``.
    """
    keys = list(file_keys)
    ranked = group_ranks(ordered, keys, "log_ord", as_double=False)
    keep = F.floor((F.col("n") + 1) * F.lit(float(fraction))).cast("long")
    cuts = ranked.where(F.col("rank") == keep - 1).select(*keys, F.col("log_ord").alias("_cut"))
    kept = ordered.join(small_side(materialize(cuts)), keys).where(F.col("log_ord") <= F.col("_cut")).drop("_cut")
    counts = ordered.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"))
    summary = counts.select(
        *keys, "n_lines", F.floor((F.col("n_lines") + 1) * F.lit(float(fraction))).cast("long").alias("n_kept")
    )
    return kept.drop("log_ord"), summary
