"""Incremental merge, written results, trial heads, sketches and the streaming jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from hoplog.operators.head import head_fraction, with_file_order
from hoplog.plans import queries


def _runs(spark, data_dir):
    phase = spark.read.parquet(os.path.join(data_dir, "phase_records.parquet"))
    return phase, sorted(r.run for r in phase.select("run").distinct().collect())


def _sql_rows(data_dir, sql, cols, where=""):
    return duck(data_dir).execute(f"SELECT {', '.join(cols)} FROM ({sql}) {where}").fetchall()


# ------------------------------------------------------------ incremental merge


# ----------------------------------------------------------------- trial heads


def test_head_fraction_matches_brute_force(spark, odd_dir):
    scan = spark.read.parquet(os.path.join(odd_dir, "checkpoint_records.parquet"))
    kept, summary = head_fraction(with_file_order(scan))
    # brute force: number every row in file order and keep the first floor((lines + 1) / 2) per device log
    rows = [tuple(r) for r in scan.collect()]
    cols = scan.columns
    ri, di = cols.index("run"), cols.index("device")
    seen: dict[tuple, list] = {}
    for r in rows:
        seen.setdefault((r[ri], r[di]), []).append(r)
    want = [r for log in seen.values() for r in log[: (len(log) + 1) // 2]]
    assert_same_rows([tuple(r) for r in kept.select(*cols).collect()], want, cols)
    s = {(r.run, r.device): (r.n_lines, r.n_kept) for r in summary.collect()}
    assert s == {k: (len(v), (len(v) + 1) // 2) for k, v in seen.items()}


# -------------------------------------------------------------------- sketches


def test_approx_distinct_close_to_exact(spark, sf_dir):
    got = {(r.run, r.action): r.distinct_ids for r in queries.approx_distinct_beacons(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute(
        "SELECT run, action, count(DISTINCT id) FROM checkpoint_records GROUP BY ALL"
    ).fetchall()
    for run, action, n in exact:
        assert abs(got[(run, action)] - n) <= max(2, 0.06 * n)


# ------------------------------------------------------------------- streaming


def _split_copy(spark, src_dir, dst_dir, table, n_files):
    """Copy one table into ``n_files`` parquet files, so a stream sees several arrivals."""
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    df.repartition(n_files).write.mode("overwrite").parquet(os.path.join(dst_dir, f"{table}.parquet"))


def test_head_fraction_across_files(spark, sf_dir):
    import pyarrow.parquet as pq

    folder = os.path.join(tempfile.mkdtemp(prefix="head-"), "phase_records.parquet")
    spark.read.parquet(os.path.join(sf_dir, "phase_records.parquet")).repartition(3).write.parquet(folder)
    scan = spark.read.parquet(folder)
    kept, summary = head_fraction(with_file_order(scan))
    # brute force: the files in path order, rows in file order, first floor((lines + 1) / 2) per device log
    seen: dict[tuple, list] = {}
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".parquet")):
        for r in pq.read_table(os.path.join(folder, name)).select(["run", "device", "id", "action"]).to_pylist():
            seen.setdefault((r["run"], r["device"]), []).append((r["run"], r["device"], r["id"], r["action"]))
    want = [r for log in seen.values() for r in log[: (len(log) + 1) // 2]]
    got = [tuple(r) for r in kept.select("run", "device", "id", "action").collect()]
    assert_same_rows(got, want)
    assert {(r.run, r.device): r.n_kept for r in summary.collect()} == {k: (len(v) + 1) // 2 for k, v in seen.items()}
