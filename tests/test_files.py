"""Readers of raw experiment files, on small made-up files."""

import datetime as dt
import os

from pyspark.sql.types import StructType

from hoplog.operators import graph
from hoplog.plans import reports
from hoplog.sources.results import read_partitioned


def _write(root, path, *lines):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as out:
        out.write("\n".join(lines) + "\n")


def _utc(*parts):
    return dt.datetime(*parts)


def test_log_columns_go_by_name(spark, out_dir):
    _write(out_dir, "run-1/phase/cs1 a+b.csv", "ID;Type;Time;Size;Duration 1;Data;Duration 0",
           '"a;""b""";Sent;2026-01-02T03:04:05.000007Z;2;NaN; 7 ;0.5', " x ;Sent;;;;;", "", " x ;Sent;;;;;")
    _write(out_dir, "run-1/phase/cs2.csv", "Type;ID", "Got;c")
    _write(out_dir, "run-2/phase/cs2.csv", "Type;ID")
    _write(out_dir, "run-2/checkpoint/cs2.csv", "Time Array;Type;ID;Next ID",
           "[2026-01-02T03:04:05Z, 2026-01-02T03:04:06.5Z];Got;c 1;d", "[];Got;e;", "[soon];Got;f;")
    got = {(r.run, r.device, r.log, r.id): r for r in reports.device_log_files(spark, out_dir, f"{out_dir}-out").collect()}
    assert len(got) == 5
    first = got["run-1", "cs1 a+b", "phase", 'a;"b"']
    assert (first.action, first.n, first.size, first.time) == ("Sent", 7, 2, _utc(2026, 1, 2, 3, 4, 5, 7))
    assert first.durations == [0.5] + [None] * 6 and first.times is None
    assert got["run-1", "cs1 a+b", "phase", " x "].time is None
    assert got["run-1", "cs2", "phase", "c"].durations == [None] * 7
    assert got["run-2", "cs2", "checkpoint", "c 1"].times == [_utc(2026, 1, 2, 3, 4, 5), _utc(2026, 1, 2, 3, 4, 6, 500000)]
    assert got["run-2", "cs2", "checkpoint", "e"].times == []
    rejected = read_partitioned(spark, f"{out_dir}-out/rejected", StructType.fromDDL("id string, run string")).collect()
    assert [(r.run, r.id) for r in rejected] == [("run-2", "f")]


def test_evaluation_without_some_kinds_of_file(spark, out_dir):
    _write(out_dir, "scion-1/reach/sd1_ff00_0_110.txt", "2026-01-02T03:00:00", "1-ff00:0:111_2026-01-02T03:00:03")
    _write(out_dir, "scion-1/reach/sd1_ff00_0_111.txt", "2026-01-02T03:00:01")
    rows = reports.run_folder_evaluation(spark, out_dir, f"{out_dir}-out").collect()
    assert [tuple(r) for r in rows] == [("scion-1", "reach", "reach", "all", 1, 3.0, 3.0)]
