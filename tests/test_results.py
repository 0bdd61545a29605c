"""Published snapshots: readers see whole writes only."""

import re

import pytest
from pyspark.sql.types import StructType

from hoplog.plans import queries
from hoplog.sources import results
from hoplog.sources.results import TargetNotEmpty, latest_version, read_partitioned, superseded_snapshots, write_partitioned

SCHEMA = StructType().add("n", "integer").add("run", "string").add("metric", "string")


def _frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _read(spark, path, fmt="parquet"):
    return sorted(tuple(r) for r in read_partitioned(spark, path, SCHEMA, fmt=fmt).collect())


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_runs_are_replaced_as_a_whole(spark, out_dir, fmt):
    path = f"{out_dir}/table"
    assert _read(spark, path, fmt) == []
    write_partitioned(_frame(spark, (1, "07", "a"), (2, "07", "b"), (3, "y", "a")), path, ["run", "metric"], fmt=fmt)
    before = read_partitioned(spark, path, SCHEMA, fmt=fmt)
    redo = _frame(spark, (4, "07", "b"))
    write_partitioned(redo, path, ["run", "metric"], fmt=fmt, rerun=redo)
    assert _read(spark, path, fmt) == [(3, "y", "a"), (4, "07", "b")]
    write_partitioned(redo.limit(0), path, ["run", "metric"], fmt=fmt, rerun=redo)
    assert _read(spark, path, fmt) == [(3, "y", "a")]
    assert before.count() == 3
    assert superseded_snapshots(spark, path).count() == 1
    with pytest.raises(TargetNotEmpty):
        write_partitioned(redo, path, ["run", "metric"], fmt=fmt, mode="refuse")


def test_a_stopped_write_is_not_seen(spark, out_dir, monkeypatch):
    path = f"{out_dir}/table"
    write_partitioned(_frame(spark, (1, "x", "a")), path, ["run"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(results, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            write_partitioned(_frame(spark, (2, "x", "a"), (3, "y", "a")), path, ["run"])
    assert _read(spark, path) == [(1, "x", "a")]
    write_partitioned(_frame(spark, (4, "x", "a")), path, ["run"])
    assert _read(spark, path) == [(4, "x", "a")]


def test_a_faster_write_is_kept(spark, out_dir, monkeypatch):
    path = f"{out_dir}/table"
    write_partitioned(_frame(spark, (1, "x", "a")), path, ["run"])
    real, calls = results.latest_version, []

    def late(spark, path):
        calls.append(path)
        if len(calls) == 1:  # another write is published after this one has read the version
            number = real(spark, path)
            write_partitioned(_frame(spark, (2, "y", "a")), path, ["run"])
            return number
        return real(spark, path)

    monkeypatch.setattr(results, "latest_version", late)
    write_partitioned(_frame(spark, (3, "z", "a")), path, ["run"])
    assert _read(spark, path) == [(1, "x", "a"), (2, "y", "a"), (3, "z", "a")]
    assert latest_version(spark, path) == 3


@pytest.mark.parametrize("query, table, folder, schema", [
    ("normalize_usage", "usage_samples", "normalize_usage/rejects", "raw string, run string"),
])
def test_rejects_of_an_earlier_input_are_gone(spark, sf_dir, out_dir, query, table, folder, schema):
    clean = {"usage_samples": "raw rlike '^[0-9.]+$'", "topo_edges": "link_type = 'CORE'"}[table]
    for name in ("usage_samples", "topo_edges", "topo_ases", "topo_files"):
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        (df.where(clean) if name == table else df).write.parquet(f"{out_dir}/{name}.parquet")
    path = f"{spark.conf.get('spark.hoplog.outputDir')}/{folder}"
    getattr(queries, query)(spark, sf_dir)
    getattr(queries, query)(spark, out_dir)
    assert read_partitioned(spark, path, StructType.fromDDL(schema)).count() == 0


def test_small_rows_of_many_keys_are_written_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(_frame(spark, *((i, f"r{i}", "a") for i in range(400))), path, ["run"])
    tasks = {re.match(r"part-\d+", f.name)[0] for f in (tmp_path / "t" / "rows").rglob("part-*.parquet")}
    assert len(tasks) > 1
