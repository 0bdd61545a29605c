import pytest
from pyspark.sql import Row

from conftest import duck
from hoplog.operators import usage
from hoplog.operators import usage_sql as U
from hoplog.plans import queries


def _reach(spark, rows):
    return spark.createDataFrame([Row(run="r", file=f, line_no=i, line=l) for f, i, l in rows],
                                 "run string, file string, line_no int, line string")


def test_usage_units(spark):
    rows = [("cpu", "0.25"), ("mem", "1 MiB"), ("mem", "2kB"), ("mem", "3 mb"), ("net_rx", "1.5 KiB/s"),
            ("net_tx", "7 B/s"), ("mem", None), ("mem", "NaN"), ("cpu", ""), ("mem", "n/a"), ("cpu", " 1e-3 ")]
    df = spark.createDataFrame([Row(run="scion-a", metric=m, time=None, pod="kathara-cs1-ff00-0-1-1-a-b-c", raw=r)
                                for m, r in rows], "run string, metric string, time timestamp, pod string, raw string")
    clean, rejects = usage.normalize_usage(df)
    values = sorted(((r.metric, r.value) for r in clean.collect()), key=str)
    assert values == sorted([("cpu", 0.25), ("mem", 1048576.0), ("mem", 2000.0), ("mem", 3e6), ("net_rx", 1536.0),
                             ("net_tx", 7.0), ("mem", None), ("cpu", 0.001)], key=str)
    assert rejects.count() == 3


def test_approx_usage_p95_rank_bound(spark, sf_dir):
    got = {(r.run, r.metric, r.device_type): r for r in queries.approx_usage_p95(spark, sf_dir).collect()}
    con = duck(sf_dir)
    exact = con.execute(f"SELECT run, metric, device_type, n, mean FROM ({U.POOLED_USAGE_SUMMARY_SQL})").fetchall()
    assert set(got) == {(a, b, c) for a, b, c, *_ in exact}
    for run, metric, dtype, n, mean in exact:
        g = got[(run, metric, dtype)]
        assert g.n == n and g.mean == pytest.approx(mean)
        if n == 0:
            continue
        lt, le = con.execute(
            f"SELECT count(*) FILTER (WHERE value < ?), count(*) FILTER (WHERE value <= ?) "
            f"FROM ({U.POOLED_SAMPLES_SQL}) WHERE run = ? AND metric = ? AND device_type = ?",
            [g.p95, g.p95, run, metric, dtype],
        ).fetchall()[0]
        # some rank held by the value p95 lies within 0.01 n of 0.95 n
        assert lt - 0.01 * n - 1 <= 0.95 * n <= le + 0.01 * n + 1
