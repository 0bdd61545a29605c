import random

import pytest
from pyspark.sql.functions import percentile_approx

from conftest import check_against_sql
from hoplog.functions import stats
from hoplog.functions.stats import box_stats, ecdf, exact_quantiles
from hoplog.operators.latency_sql import (
    LATENCY_SUMMARY_SQL, PHASE_LOG_INGEST_SQL,
)
from hoplog.plans import queries


def test_box_stats_worked_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)] + [("b", None)], "g string, x double")
    rows = {r.g: r for r in box_stats(df, ["g"], "x", with_mean=True).collect()}
    a = rows["a"]
    assert (a.n, a.q1, a.median, a.q3, a.whisker_lo, a.whisker_hi, a.mean) == (5, 2, 3, 4, 1, 4, 22)
    b = rows["b"]
    assert b.n == 0 and b.q1 is None and b.whisker_hi is None


def test_quantiles_match_brute_force_on_skewed_group(spark):
    # one group holds most rows and many ties, spread over all partitions
    data = [("hot", float(i % 97)) for i in range(5000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(data, "g string, x double").repartition(8)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", {"p10": 0.1, "p95": 0.95}).collect()}
    for g in ("hot", "cold"):
        vals = sorted(x for k, x in data if k == g)
        for name, p in (("p10", 0.1), ("p95", 0.95)):
            pos = (len(vals) - 1) * p
            lo, hi = int(pos // 1), int(-(-pos // 1))
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert getattr(got[g], name) == pytest.approx(want)


@pytest.mark.parametrize("whole, accuracy, most", [(50, 10_000, 10**10), (5_000, 10_000, 10**10), (20, 200, 10**10), (20, 10**9, 10**10), (20, 200, 50)])
def test_quantiles_by_selection_match_a_full_sort(spark, monkeypatch, whole, accuracy, most):
    # brackets of some values, brackets too narrow to hold the quantile, and groups too large to select from
    for name, number in (("WHOLE", whole), ("ACCURACY", accuracy), ("SELECTED_UP_TO", most)):
        monkeypatch.setattr(stats, name, number)
    if accuracy == 10**9:
        monkeypatch.setattr(stats.F, "percentile_approx", lambda c, p, a: percentile_approx(c, [x * 0.9 for x in p], 1_000))
    rng = random.Random(whole + accuracy)
    data = [("hot", rng.gauss(0, 1)) for _ in range(9_000)] + [("ties", float(rng.randint(0, 3))) for _ in range(900)]
    data += [(None, float("-inf"))] * 30 + [(None, float(i)) for i in range(40)] + [("one", 5.0), ("none", None)]
    df = spark.createDataFrame(data, "g string, x double").repartition(6)
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "p95": 0.95, "most": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    assert set(got) == {"hot", "ties", None, "one"}
    for g, row in got.items():
        values = sorted(x for k, x in data if k == g)
        assert row.n == len(values)
        for name, p in probs.items():
            at = (len(values) - 1) * p
            lo, hi = values[int(at // 1)], values[int(-(-at // 1))]
            assert row[name] == (lo if lo == hi else pytest.approx(lo + (hi - lo) * (at % 1)))


def test_few_values_of_a_middling_group_are_sorted(spark, monkeypatch):
    brackets, selected = [], stats._selected
    monkeypatch.setattr(stats, "_selected", lambda vals, groups, *rest: brackets.extend(groups.collect()) or selected(vals, groups, *rest))
    sizes = {"a": 60, "b": 600, "c": 6_000}
    df = spark.createDataFrame([(g, float(i)) for g, n in sizes.items() for i in range(n)], "g string, x double").repartition(5)
    got = {r.g: r.median for r in exact_quantiles(df, ["g"], "x", {"median": 0.5}).collect()}
    assert got == {g: (n - 1) / 2 for g, n in sizes.items()}
    assert {b.g for b in brackets if b.n > stats.WHOLE and b._high[0] - b._low[0] <= 10} == set(sizes)


def test_ecdf_positions(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 3.0), ("a", 4.0), ("a", 5.0), ("b", 2.0)], "g string, x double")
    ps = sorted((r.g, r.p) for r in ecdf(df, ["g"], "x").collect())
    assert ps == [("a", 0.0), ("a", 0.2), ("a", 0.4), ("a", 0.6), ("a", 1.0), ("b", 1.0)]
    un = sorted((r.g, r.p) for r in ecdf(df, ["g"], "x", unbiased=True).collect() if r.g == "a")
    assert [p for _, p in un] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert ecdf(df, ["g"], "x", unbiased=True).where("g = 'b'").first().p is None


def test_quantiles_of_infinite_values(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, float("inf"), float("inf"), float("inf"))], "g string, x double")
    row = box_stats(df, ["g"], "x").first()
    assert row["median"] == row.q3 == float("inf")


def test_phase_latency_report_rerun_replaces_runs(spark, sf_dir):
    first = check_against_sql(queries.phase_latency_report(spark, sf_dir), LATENCY_SUMMARY_SQL, sf_dir)
    second = [tuple(r) for r in queries.phase_latency_report(spark, sf_dir).collect()]
    assert sorted(first) == sorted(second)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_phase_log_ingest_against_sql(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    check_against_sql(queries.phase_log_ingest(spark, d), PHASE_LOG_INGEST_SQL, d)
