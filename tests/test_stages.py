import pytest

from conftest import check_against_sql, duck
from hoplog.operators import stages_sql as S
from hoplog.plans import queries

CASES = [
    ("stamp_log_ingest", S.STAMP_LOG_SQL),
    ("worker_mode", S.WORKER_MODE_SQL),
    ("stage_durations", S.STAGE_DURATIONS_SQL),
    ("stage_summary", S.STAGE_SUMMARY_SQL),
    ("stage_breakdown_report", S.STAGE_SUMMARY_SQL),
    ("profile_stage_comparison", S.PROFILE_STAGE_COMPARISON_SQL),
    ("compare_runs", S.COMPARE_RUNS_SQL),
    ("device_diff", S.DEVICE_DIFF_SQL),
    ("unprocessed_beacons", S.UNPROCESSED_BEACONS_SQL),
    ("beacon_events", S.BEACON_EVENTS_SQL),
    ("originations", S.ORIGINATIONS_SQL),
    ("shared_segments", S.SHARED_SEGMENTS_SQL),
    ("exclusive_segments", S.EXCLUSIVE_SEGMENTS_SQL),
    ("direct_arrivals", S.DIRECT_ARRIVALS_SQL),
    ("attribute_origin", S.ATTRIBUTE_ORIGIN_SQL),
    ("beacon_roots", S.BEACON_ROOTS_SQL),
    ("hop_delays", S.HOP_DELAYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_dir, name, sql):
    check_against_sql(getattr(queries, name)(spark, sf_dir), sql, sf_dir)


ODD_CASES = CASES

@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_against_sql_odd_rows(spark, odd_dir, name, sql):
    check_against_sql(getattr(queries, name)(spark, odd_dir), sql, odd_dir)


def test_approx_distinct_within_five_percent(spark, sf_dir):
    got = {(r.run, r.action): r for r in queries.approx_distinct_beacons(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute(S.APPROX_DISTINCT_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for run, action, n_rows, distinct in exact:
        r = got[(run, action)]
        assert r.n_rows == n_rows
        assert abs(r.distinct_ids - distinct) <= 0.05 * distinct


def test_originations_of_named_ases(spark, sf_dir):
    # operator spelling: upper case, with a name that matches no device
    got = queries.originations(spark, sf_dir, ["1-FF00:0:110", "1-ff00:0:fffe"])
    check_against_sql(got, f"SELECT * FROM ({S.ORIGINATIONS_SQL}) WHERE device = 'cs1_ff00_0_110_1'", sf_dir)
    assert got.count() > 0


def test_device_diff_of_given_runs(spark, sf_dir):
    runs = [r[0] for r in duck(sf_dir).execute("SELECT DISTINCT run FROM checkpoint_records ORDER BY run").fetchall()]
    a, b = runs[0], runs[-1]
    want = duck(sf_dir).execute(f"""
        WITH x AS (SELECT DISTINCT device FROM checkpoint_records WHERE run = '{a}' AND device LIKE 'cs%'),
             y AS (SELECT DISTINCT device FROM checkpoint_records WHERE run = '{b}' AND device LIKE 'cs%')
        SELECT device, 'a' FROM x WHERE device NOT IN (SELECT device FROM y)
        UNION ALL SELECT device, 'b' FROM y WHERE device NOT IN (SELECT device FROM x)
    """).fetchall()
    got = queries.device_diff(spark, sf_dir, a, b)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    only_a = queries.device_diff(spark, sf_dir, a, "no-such-run")
    assert {r.present_in for r in only_a.collect()} == {"a"}
    assert queries.device_diff(spark, sf_dir, a, a).count() == 0
