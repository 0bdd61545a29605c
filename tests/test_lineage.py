"""Beacon lineage trees, origin spans and convergence against plain-Python traversals."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from conftest import assert_same_rows, duck
from hoplog.operators import beacons
from hoplog.operators.stages_sql import BEACON_EVENTS_SQL, BEACON_ROOTS_SQL
from hoplog.plans import queries
from hoplog.sources.logs import ingest_stamp_log


def _raw(data_dir):
    return duck(data_dir).execute(
        "SELECT run, device, action, id, next_id FROM checkpoint_records"
    ).fetchall()


def _hops(raw):
    hops = defaultdict(set)
    for run, device, action, id_, next_id in raw:
        if action != "Originated" and next_id is not None:
            hops[(run, id_)].add((device, next_id))
    return hops


def _bfs(hops, run, seeds):
    """Edges (parent, device) -> smallest depth, expanding each (id, device) pair once."""
    edges: dict[tuple, int] = {}
    frontier = set(seeds)
    expanded = set(frontier)
    depth = 0
    while frontier:
        depth += 1
        nxt = set()
        for id_, at in frontier:
            for device, next_id in hops.get((run, id_), ()):
                if device == at:
                    continue
                edges.setdefault((at, device), depth)
                pair = (next_id, device)
                if pair not in expanded:
                    nxt.add(pair)
        expanded |= nxt
        frontier = nxt
    return edges


def brute_trees(data_dir):
    raw = _raw(data_dir)
    hops = _hops(raw)
    roots = {(r, i): d for r, i, d in duck(data_dir).execute(BEACON_ROOTS_SQL).fetchall()}
    root_ids = {(run, id_) for run, _, action, id_, _ in raw if action == "Originated"}
    out = []
    for run, root in root_ids:
        device = roots.get((run, root))
        if device is None:
            continue
        for (parent, child), depth in _bfs(hops, run, {(root, device)}).items():
            out.append((run, root, parent, child, depth))
    return out


def brute_span(data_dir):
    raw = _raw(data_dir)
    hops = _hops(raw)
    seeds = defaultdict(set)
    for run, device, action, id_, _ in raw:
        if action == "Originated":
            seeds[(run, device)].add((id_, device))
    out = []
    for (run, origin), s in seeds.items():
        for (parent, child), depth in _bfs(hops, run, s).items():
            out.append((run, origin, parent, child, depth))
    return out


def brute_convergence(data_dir, delays=None, fixpoint=False):
    """Per origin: label rounds on shared segments with the direct-arrival stopping rule.

    With ``fixpoint`` the rounds instead run until nothing new is labelled.
    When ``delays`` is a list, every (run, seconds) arrival delay of an origin
    and device is appended to it.
    """
    ev = duck(data_dir).execute(
        f"SELECT run, device, action, id, next_id, seg_id, start_time, end_time FROM ({BEACON_EVENTS_SQL})"
    ).fetchall()
    orig_devices = defaultdict(set)
    for run, device, action, _, _, seg, _, _ in ev:
        if action == "Originated" and seg is not None:
            orig_devices[(run, seg)].add(device)
    shared = {k for k, v in orig_devices.items() if len(v) >= 2}
    origins = defaultdict(list)
    for run, device, action, _, _, _, start, _ in ev:
        if action == "Originated":
            origins[(run, device)].append(start)
    on_shared = {(r[0], r[2], r[3], r[1], r[4], r[7]) for r in ev if (r[0], r[5]) in shared}
    by_id = defaultdict(set)
    for run, action, id_, device, next_id, end in on_shared:
        if action != "Originated":
            by_id[(run, id_)].add((device, action, id_, next_id, end))
    out = []
    for (run, o), starts in origins.items():
        excl = {seg for (r, seg), devs in orig_devices.items() if r == run and devs == {o}}
        direct: dict[str, object] = {}
        for r, device, action, _, _, seg, _, end in ev:
            if r == run and action == "Received" and seg in excl and device != o and end is not None:
                direct[device] = min(direct.get(device, end), end)
        seeds = {(d, a, i, n, e) for r, a, i, d, n, e in on_shared if r == run and a == "Originated" and d == o}
        labelled = set(seeds)
        frontier = seeds
        if direct or fixpoint:
            while frontier:
                new = set()
                for _, action, _, next_id, _ in frontier:
                    if action != "Received" and next_id is not None:
                        new |= by_id.get((run, next_id), set())
                new -= labelled
                labelled |= new
                frontier = new
                if not fixpoint and {d for d, *_ in labelled} >= set(direct):
                    break
        arrival = dict(direct)
        for d, _, _, _, e in labelled:
            if e is not None:
                arrival[d] = min(arrival.get(d, e), e)
        first = min((s for s in starts if s is not None), default=None)
        if delays is not None and first is not None:
            delays.extend((run, (t - first).total_seconds()) for t in arrival.values())
        if arrival and first is not None:
            seconds = (max(arrival.values()) - first).total_seconds()
        else:
            seconds = None
        out.append((run, o, seconds))
    return out


@pytest.fixture(params=["tiny", "odd"])
def lineage_dir(request, tiny_dir, odd_dir):
    return tiny_dir if request.param == "tiny" else odd_dir


def test_beacon_trees_match_traversal(spark, lineage_dir):
    raw = spark.read.parquet(os.path.join(lineage_dir, "checkpoint_records.parquet"))
    got = beacons.beacon_trees(raw)
    cols = ["run", "root_id", "parent_device", "device", "depth"]
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], brute_trees(lineage_dir), cols)


def test_beacon_tree_report_is_the_written_trees(spark, tiny_dir):
    got = queries.beacon_tree_report(spark, tiny_dir)
    cols = ["run", "root_id", "parent_device", "device", "depth"]
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], brute_trees(tiny_dir), cols)


def test_origin_span_matches_traversal(spark, lineage_dir):
    got = queries.origin_span(spark, lineage_dir)
    cols = ["run", "origin", "parent_device", "device", "depth"]
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], brute_span(lineage_dir), cols)


def test_origin_convergence_matches_rounds(spark, lineage_dir):
    raw = spark.read.parquet(os.path.join(lineage_dir, "checkpoint_records.parquet"))
    stamps, _ = ingest_stamp_log(raw)
    got = beacons.origin_convergence(beacons.beacon_events(stamps))
    want = brute_convergence(lineage_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)
    per_run = defaultdict(list)
    for run, _, s in want:
        per_run[run].append(s)
    network = [(run, max((x for x in v if x is not None), default=None)) for run, v in per_run.items()]
    assert_same_rows([tuple(r) for r in queries.convergence_report(spark, lineage_dir).collect()], network)


def test_convergence_unchanged_by_repeated_rows(spark, tiny_dir):
    raw = spark.read.parquet(os.path.join(tiny_dir, "checkpoint_records.parquet"))
    stamps, _ = ingest_stamp_log(raw.unionByName(raw))
    doubled = beacons.network_convergence(beacons.origin_convergence(beacons.beacon_events(stamps)))
    assert_same_rows([tuple(r) for r in doubled.collect()],
                     [tuple(r) for r in queries.network_convergence(spark, tiny_dir).collect()])


def test_reach_summary_matches_brute_force(spark, lineage_dir):
    trees = brute_trees(lineage_dir)
    per_tree = defaultdict(lambda: (set(), 0))
    for run, root, _, child, depth in trees:
        devs, d = per_tree[(run, root)]
        devs.add(child)
        per_tree[(run, root)] = (devs, max(d, depth))
    per_run = defaultdict(list)
    for (run, _), (devs, d) in per_tree.items():
        per_run[run].append((len(devs), d))
    want = []
    for run, v in per_run.items():
        depths = sorted(d for _, d in v)
        pos = (len(depths) - 1) * 0.5
        lo, hi = depths[math.floor(pos)], depths[math.ceil(pos)]
        median = lo + (hi - lo) * (pos - math.floor(pos))
        want.append((run, len(v), sum(n for n, _ in v) / len(v), max(n for n, _ in v), median, max(depths)))
    got = queries.beacon_reach_summary(spark, lineage_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


def test_convergence_by_profile_matches_brute_force(spark, lineage_dir):
    per_run = defaultdict(list)
    for run, _, s in brute_convergence(lineage_dir):
        per_run[run].append(s)
    by_profile = defaultdict(list)
    for run, v in per_run.items():
        by_profile[run.split("-")[0]].append(max((x for x in v if x is not None), default=None))
    want = []
    for profile, vals in by_profile.items():
        got_vals = sorted(x for x in vals if x is not None)
        if got_vals:
            pos = (len(got_vals) - 1) * 0.5
            lo, hi = got_vals[math.floor(pos)], got_vals[math.ceil(pos)]
            median = lo + (hi - lo) * (pos - math.floor(pos))
            stats = (median, sum(got_vals) / len(got_vals), max(got_vals))
        else:
            stats = (None, None, None)
        want.append((profile, len(vals), len(got_vals), *stats))
    got = queries.convergence_by_profile(spark, lineage_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


def test_convergence_curve_matches_brute_force(spark, lineage_dir):
    delays = []
    brute_convergence(lineage_dir, delays, fixpoint=True)
    per_run = defaultdict(list)
    for run, seconds in delays:
        per_run[run].append(seconds)
    want = []
    for run, values in per_run.items():
        values.sort()
        n = len(values)
        want += [(run, v, 1.0 if i == n - 1 else i / n) for i, v in enumerate(values)]
    got = queries.convergence_curve(spark, lineage_dir)
    assert got.columns == ["run", "seconds", "p"]
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


def _worked_example(spark):
    """Eight beacon rows of one run: A and D both originate on segment s9, A alone on s1.

    Times are seconds after midnight; each row holds its first and last time.
    """
    def stamp(first, last):
        return f"[2024-01-01T00:00:{first:02d}Z, 2024-01-01T00:00:{last:02d}Z]"

    rows = [
        ("A", "Originated", "a0 s1", "a0 s1", 0, 1),
        ("B", "Received", "a0 s1", None, 2, 3),
        ("B", "Propagated", "a0 s1", "a1 s1", 4, 5),
        ("C", "Received", "a1 s1", None, 8, 9),
        ("A", "Originated", "x0 s9", "x0 s9", 1, 2),
        ("C", "Received", "x0 s9", None, 4, 5),
        ("D", "Originated", "y0 s9", "y0 s9", 0, 1),
        ("B", "Received", "y0 s9", None, 6, 7),
    ]
    data = [("scion-x", d, a, i, n, stamp(f, l)) for d, a, i, n, f, l in rows]
    schema = "run string, device string, action string, id string, next_id string, time_array string"
    raw = spark.createDataFrame(data, schema)
    stamps, _ = ingest_stamp_log(raw)
    return beacons.beacon_events(stamps)


def test_convergence_worked_example(spark):
    events = _worked_example(spark)
    assert [(r.run, r.seg_id) for r in beacons.shared_segments(events).collect()] == [("scion-x", "s9")]
    exclusive = {(r.origin, r.seg_id) for r in beacons.exclusive_segments(events).collect()}
    assert exclusive == {("A", "s1")}
    direct = {(r.origin, r.device): r.arrival.second for r in beacons.direct_arrivals(events).collect()}
    assert direct == {("A", "B"): 3, ("A", "C"): 9}
    # A reaches C earlier through s9; D has no exclusive segment, so the stopping rule keeps only its own row
    per_origin = {r.origin: r.seconds for r in beacons.origin_convergence(events).collect()}
    assert per_origin == {"A": 5.0, "D": 1.0}
    network = beacons.network_convergence(beacons.origin_convergence(events)).collect()
    assert [(r.run, r.seconds) for r in network] == [("scion-x", 5.0)]
    # traced to the fixpoint, D's beacon also reaches B at 7 s: delays A 2, 3, 5 and D 1, 7
    curve = sorted((r.seconds, r.p) for r in beacons.convergence_curve(events).collect())
    assert curve == [(1.0, 0.0), (2.0, 0.2), (3.0, 0.4), (5.0, 0.6), (7.0, 1.0)]


def test_more_origins_than_one_number_has_bits(spark):
    """Seventy devices originate one segment; its hops lead back to where they began."""
    start = "TIMESTAMP '2024-01-01 00:00:00' AS start_time, TIMESTAMP '2024-01-01 00:00:01' AS end_time"
    events = spark.range(70).selectExpr(
        "'r' AS run", "concat('d', id) AS device", "'Originated' AS action", "'x s' AS id", "'m s' AS next_id", "'s' AS seg_id",
        *start.split(", "),
    )
    for here, there in (("m s", "n s"), ("n s", "m s")):
        events = events.unionByName(spark.range(1).selectExpr(
            "'r' AS run", "'e' AS device", "'Propagated' AS action", f"'{here}' AS id", f"'{there}' AS next_id", "'s' AS seg_id",
            *start.split(", "),
        ))
    rows = beacons.attribute_origin(events).collect()
    assert len(rows) == 210 and {(r.origin, r.id) for r in rows if r.device == "e"} == {
        (f"d{i}", hop) for i in range(70) for hop in ("m s", "n s")
    }
