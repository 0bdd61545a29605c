"""Topology files in many layouts, against a plain YAML parser; all topologies are made up for the tests."""

import json
import os

import pytest
from test_files import _write

from hoplog.operators import graph
from hoplog.sources.topologies import read_topology_files

yaml = pytest.importorskip("yaml")

ALGORITHMS = {"algorithms": [{"file": "a.o", "id": 0, "originate": True}, {"file": "b.o", "id": 7, "originate": False}]}
TOPOLOGY = {
    "ASes": {
        "1-ff00:0:110": {"core": True, "mtu": 1400, "irec": ALGORITHMS, "dispatched_ports": "1024-65535"},
        "1-ff00:0:111": {"cert_issuer": "1-ff00:0:110", "underlay": "UDP/IPv6, # or: not", "test_dispatcher": False},
        "yes": None,
    },
    "links": [
        {"a": f"1-ff00:0:110-A#{i}", "b": "it's \"b\"", "linkAtoB": "CHILD", "bw": i, "mtu": 1280} for i in range(40)
    ],
    "defaults": {"mtu": 1500, "endhost_port_range": "1-2"},
}
LAYOUTS = {
    "block": yaml.dump(TOPOLOGY),
    "unsorted": yaml.dump(TOPOLOGY, sort_keys=False, indent=6),
    "inner-brackets": yaml.dump(TOPOLOGY, default_flow_style=None, width=10_000),
    "brackets": yaml.dump(TOPOLOGY, default_flow_style=True),
    "json": json.dumps(TOPOLOGY),
    "json-lines": json.dumps(TOPOLOGY, indent=1),
    "quoted": "--- # a comment\n\n" + yaml.dump(TOPOLOGY, default_style="'"),
}


def _rows(document):
    own = {
        "core": None, "cert_issuer": None, "underlay": None, "test_dispatcher": None, "mtu": None, "a": None, "b": None,
        "bw": None, "dispatched_ports": None,
    }
    rows = {("as", i): own | {"isd_as": k} | (v or {}) for i, (k, v) in enumerate(document["ASes"].items())}
    return rows | {("link", i): own | {"isd_as": None} | v for i, v in enumerate(document["links"])}


def test_layouts_change_nothing(spark, out_dir):
    for name, text in LAYOUTS.items():
        _write(out_dir, f"{name}.topo", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        table, unreadable = read_topology_files(spark, f"{out_dir}/*.topo")
        rows = table.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert unreadable.count() == 0
    for name, text in LAYOUTS.items():
        want = _rows(yaml.load(text, yaml.SafeLoader) if name != "quoted" else TOPOLOGY | {"ASes": dict(sorted(TOPOLOGY["ASes"].items()))})
        got = {(r.kind, r.pos): r.asDict(recursive=True) for r in rows if r.topo == f"{name}.topo"}
        assert set(got) == set(want)
        for key, row in want.items():
            irec, link_type = row.pop("irec", {}), row.pop("linkAtoB", None)
            assert {c: got[key][c] for c in row} == row | {"isd_as": "yes" if row["isd_as"] is True else row["isd_as"]}
            assert (got[key]["algorithms"], got[key]["link_type"]) == (irec.get("algorithms"), link_type)
            assert (got[key]["default_mtu"], got[key]["default_port_range"]) == (1500, "1-2")


def test_repeated_names_aliases_and_unreadable_files(spark, out_dir):
    _write(out_dir, "a.topo", "links: # none", "ASes:", "  x: {mtu: 1}", "  y: # one", "", "  'x':", "    mtu: 2", "other:", "  z: 1")
    _write(out_dir, "b.topo", "ASes:", "  x: &same {mtu: 3}", "  y: *same", "  z: {<<: *same, core: on}")
    _write(out_dir, "c.topo", "ASes:", "  x: {mtu: 1", "links: ]")
    _write(out_dir, "d.topo", "ASes:", "  - x")
    _write(out_dir, "e.topo", "# nothing")
    open(os.path.join(out_dir, "f.topo"), "w").close()
    table, unreadable = read_topology_files(spark, f"{out_dir}/*.topo")
    got = sorted((r.topo[0], r.pos, r.isd_as, r.mtu, r.core) for r in table.collect())
    assert got == [
        ("a", 1, "y", None, None), ("a", 2, "x", 2, None),
        ("b", 0, "x", 3, None), ("b", 1, "y", 3, None), ("b", 2, "z", 3, True),
    ]
    reasons = {r.topo[0]: r.reason for r in unreadable.collect()}
    assert set(reasons) == {"c", "d", "e", "f"} and reasons["d"] == "ASes is no mapping"


def test_written_topologies_come_back(spark, sf_dir, out_dir):
    nodes, links = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("graph_nodes", "graph_links"))
    parts = graph.reduce_graph(graph.graph_nodes_ingest(nodes), graph.graph_links_ingest(links))
    ases = graph.emulation_ases(parts["ases"], parts["links"])
    graph.write_topologies(ases, parts["links"], out_dir)
    for name in sorted(r.graph for r in ases.select("graph").distinct().collect()):
        table, unreadable = read_topology_files(spark, f"{out_dir}/graph={name}/part-*")
        assert unreadable.count() == 0
        rows = table.orderBy("pos").collect()
        read = [(r.isd_as, r.core or False, r.dynamic_racs, r.dispatched_ports, r.algorithms) for r in rows if r.kind == "as"]
        written = ases.where(ases.graph == name).orderBy("isd_as").collect()
        assert read == [(r.isd_as, r.core, r.dynamic_racs, r.dispatched_ports, r.algorithms) for r in written]
        ends = parts["links"].where(parts["links"].graph == name).orderBy("link_ord").collect()
        assert [(r.a, r.b, r.link_type) for r in rows if r.kind == "link"] == [(r.a, r.b, r.link_type) for r in ends]
