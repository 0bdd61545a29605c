import json
import os
import xml.etree.ElementTree as ET

import pytest
import yaml
from pyspark.sql import Row
from hoplog.operators import graph
from hoplog.plans import queries


def _props(n):
    return [Row(name="interface_count", type="int", value=str(n))] + [
        Row(name=f"p{i}", type="float", value="1.0") for i in range(4)
    ]


def test_graph_reduction_worked_example(spark):
    nodes = spark.createDataFrame(
        [Row(graph="g", node_ord=i, node_id=nid, id_raw=str(nid), id_type="int", n_children=5, props=_props(ic))
         for i, (nid, ic) in enumerate([(10, 5), (20, 9), (30, 5), (40, 1)])],
        "graph string, node_ord long, node_id long, id_raw string, id_type string, n_children int, "
        "props array<struct<name:string,type:string,value:string>>",
    )
    links = spark.createDataFrame(
        [Row(graph="g", link_ord=i, src=s, dst=d, props=[]) for i, (s, d) in
         enumerate([(10, 20), (20, 10), (10, 20), (20, 30), (30, 40), (30, 30), (30, 10)])],
        "graph string, link_ord long, src long, dst long, props array<struct<name:string,type:string,value:string>>",
    )
    parts = graph.reduce_graph(graph.graph_nodes_ingest(nodes), graph.graph_links_ingest(links), k=3, cap=2,
                               per_router=2)
    got = sorted((r.link_ord, r.a, r.b) for r in parts["links"].collect())
    assert got == [
        (0, "1-ff00:0:2-0#0", "1-ff00:0:1-0#0"),
        (1, "1-ff00:0:1-0#1", "1-ff00:0:2-0#1"),
        (3, "1-ff00:0:1-1#2", "1-ff00:0:3-0#0"),
        (5, "1-ff00:0:3-0#1", "1-ff00:0:3-0#1"),
        (6, "1-ff00:0:3-1#3", "1-ff00:0:2-1#2"),
    ]
    ases = {r.node_ord: (r.isd_as, r.cert_issuer) for r in parts["ases"].collect()}
    assert ases[3] == ("40", "1-ff00:0:1") and ases[1] == ("1-ff00:0:1", None)


def test_props_keep_last_duplicate(spark):
    df = spark.createDataFrame(
        [Row(graph="g", link_ord=0, src=1, dst=None, props=[Row(name="rel", type="string", value="a"),
                                                              Row(name="rel", type="string", value="b"),
                                                              Row(name="cap", type="int", value="7")])],
        "graph string, link_ord long, src long, dst long, props array<struct<name:string,type:string,value:string>>",
    )
    r = graph.graph_links_ingest(df).first()
    assert r.props == {"rel": "b", "cap": "7"} and r.dst is None


def _edges(spark, rows):
    return spark.createDataFrame(
        [Row(topo="t", link_ord=i, a=a, b=b, link_type=t, mtu=None, bw=None, underlay=None)
         for i, (a, b, t) in enumerate(rows)],
        "topo string, link_ord long, a string, b string, link_type string, mtu int, bw int, underlay string",
    )


def _document(folder):
    """Lines of the one file that holds a graph's document."""
    (name,) = [n for n in os.listdir(folder) if n.startswith("part-")]
    with open(os.path.join(folder, name)) as fh:
        return fh.read().splitlines()


def _reduced(spark, data_dir):
    nodes = spark.read.parquet(os.path.join(data_dir, "graph_nodes.parquet"))
    links = spark.read.parquet(os.path.join(data_dir, "graph_links.parquet"))
    return graph.reduce_graph(graph.graph_nodes_ingest(nodes), graph.graph_links_ingest(links))


def test_topology_documents_round_trip(spark, sf_dir, out_dir):
    parts = _reduced(spark, sf_dir)
    graph.write_topologies(parts["ases"], parts["links"], out_dir)
    ases = parts["ases"].collect()
    links = sorted(parts["links"].collect(), key=lambda r: (r.graph, r.link_ord))
    for g in sorted({r.graph for r in ases}):
        doc = yaml.safe_load("\n".join(_document(os.path.join(out_dir, f"graph={g}"))))
        mine = {r.isd_as: r for r in ases if r.graph == g}
        assert list(doc["ASes"]) == sorted(mine)
        for name, attrs in doc["ASes"].items():
            attrs = attrs or {}
            assert attrs.get("core", False) == bool(mine[name].core)
        want = [(r.a, r.b, r.link_type) for r in links if r.graph == g]
        assert [(x["a"], x["b"], x["linkAtoB"]) for x in doc["links"] or []] == want


def test_graph_link_elements_round_trip(spark, odd_dir, out_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "graph_links.parquet"))
    links = graph.graph_links_ingest(raw)
    graph.write_graph_links(links, out_dir)
    rows = sorted(links.collect(), key=lambda r: (r.graph, r.link_ord))
    names = [n for n, _ in graph.LINK_PROPERTIES]
    for g in sorted({r.graph for r in rows}):
        elements = [ET.fromstring(x) for x in _document(os.path.join(out_dir, f"graph={g}"))]
        mine = [r for r in rows if r.graph == g]
        assert len(elements) == len(mine)
        for el, r in zip(elements, mine):
            assert int(el.find("from").text) == r.src
            to = el.find("to")
            assert (None if to is None else int(to.text)) == r.dst
            props = {p.get("name"): p.text for p in el.findall("property")}
            assert props == {n: r.props[n] for n in names if r.props.get(n) is not None}
