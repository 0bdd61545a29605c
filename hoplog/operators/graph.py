"""AS-level network graphs reduced to testbed topologies.

A graph keeps its ``k`` best-connected nodes (by interface count, file order
breaking ties) as core ASes, keeps the links between core nodes, caps parallel
links per node pair, and numbers every node's link ends into router ports.
Top-k selections are filtered ``row_number`` windows, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, so a graph or node pair with
very many rows ships at most ``k`` rows per partition.  The per-node port
numbering runs after the cap, where a node has at most ``k * cap`` link ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplog.functions.parse import INT_TEXT
from hoplog.operators.distances import hop_counts

CORE_COUNT = 50
LINK_CAP = 50
PORTS_PER_ROUTER = 25
CORE_PREFIX = "1-ff00:0:"
# What the emulation needs to know of every AS, and of the routing algorithms that core ASes run.
DISPATCHED_PORTS = "1024-65535"
DYNAMIC_RACS = 1
ALGORITHM = ("algorithms/deadbeef.wasm", 0, True)



def props_map(props, types: tuple[str, ...] | None = None) -> Column:
    """``array<struct<name,type,value>>`` -> ``map<name, value>``; a repeated name keeps its last value."""
    p = F.col(props) if isinstance(props, str) else props
    if types is not None:
        p = F.filter(p, lambda x: x["type"].isin(*types))
    last = F.filter(
        F.transform(p, lambda x, i: F.struct(x["name"].alias("k"), x["value"].alias("v"), i.alias("i"))),
        lambda e: ~F.exists(
            F.slice(p, e["i"] + 2, F.greatest(F.size(p) - e["i"] - 1, F.lit(1))),
            lambda later: later["name"] == e["k"],
        )
        | (e["i"] == F.size(p) - 1),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["k"], e["v"])))


def graph_nodes_ingest(raw: DataFrame) -> DataFrame:
    """Vertices with an integer id (only ``id.type = int``), interface count and int/float properties."""
    ic = F.try_element_at(F.filter("props", lambda x: x["name"] == "interface_count"), F.lit(-1))["value"]
    ic = F.trim(ic)
    return raw.select(
        "graph",
        "node_ord",
        F.when(F.col("id_type") == "int", F.col("node_id")).alias("id"),
        F.when(ic.rlike(INT_TEXT), ic.try_cast("bigint")).alias("interface_count"),
        props_map("props", ("int", "float")).alias("props"),
    )


def graph_links_ingest(raw: DataFrame) -> DataFrame:
    """Links in file order with all their properties as text."""
    return raw.select("graph", "link_ord", "src", "dst", props_map("props").alias("props"))


def audit_graph(raw_nodes: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Warnings for nodes with fewer than 5 and links with fewer than 8 child elements."""
    nodes = raw_nodes.where(F.col("n_children") < 5).select(
        "graph", F.lit("node_children").alias("kind"), F.col("node_ord").alias("ord"), "n_children"
    )
    links = raw_links.where(F.col("n_children") < 8).select(
        "graph", F.lit("link_children").alias("kind"), F.col("link_ord").alias("ord"), "n_children"
    )
    return nodes.unionByName(links).distinct()


def top_nodes(nodes: DataFrame, k: int = CORE_COUNT) -> DataFrame:
    """Every usable node with its core flag and rank 1..k (interface count desc, file order)."""
    usable = nodes.where(F.col("id").isNotNull() & F.col("interface_count").isNotNull()).select(
        "graph", "id", "node_ord", "interface_count"
    )
    order = Window.partitionBy("graph").orderBy(F.desc("interface_count"), F.asc("node_ord"))
    core = (
        usable.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("graph", "node_ord", F.col("rank").cast("int").alias("rank"))
    )
    return usable.join(core, ["graph", "node_ord"], "left").select(
        "graph", "id", "node_ord", "interface_count", F.col("rank").isNotNull().alias("core"), "rank"
    )


def core_names(top: DataFrame) -> DataFrame:
    """``(graph, id, name)`` of the core nodes, named ``1-ff00:0:<rank>``."""
    return (
        top.where("core")
        .groupBy("graph", "id")
        .agg(F.min("rank").alias("rank"))
        .select("graph", "id", F.concat(F.lit(CORE_PREFIX), F.col("rank").cast("string")).alias("name"))
    )


def name_ases(top: DataFrame) -> DataFrame:
    """AS table of a graph: core nodes named by rank with all flags set, others by their id."""
    core = F.col("core")
    return top.select(
        "graph",
        "node_ord",
        F.when(core, F.concat(F.lit(CORE_PREFIX), F.col("rank").cast("string")))
        .otherwise(F.col("id").cast("string"))
        .alias("isd_as"),
        core.alias("core"),
        core.alias("voting"),
        core.alias("authoritative"),
        core.alias("issuing"),
        F.when(~core, F.lit(f"{CORE_PREFIX}1")).alias("cert_issuer"),
    )


def emulation_ases(ases: DataFrame, topo_links: DataFrame) -> DataFrame:
    """The AS table with ports, routing workers, algorithms and the number of link ends at each AS."""
    ends = (
        topo_links.select("graph", F.explode(F.array("a", "b")).alias("_end"))
        .groupBy("graph", F.regexp_extract("_end", r"^(.*)-[0-9]+#[0-9]+$", 1).alias("isd_as"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    algorithm = F.struct(*[F.lit(v).alias(n) for n, v in zip(("file", "id", "originate"), ALGORITHM)])
    return ases.join(ends, ["graph", "isd_as"], "left").select(
        "graph", "isd_as", "core", "voting", "authoritative", "issuing", "cert_issuer",
        F.lit(DISPATCHED_PORTS).alias("dispatched_ports"),
        F.when(F.col("core"), F.lit(DYNAMIC_RACS)).alias("dynamic_racs"),
        F.when(F.col("core"), F.array(algorithm)).alias("algorithms"),
        F.coalesce("_n", F.lit(0)).alias("n_ends"),
    )


def induced_links(links: DataFrame, top: DataFrame) -> DataFrame:
    """Every link, ``kept`` when both ends are core nodes of its graph."""
    ids = top.where("core").select("graph", "id").distinct()
    src_ok = ids.select("graph", F.col("id").alias("src"), F.lit(True).alias("_s"))
    dst_ok = ids.select("graph", F.col("id").alias("dst"), F.lit(True).alias("_d"))
    return (
        links.select("graph", "link_ord", "src", "dst")
        .join(src_ok, ["graph", "src"], "left")
        .join(dst_ok, ["graph", "dst"], "left")
        .select(
            "graph", "link_ord", "src", "dst",
            (F.coalesce("_s", F.lit(False)) & F.coalesce("_d", F.lit(False))).alias("kept"),
        )
    )


def cap_parallel_links(links: DataFrame, cap: int = LINK_CAP) -> DataFrame:
    """At most ``cap`` links per unordered node pair, the earliest in file order."""
    pair = Window.partitionBy("graph", F.least("src", "dst"), F.greatest("src", "dst")).orderBy("link_ord")
    return (
        links.where(F.col("dst").isNotNull())
        .withColumn("_rn", F.row_number().over(pair))
        .where(F.col("_rn") <= cap)
        .select("graph", "link_ord", "src", "dst")
    )


def number_ports(kept: DataFrame, names: DataFrame, per_router: int = PORTS_PER_ROUTER) -> DataFrame:
    """Both ends of each kept link as ``<name>-<port div per_router>#<port>``, link type ``CORE``.

    A node's ends are numbered from 0 in link order (source end before
    destination end); the two ends of a self-loop share one port and use up two.
    """
    ends = kept.select(
        "graph", "link_ord",
        F.inline(F.array(
            F.struct(F.lit(0).alias("side"), F.col("src").alias("node")),
            F.struct(F.lit(1).alias("side"), F.col("dst").alias("node")),
        )),
    )
    per_node = Window.partitionBy("graph", "node").orderBy("link_ord")
    ends = ends.withColumn("port", F.rank().over(per_node) - 1)
    named = ends.join(names.select("graph", F.col("id").alias("node"), "name"), ["graph", "node"])
    endpoint = F.format_string("%s-%d#%d", F.col("name"), F.floor(F.col("port") / per_router), F.col("port"))
    return (
        named.groupBy("graph", "link_ord")
        .agg(
            F.max(F.when(F.col("side") == 0, endpoint)).alias("a"),
            F.max(F.when(F.col("side") == 1, endpoint)).alias("b"),
        )
        .select("graph", "link_ord", "a", "b", F.lit("CORE").alias("link_type"))
    )


def reduce_graph(nodes: DataFrame, links: DataFrame, k: int = CORE_COUNT, cap: int = LINK_CAP,
                 per_router: int = PORTS_PER_ROUTER) -> dict[str, DataFrame]:
    """The whole reduction: ranked nodes, AS table, link marks, capped links and topology links."""
    top = top_nodes(nodes, k)
    marked = induced_links(links, top)
    kept = cap_parallel_links(marked.where("kept"), cap)
    topo_links = number_ports(kept, core_names(top), per_router)
    capped_out = marked.where("kept").join(kept.select("graph", "link_ord"), ["graph", "link_ord"], "left_anti")
    dropped = marked.where(~F.col("kept")).select(
        "graph", "link_ord", "src", "dst", F.lit("end is not a core node").alias("reason")
    ).unionByName(
        capped_out.select("graph", "link_ord", "src", "dst", F.lit("over the parallel link cap").alias("reason"))
    )
    return {"top": top, "ases": name_ases(top), "links": topo_links, "dropped": dropped}


def core_network_reach(nodes: DataFrame, links: DataFrame, k: int = CORE_COUNT) -> DataFrame:
    """Per core node, how many other core nodes it can reach and over how many links.

    A graph has at most ``k`` core nodes, so at most ``k * k`` distances.
    Nodes that share an id lie at distance 0 of each other.
    """
    top = top_nodes(nodes, k)
    core = top.where("core")
    kept = induced_links(links, top).where("kept")
    both_ways = kept.select("graph", F.col("src").alias("node"), F.col("dst").alias("next")).unionByName(
        kept.select("graph", F.col("dst").alias("node"), F.col("src").alias("next"))
    )
    distances = hop_counts(
        core.select(F.col("graph").alias("net"), F.col("id").alias("source"), F.col("id").alias("node")),
        both_ways.withColumnRenamed("graph", "net"),
    )
    sharing = core.groupBy(F.col("graph").alias("net"), F.col("id").alias("node")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distances.join(sharing, ["net", "node"]).groupBy(F.col("net").alias("graph"), F.col("source").alias("id")).agg(
        (F.sum("_n") - 1).alias("n_reached"), F.max("hops").alias("_max"), F.sum(F.col("_n") * F.col("hops")).alias("_sum")
    )
    some = F.col("n_reached") > 0
    return core.join(per_id, ["graph", "id"]).select(
        "graph", "node_ord", "rank", "n_reached",
        F.when(some, F.col("_max")).alias("max_hops"),
        F.when(some, F.col("_sum") / F.col("n_reached")).alias("mean_hops"),
    )


# ------------------------------------------------------------------ writers


def topology_lines(ases: DataFrame, topo_links: DataFrame) -> DataFrame:
    """YAML lines of one topology document per graph, with their sort keys.

    ASes come in string order, links in input order.  Ports, workers and
    algorithms are written where the AS table has them.
    """
    more = []
    if "dispatched_ports" in ases.columns:
        algorithm = F.transform("algorithms", lambda a: F.format_string(
            '{file: "%s", id: %d, originate: %s}', a["file"], a["id"], a["originate"].cast("string")
        ))
        more = [
            F.format_string('dispatched_ports: "%s"', "dispatched_ports"),
            F.when(F.col("dynamic_racs").isNotNull(), F.format_string("dynamic_racs: %d", "dynamic_racs")),
            F.when(F.col("algorithms").isNotNull(), F.format_string("irec: {algorithms: [%s]}", F.array_join(algorithm, ", "))),
        ]
    flags = F.concat_ws(
        ", ",
        F.when(F.col("core"), F.lit("core: true")),
        F.when(F.col("voting"), F.lit("voting: true")),
        F.when(F.col("authoritative"), F.lit("authoritative: true")),
        F.when(F.col("issuing"), F.lit("issuing: true")),
        F.when(F.col("cert_issuer").isNotNull(), F.concat(F.lit("cert_issuer: "), F.col("cert_issuer"))),
        *more,
    )
    graphs = ases.select("graph").distinct()
    head = graphs.select("graph", F.lit(0).alias("section"), F.lit("").alias("s"), F.lit(0).cast("long").alias("n"),
                         F.lit("ASes:").alias("line"))
    as_lines = ases.select(
        "graph", F.lit(1).alias("section"), F.col("isd_as").alias("s"), F.lit(0).cast("long").alias("n"),
        F.format_string('  "%s": {%s}', F.col("isd_as"), flags).alias("line"),
    )
    mid = graphs.select("graph", F.lit(2).alias("section"), F.lit("").alias("s"), F.lit(0).cast("long").alias("n"),
                        F.lit("links:").alias("line"))
    link_lines = topo_links.select(
        "graph", F.lit(3).alias("section"), F.lit("").alias("s"), F.col("link_ord").alias("n"),
        F.format_string('  - {a: "%s", b: "%s", linkAtoB: %s}', "a", "b", "link_type").alias("line"),
    )
    return head.unionByName(as_lines).unionByName(mid).unionByName(link_lines)


def write_documents(lines: DataFrame, order: list[str], path: str) -> None:
    """Write the lines (graph, value) of each graph in the order of ``order`` as one file under ``path/graph=<name>/``.

    A document is only valid as a whole, so one task writes all of it: it
    streams lines that the shuffle has sorted, on disk if need be, and holds
    none of them.  Different graphs are written side by side.
    """
    (
        lines.repartition("graph")
        .sortWithinPartitions("graph", *order)
        .select("graph", "value")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .partitionBy("graph")
        .text(path)
    )


def write_topologies(ases: DataFrame, topo_links: DataFrame, path: str) -> DataFrame:
    """Write one YAML topology document per graph under ``path/graph=<name>/``; returns the lines."""
    lines = topology_lines(ases, topo_links)
    write_documents(lines.withColumnRenamed("line", "value"), ["section", "s", "n"], path)
    return lines


# Link properties written to graph files, with their declared types, in output order.
LINK_PROPERTIES = (
    ("rel", "string"),
    ("latitude", "float"),
    ("longitude", "float"),
    ("capacity", "int"),
    ("from_index", "int"),
    ("to_index", "int"),
)


def _xml_text(c: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for XML element text."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def link_elements(links: DataFrame) -> DataFrame:
    """``<link>`` elements with typed ``from`` / ``to`` and the six link properties."""
    def prop(name: str, typ: str):
        v = F.col("props")[name]
        return F.when(
            v.isNotNull(),
            F.format_string('<property name="%s" type="%s">%s</property>', F.lit(name), F.lit(typ), _xml_text(v)),
        )

    def end(tag: str, c: str):
        return F.when(F.col(c).isNotNull(), F.format_string(f'<{tag} type="int">%d</{tag}>', F.col(c))).otherwise("")

    xml = F.concat(
        F.lit("<link>"),
        end("from", "src"),
        end("to", "dst"),
        F.concat_ws("", *[prop(n, t) for n, t in LINK_PROPERTIES]),
        F.lit("</link>"),
    )
    return links.select("graph", "link_ord", xml.alias("xml"))


def write_graph_links(links: DataFrame, path: str) -> DataFrame:
    """Write each graph's link elements in link order to one file under ``path/graph=<name>/``; returns the elements."""
    elements = link_elements(links)
    write_documents(elements.withColumnRenamed("xml", "value"), ["link_ord"], path)
    return elements
