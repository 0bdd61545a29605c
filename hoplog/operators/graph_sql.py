"""Plain SQL restating the graph-reduction jobs, used to cross-check the Spark jobs in tests."""

TOP_NODES_SQL = """
WITH n AS (
  SELECT graph, node_ord, CASE WHEN id_type = 'int' THEN node_id END AS id,
         trim((list_filter(props, lambda p: p.name = 'interface_count'))[-1].value) AS ic
  FROM graph_nodes
),
v AS (
  SELECT graph, id, node_ord,
         CASE WHEN regexp_full_match(ic, '[+-]?[0-9]+') THEN TRY_CAST(ic AS BIGINT) END AS interface_count
  FROM n
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY graph ORDER BY interface_count DESC, node_ord) AS rn
  FROM v WHERE id IS NOT NULL AND interface_count IS NOT NULL
)
SELECT graph, id, node_ord, interface_count, rn <= 50 AS core, CAST(CASE WHEN rn <= 50 THEN rn END AS INTEGER) AS rank
FROM r
"""

NAME_ASES_SQL = f"""
WITH t AS ({TOP_NODES_SQL}),
first AS (SELECT DISTINCT graph FROM t WHERE rank = 1)
SELECT t.graph, t.node_ord,
       CASE WHEN t.core THEN '1-ff00:0:' || t.rank ELSE CAST(t.id AS VARCHAR) END AS isd_as,
       t.core, t.core AS voting, t.core AS authoritative, t.core AS issuing,
       CASE WHEN NOT t.core AND f.graph IS NOT NULL THEN '1-ff00:0:1' END AS cert_issuer
FROM t LEFT JOIN first f ON f.graph = t.graph
"""

INDUCED_LINKS_SQL = f"""
WITH core AS (SELECT DISTINCT graph, id FROM ({TOP_NODES_SQL}) WHERE core)
SELECT l.graph, l.link_ord, l.src, l.dst,
       EXISTS (SELECT 1 FROM core c WHERE c.graph = l.graph AND c.id = l.src)
       AND EXISTS (SELECT 1 FROM core c WHERE c.graph = l.graph AND c.id = l.dst) AS kept
FROM graph_links l
"""

CAP_PARALLEL_LINKS_SQL = """
SELECT graph, link_ord, src, dst FROM (
  SELECT graph, link_ord, src, dst,
         row_number() OVER (PARTITION BY graph, least(src, dst), greatest(src, dst) ORDER BY link_ord) AS rn
  FROM graph_links WHERE dst IS NOT NULL
) WHERE rn <= 50
"""

NUMBER_PORTS_SQL = f"""
WITH core AS (SELECT graph, id, min(rank) AS rank FROM ({TOP_NODES_SQL}) WHERE core GROUP BY graph, id),
k AS (SELECT graph, link_ord, src, dst FROM ({INDUCED_LINKS_SQL}) WHERE kept),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY graph, least(src, dst), greatest(src, dst) ORDER BY link_ord) AS rn FROM k
  ) WHERE rn <= 50
),
e AS (SELECT graph, link_ord, 0 AS side, src AS node FROM c UNION ALL SELECT graph, link_ord, 1, dst FROM c),
p AS (SELECT e.*, rank() OVER (PARTITION BY graph, node ORDER BY link_ord) - 1 AS port FROM e),
n AS (SELECT p.*, '1-ff00:0:' || core.rank AS name FROM p JOIN core ON core.graph = p.graph AND core.id = p.node)
SELECT graph, link_ord,
       max(CASE WHEN side = 0 THEN name || '-' || (port // 25) || '#' || port END) AS a,
       max(CASE WHEN side = 1 THEN name || '-' || (port // 25) || '#' || port END) AS b,
       'CORE' AS link_type
FROM n GROUP BY graph, link_ord
"""

AUDIT_GRAPH_SQL = """
SELECT graph, 'node_children' AS kind, node_ord AS ord, n_children FROM graph_nodes WHERE n_children < 5
UNION
SELECT graph, 'link_children', link_ord, n_children FROM graph_links WHERE n_children < 8
"""

# A property list becomes a map; a repeated name keeps its last value.
GRAPH_NODES_INGEST_SQL = r"""
WITH t AS (SELECT *, list_filter(props, lambda x: x.type IN ('int', 'float')) AS p FROM graph_nodes)
SELECT graph, node_ord, CASE WHEN id_type = 'int' THEN node_id END AS id,
       CASE WHEN regexp_full_match(trim(list_filter(props, lambda x: x.name = 'interface_count')[-1].value), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(list_filter(props, lambda x: x.name = 'interface_count')[-1].value) AS BIGINT) END
         AS interface_count,
       map_from_entries(list_transform(
         list_filter(list_transform(p, lambda x, i: {'k': x.name, 'v': x.value, 'i': i}),
                     lambda e: len(list_filter(p[e.i + 1:], lambda y: y.name = e.k)) = 0),
         lambda e: {'key': e.k, 'value': e.v})) AS props
FROM t
"""

GRAPH_LINKS_INGEST_SQL = r"""
SELECT graph, link_ord, src, dst,
       map_from_entries(list_transform(
         list_filter(list_transform(props, lambda x, i: {'k': x.name, 'v': x.value, 'i': i}),
                     lambda e: len(list_filter(props[e.i + 1:], lambda y: y.name = e.k)) = 0),
         lambda e: {'key': e.k, 'value': e.v})) AS props
FROM graph_links
"""

CORE_NETWORK_REACH_SQL = f"""
WITH RECURSIVE core AS (SELECT graph, id, node_ord, rank FROM ({TOP_NODES_SQL}) WHERE core),
kept AS (SELECT graph, src, dst FROM ({INDUCED_LINKS_SQL}) WHERE kept),
steps AS (SELECT graph, src, dst FROM kept UNION SELECT graph, dst, src FROM kept),
walk(graph, source, node, hops) AS (
  SELECT graph, id, id, 0 FROM core
  UNION
  SELECT s.graph, w.source, s.dst, hops + 1 FROM walk w JOIN steps s ON s.graph = w.graph AND s.src = w.node WHERE hops < 50
), distances AS (SELECT graph, source, node, min(hops) AS hops FROM walk GROUP BY ALL)
SELECT a.graph, a.node_ord, a.rank, count(b.node_ord) AS n_reached, max(hops) FILTER (b.node_ord IS NOT NULL) AS max_hops,
       avg(hops) FILTER (b.node_ord IS NOT NULL) AS mean_hops
FROM core a JOIN distances d ON d.graph = a.graph AND d.source = a.id
LEFT JOIN core b ON b.graph = a.graph AND b.id = d.node AND b.node_ord <> a.node_ord
GROUP BY a.graph, a.node_ord, a.rank
"""
