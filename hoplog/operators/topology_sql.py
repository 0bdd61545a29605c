"""Plain SQL restating the topology jobs, used to cross-check the Spark jobs in tests."""


def _canonical(col: str) -> str:
    """SQL expression of the canonical ISD-AS spelling of ``col`` (NULL when malformed)."""
    pat = "'^([1-9][0-9]{0,4})-([0-9A-Fa-f]{1,4})[:_]([0-9A-Fa-f]{1,4})[:_]([0-9A-Fa-f]{1,4})$'"

    def grp(i: int) -> str:
        g = f"regexp_extract({col}, {pat}, {i})"
        return f"(CASE WHEN ltrim({g}, '0') = '' THEN '0' ELSE lower(ltrim({g}, '0')) END)"

    return (
        f"(CASE WHEN regexp_matches({col}, {pat}) AND TRY_CAST(regexp_extract({col}, {pat}, 1) AS INTEGER) <= 65535 "
        f"THEN regexp_extract({col}, {pat}, 1) || '-' || {grp(2)} || ':' || {grp(3)} || ':' || {grp(4)} END)"
    )


_EP = r"'^([^-#\s]+-[^-#\s]+)(?:-([A-Za-z0-9]+))?(?:#([0-9]+))?$'"


def _endpoint(col: str, p: str) -> str:
    ia = f"regexp_extract({col}, {_EP}, 1)"
    tag = f"regexp_extract({col}, {_EP}, 2)"
    ifid = f"regexp_extract({col}, {_EP}, 3)"
    return (
        f"CASE WHEN regexp_matches({col}, {_EP}) THEN {_canonical(ia)} END AS {p}_isd_as, "
        f"CASE WHEN regexp_matches({col}, {_EP}) AND {tag} <> '' THEN {tag} END AS {p}_tag, "
        f"CASE WHEN regexp_matches({col}, {_EP}) AND {ifid} <> '' THEN TRY_CAST({ifid} AS INTEGER) END AS {p}_ifid, "
        f"regexp_matches({col}, {_EP}) AND {_canonical(ia)} IS NOT NULL "
        f"AND ({ifid} = '' OR TRY_CAST({ifid} AS INTEGER) IS NOT NULL) AS {p}_ok"
    )


CANONICAL_ASES_SQL = f"SELECT * REPLACE ({_canonical('isd_as')} AS isd_as) FROM topo_ases WHERE {_canonical('isd_as')} IS NOT NULL"

NORMALIZED_LINKS_SQL = f"""
SELECT * FROM (SELECT topo_edges.*, {_endpoint('a', 'a')}, {_endpoint('b', 'b')} FROM topo_edges) WHERE a_ok AND b_ok
"""

NORMALIZE_TOPOLOGY_SQL = f"""
SELECT topo, link_ord, a_isd_as, a_tag, a_ifid, b_isd_as, b_tag, b_ifid FROM ({NORMALIZED_LINKS_SQL})
"""

RESOLVE_DEFAULTS_SQL = """
SELECT a.topo, 'as' AS kind, a.as_ord AS ord, CAST(coalesce(a.mtu, f.default_mtu, 1472) AS INTEGER) AS mtu,
       coalesce(a.endhost_port_range, f.default_port_range, '1024-65535') AS endhost_port_range,
       coalesce(a.underlay, 'UDP/IPv4') AS underlay, coalesce(a.test_dispatcher, true) AS test_dispatcher
FROM topo_ases a LEFT JOIN topo_files f USING (topo)
UNION ALL
SELECT e.topo, 'link', e.link_ord, CAST(coalesce(e.mtu, f.default_mtu, 1472) AS INTEGER), NULL, NULL, NULL
FROM topo_edges e LEFT JOIN topo_files f USING (topo)
"""

HALF_EDGES_SQL = f"""
WITH l AS (
  SELECT n.*, CAST(coalesce(n.mtu, f.default_mtu, 1472) AS INTEGER) AS link_mtu
  FROM ({NORMALIZED_LINKS_SQL}) n LEFT JOIN topo_files f USING (topo)
  WHERE upper(n.link_type) IN ('CORE', 'CHILD', 'PARENT', 'PEER')
)
SELECT topo, link_ord, 0 AS side, a_isd_as AS isd_as, b_isd_as AS remote_as, lower(link_type) AS link_to,
       a_tag AS router_tag, a_ifid AS ifid, link_mtu AS mtu, coalesce(underlay, 'UDP/IPv4') AS underlay
FROM l
UNION ALL
SELECT topo, link_ord, 1, b_isd_as, a_isd_as,
       CASE WHEN upper(link_type) = 'CHILD' THEN 'parent' ELSE lower(link_type) END,
       b_tag, b_ifid, link_mtu, coalesce(underlay, 'UDP/IPv4')
FROM l
"""

ASSIGN_ROUTERS_SQL = f"""
WITH k AS (
  SELECT *, coalesce('tag:' || router_tag, 'end:' || (link_ord * 2 + side)) AS key, link_ord * 2 + side AS pos
  FROM ({HALF_EDGES_SQL})
),
f AS (SELECT topo, isd_as, key, min(pos) AS first FROM k GROUP BY topo, isd_as, key),
n AS (SELECT *, row_number() OVER (PARTITION BY topo, isd_as ORDER BY first) AS num FROM f)
SELECT k.topo, k.link_ord, k.side, k.isd_as, 'br' || replace(k.isd_as, ':', '_') || '-' || n.num AS router
FROM k JOIN n USING (topo, isd_as, key)
"""

FILL_INTERFACE_IDS_SQL = f"""
WITH e AS (
  SELECT topo, link_ord, side, isd_as, ifid, coalesce(ifid <> 0, false) AS expl, link_ord * 2 + side AS pos
  FROM ({HALF_EDGES_SQL})
),
used AS (SELECT DISTINCT topo, isd_as, ifid FROM e WHERE expl AND ifid BETWEEN 1 AND 4095),
gaps AS (
  SELECT topo, link_ord, side, isd_as, row_number() OVER (PARTITION BY topo, isd_as ORDER BY pos) AS gr
  FROM e WHERE NOT expl
),
ases AS (SELECT DISTINCT topo, isd_as FROM gaps),
free AS (
  SELECT a.topo, a.isd_as, g.i, row_number() OVER (PARTITION BY a.topo, a.isd_as ORDER BY g.i) AS fr
  FROM ases a CROSS JOIN range(1, 4096) g(i)
  WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.topo = a.topo AND u.isd_as = a.isd_as AND u.ifid = g.i)
)
SELECT e.topo, e.link_ord, e.side, e.isd_as,
       CAST(CASE WHEN e.expl THEN e.ifid ELSE f.i END AS INTEGER) AS ifid
FROM e LEFT JOIN gaps g ON g.topo = e.topo AND g.link_ord = e.link_ord AND g.side = e.side
LEFT JOIN free f ON f.topo = g.topo AND f.isd_as = g.isd_as AND f.fr = g.gr
"""

INTERFACES_SQL = f"""
WITH h AS ({HALF_EDGES_SQL}), r AS ({ASSIGN_ROUTERS_SQL}), i AS ({FILL_INTERFACE_IDS_SQL}),
ends_full AS (
  SELECT h.topo, h.link_ord, h.side, h.isd_as, h.remote_as, h.link_to, h.mtu, r.router, i.ifid
  FROM h JOIN r USING (topo, link_ord, side) JOIN i USING (topo, link_ord, side)
)
SELECT x.topo, x.link_ord, x.side, x.isd_as, x.router, x.ifid, x.remote_as AS remote_isd_as,
       y.router AS remote_router, y.ifid AS remote_ifid, x.link_to, x.mtu
FROM ends_full x LEFT JOIN ends_full y ON y.topo = x.topo AND y.link_ord = x.link_ord AND y.side = 1 - x.side
"""

INTERFACE_MAP_SQL = f"""
SELECT topo, link_ord, side, isd_as, router, ifid, remote_isd_as, remote_router, remote_ifid FROM ({INTERFACES_SQL})
"""

TOPOLOGY_BUILD_SQL = f"""
SELECT topo, link_ord, side, isd_as, router, ifid, remote_isd_as, link_to, mtu, remote_ifid FROM ({INTERFACES_SQL})
"""

AS_ROLES_SQL = f"""
SELECT topo, CASE WHEN core THEN 'Core' ELSE 'Non-core' END AS role, list(isd_as ORDER BY as_ord) AS ases
FROM ({CANONICAL_ASES_SQL}) GROUP BY 1, 2
"""

SUBNET_DEMAND_SQL = f"""
WITH r AS ({ASSIGN_ROUTERS_SQL}),
a AS (
  SELECT topo, isd_as, count(DISTINCT router) AS routers FROM (
    SELECT topo, isd_as, NULL AS router FROM ({CANONICAL_ASES_SQL})
    UNION ALL SELECT topo, isd_as, router FROM r
  ) GROUP BY topo, isd_as
),
n AS (
  SELECT topo, 'as' AS kind, isd_as AS name, CAST(routers + 3 AS INTEGER) AS n FROM a
  UNION ALL
  SELECT topo, 'link', CAST(link_ord AS VARCHAR), CAST(count(*) AS INTEGER) FROM r GROUP BY topo, link_ord
)
SELECT topo, kind, name, n,
       CAST(CASE WHEN n = 2 THEN 31 ELSE 32 - ceil(log2(n + 2)) END AS INTEGER) AS prefix
FROM n
"""

AUDIT_TOPOLOGY_SQL = f"""
WITH a AS ({CANONICAL_ASES_SQL}),
e AS (
  SELECT topo, a_isd_as AS isd_as, a_ifid AS ifid FROM ({NORMALIZED_LINKS_SQL})
  UNION ALL SELECT topo, b_isd_as, b_ifid FROM ({NORMALIZED_LINKS_SQL})
),
x AS (SELECT * FROM e WHERE ifid IS NOT NULL AND ifid <> 0)
SELECT topo, 'repeated_as' AS kind, regexp_extract(isd_as, '^[0-9]+-(.*)$', 1) AS subject
FROM a GROUP BY 1, 3 HAVING count(*) >= 2
UNION
SELECT topo, 'repeated_ifid', isd_as || '#' || ifid FROM x GROUP BY topo, isd_as, ifid HAVING count(*) >= 2
UNION
SELECT topo, 'ifid_range', isd_as || '#' || ifid FROM x WHERE ifid > 4095
UNION
SELECT a.topo, 'small_mtu', a.isd_as FROM a LEFT JOIN topo_files f USING (topo)
WHERE coalesce(a.mtu, f.default_mtu, 1472) < 1280
UNION
SELECT topo, 'unknown_link_type', CAST(link_ord AS VARCHAR) FROM topo_edges
WHERE upper(link_type) NOT IN ('CORE', 'CHILD', 'PARENT', 'PEER')
"""

TOPOLOGY_INGEST_SQL = """
SELECT a.topo, a.as_ord, a.isd_as, a.core, a.mtu, f.default_mtu, f.default_port_range
FROM topo_ases a LEFT JOIN topo_files f USING (topo)
"""

CORE_DISTANCE_SQL = f"""
WITH RECURSIVE ends AS (SELECT topo, isd_as, remote_as, link_to FROM ({HALF_EDGES_SQL})),
known AS (
  SELECT topo, isd_as, bool_or(core) AS core FROM (
    SELECT topo, isd_as, false AS core FROM ends
    UNION ALL SELECT topo, isd_as, coalesce(core, false) FROM ({CANONICAL_ASES_SQL})
  ) GROUP BY topo, isd_as
), walk(topo, isd_as, hops) AS (
  SELECT topo, isd_as, 0 FROM known WHERE core
  UNION
  SELECT e.topo, e.remote_as, hops + 1 FROM walk w JOIN ends e ON e.topo = w.topo AND e.isd_as = w.isd_as
  WHERE link_to = 'child' AND hops < 200
)
SELECT topo, isd_as, core, min(hops) AS hops FROM known LEFT JOIN walk USING (topo, isd_as) GROUP BY ALL
"""
