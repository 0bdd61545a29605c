"""Plain SQL restating the usage jobs, used to cross-check the Spark jobs in tests."""

NORMALIZE_USAGE_SQL = r"""
WITH u AS (
  SELECT run, metric, time, pod, raw, trim(raw) AS r,
         CASE WHEN metric IN ('net_rx', 'net_tx') THEN regexp_replace(trim(raw), '/s$', '') ELSE trim(raw) END AS t
  FROM usage_samples
),
p AS (
  SELECT *,
         regexp_full_match(t, '([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*([A-Za-z]*)') AS sized,
         regexp_extract(t, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*([A-Za-z]*)$', 1) AS num,
         CASE lower(regexp_extract(t, '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*([A-Za-z]*)$', 2))
           WHEN '' THEN 1.0 WHEN 'b' THEN 1.0 WHEN 'kb' THEN 1e3 WHEN 'mb' THEN 1e6 WHEN 'gb' THEN 1e9
           WHEN 'tb' THEN 1e12 WHEN 'kib' THEN 1024.0 WHEN 'mib' THEN 1048576.0 WHEN 'gib' THEN 1073741824.0
           WHEN 'tib' THEN 1099511627776.0 END AS factor
  FROM u
)
SELECT run, metric, time, pod,
       CASE WHEN raw IS NULL THEN NULL
            WHEN metric = 'cpu' THEN TRY_CAST(r AS DOUBLE)
            ELSE floor(TRY_CAST(num AS DOUBLE) * factor) END AS value
FROM p
WHERE raw IS NULL
   OR (metric = 'cpu' AND regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
   OR (metric IN ('mem', 'net_rx', 'net_tx') AND sized AND factor IS NOT NULL)
"""

DEVICE_SAMPLES_SQL = f"""
SELECT * FROM (
  SELECT c.*, regexp_extract(split_part(pod, '-', 2), '^([A-Za-z]+)', 1) AS device_type
  FROM ({NORMALIZE_USAGE_SQL}) c WHERE starts_with(pod, 'kathara-')
) WHERE device_type IN ('cs', 'br', 'sd', 'rac')
"""

USAGE_PEAK_MEDIAN_SQL = f"""
SELECT run, metric, device_type, pod, max(value) AS peak, quantile_cont(value, 0.5) AS median
FROM ({DEVICE_SAMPLES_SQL}) GROUP BY run, metric, device_type, pod
"""

POOLED_SAMPLES_SQL = f"""
SELECT * FROM ({DEVICE_SAMPLES_SQL})
WHERE NOT (device_type = 'sd' OR (device_type = 'rac' AND split_part(run, '-', 1) = 'scion'))
"""

POOLED_USAGE_SUMMARY_SQL = f"""
SELECT run, metric, device_type, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.95) AS p95
FROM ({POOLED_SAMPLES_SQL}) GROUP BY run, metric, device_type
"""

POOLED_USAGE_CDF_SQL = f"""
SELECT run, metric, device_type, value, CASE WHEN n > 1 THEN rn / (n - 1) END AS p
FROM (
  SELECT run, metric, device_type, value,
         row_number() OVER (PARTITION BY run, metric, device_type ORDER BY value) - 1 AS rn,
         count(*) OVER (PARTITION BY run, metric, device_type) AS n
  FROM ({POOLED_SAMPLES_SQL}) WHERE value IS NOT NULL
)
"""

USAGE_SERIES_SQL = f"""
SELECT run, metric, device_type, 'peak' AS statistic, peak AS value FROM ({USAGE_PEAK_MEDIAN_SQL}) WHERE peak IS NOT NULL
UNION ALL
SELECT run, metric, device_type, 'median', median FROM ({USAGE_PEAK_MEDIAN_SQL}) WHERE median IS NOT NULL
"""

USAGE_CDF_SQL = f"""
SELECT run, metric, device_type, statistic, value, CASE WHEN rn = n - 1 THEN 1.0 ELSE rn / n END AS p
FROM (
  SELECT *, row_number() OVER (PARTITION BY run, metric, device_type, statistic ORDER BY value) - 1 AS rn,
         count(*) OVER (PARTITION BY run, metric, device_type, statistic) AS n
  FROM ({USAGE_SERIES_SQL})
)
"""

USAGE_SERIES_SUMMARY_SQL = f"""
WITH s AS ({USAGE_SERIES_SQL}),
per AS (
  SELECT run, metric, device_type, statistic, quantile_cont(value, 0.5) AS med, min(value) AS mn
  FROM s GROUP BY run, metric, device_type, statistic
),
m AS (SELECT metric, device_type, statistic, max(med) AS m FROM per GROUP BY metric, device_type, statistic),
mr AS (SELECT metric, device_type, max(m) AS m_all FROM m GROUP BY metric, device_type),
sc AS (
  SELECT m.metric, m.device_type, m.statistic, CASE WHEN m.device_type = 'rac' THEN mr.m_all ELSE m.m END AS mm
  FROM m JOIN mr USING (metric, device_type)
)
SELECT per.run, per.metric, per.device_type, per.statistic,
       CASE WHEN per.metric = 'cpu' THEN '%' WHEN mm > 1e9 THEN 'GB' WHEN mm > 1e6 THEN 'MB'
            WHEN mm > 1e3 THEN 'KB' ELSE 'B' END AS unit,
       CASE WHEN per.metric = 'cpu' THEN med * 100
            ELSE med / (CASE WHEN mm > 1e9 THEN 1e9 WHEN mm > 1e6 THEN 1e6 WHEN mm > 1e3 THEN 1e3 ELSE 1 END) END AS median,
       CASE WHEN per.metric = 'cpu' THEN mn * 100
            ELSE mn / (CASE WHEN mm > 1e9 THEN 1e9 WHEN mm > 1e6 THEN 1e6 WHEN mm > 1e3 THEN 1e3 ELSE 1 END) END AS min
FROM per JOIN sc USING (metric, device_type, statistic)
"""

RESCALE_MEMORY_SQL = f"""
WITH s AS (SELECT * FROM ({DEVICE_SAMPLES_SQL}) WHERE metric = 'mem' AND value IS NOT NULL),
m AS (SELECT device_type, min(mean) AS m FROM (
        SELECT device_type, run, avg(value) AS mean FROM s GROUP BY device_type, run) GROUP BY device_type),
k AS (SELECT device_type, CASE WHEN m >= 1099511627776 THEN 4 WHEN m >= 1073741824 THEN 3
                               WHEN m >= 1048576 THEN 2 WHEN m >= 1024 THEN 1 ELSE 0 END AS k FROM m)
SELECT s.run, s.pod, s.device_type, s.time, s.value / pow(1024, k.k) AS value,
       ['B', 'KiB', 'MiB', 'GiB', 'TiB'][k.k + 1] AS unit
FROM s JOIN k USING (device_type)
"""

STREAM_USAGE_WINDOWS_SQL = f"""
SELECT run, metric, pod, date_trunc('minute', time) AS window_start,
       count(*) AS n, max(value) AS max, avg(value) AS mean
FROM ({NORMALIZE_USAGE_SQL}) WHERE value IS NOT NULL
GROUP BY run, metric, pod, date_trunc('minute', time)
"""

DEVICE_CATALOG_SQL = r"""
WITH pods AS (
  SELECT DISTINCT run, pod, string_split(pod, '-') AS parts FROM usage_samples WHERE pod LIKE 'kathara-%'
),
named AS (
  SELECT run, pod,
         CASE WHEN len(parts) > 2 THEN array_to_string(parts[1:len(parts) - 2], '-') END AS hostname,
         CASE WHEN len(parts) > 4 THEN array_to_string(parts[2:len(parts) - 3], '_') END AS device,
         CASE WHEN len(parts) >= 5 THEN parts[2] || '-' || array_to_string(parts[3:len(parts) - 3], ':') END AS label
  FROM pods
),
good AS (
  SELECT * FROM named WHERE regexp_extract(device, '^([A-Za-z]+)', 1) IN ('cs', 'br', 'sd', 'rac')
),
logs AS (
  SELECT DISTINCT run, device FROM phase_records UNION SELECT DISTINCT run, device FROM checkpoint_records
),
j AS (
  SELECT coalesce(g.run, l.run) AS run, g.pod, g.hostname, coalesce(g.device, l.device) AS device, g.label
  FROM good g FULL OUTER JOIN logs l ON g.run = l.run AND g.device = l.device
),
k AS (SELECT *, string_split(regexp_replace(device, '^[A-Za-z]+', ''), '_') AS t FROM j)
SELECT run, pod, hostname, device, label,
       CASE WHEN regexp_extract(device, '^([A-Za-z]+)', 1) IN ('cs', 'br', 'sd', 'rac')
            THEN regexp_extract(device, '^([A-Za-z]+)', 1) END AS device_type,
       CASE WHEN len(t) >= 4 THEN t[1] || '-' || t[2] || ':' || t[3] || ':' || t[4] END AS isd_as
FROM k
"""

USAGE_TYPE_WINDOWS_SQL = f"""
WITH per_pod AS (
  SELECT run, metric, device_type, pod, date_trunc('minute', time) AS window_start, avg(value) AS m
  FROM ({DEVICE_SAMPLES_SQL}) WHERE value IS NOT NULL
  GROUP BY run, metric, device_type, pod, date_trunc('minute', time)
)
SELECT run, metric, device_type, window_start, count(*) AS n_pods, sum(m) AS total, max(m) AS max_pod
FROM per_pod GROUP BY run, metric, device_type, window_start
"""

CONTROL_PLANE_USAGE_SQL = f"""
SELECT split_part(run, '-', 1) AS profile, metric, device_type, count(DISTINCT run) AS n_runs, count(*) AS n,
       avg(value) AS mean, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.95) AS p95
FROM (SELECT *, regexp_extract(pod, '^kathara-(cs|br|sd|rac)', 1) AS device_type FROM ({NORMALIZE_USAGE_SQL}))
WHERE metric IN ('cpu', 'mem') AND value IS NOT NULL AND device_type IN ('cs', 'br', 'rac')
  AND NOT (device_type = 'rac' AND split_part(run, '-', 1) = 'scion')
GROUP BY ALL
"""
