"""The relation of CPU load and beacon handling time stated in SQL."""

from hoplog.operators.latency_sql import PHASE_TOTALS_SQL
from hoplog.operators.usage_sql import NORMALIZE_USAGE_SQL

LOAD_LATENCY_SQL = f"""
WITH cpu AS (
  SELECT run, string_split(pod, '-') AS parts, epoch_us(time) // 60000000 AS minute, value
  FROM ({NORMALIZE_USAGE_SQL})
  WHERE metric = 'cpu' AND value IS NOT NULL AND regexp_matches(pod, '^kathara-(cs|br|sd|rac)([^A-Za-z]|$)')
), load AS (
  SELECT run, array_to_string(parts[2:len(parts) - 3], '_') AS device, minute, avg(value) AS load FROM cpu GROUP BY ALL
), latency AS (
  SELECT run, device, epoch_us(time) // 60000000 AS minute, avg(total) AS latency
  FROM ({PHASE_TOTALS_SQL}) WHERE metric = 'handle_bcn' AND total IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT run, device, count(*) AS n_minutes, avg(load) AS mean_load, avg(latency) AS mean_latency,
       CASE WHEN max(load) > min(load) AND max(latency) > min(latency) THEN corr(load, latency) END AS correlation
FROM load JOIN latency USING (run, device, minute) GROUP BY run, device
"""
