"""Plain SQL restating the latency metrics, used to cross-check the Spark jobs in tests.

The statements read the raw ``phase_records`` table and restate the metric
rules in plain SQL, independent of the rule table the Spark job compiles.
"""

PHASE_TOTALS_SQL = """
WITH typed AS (
  SELECT run, split_part(run, '-', 1) AS profile, device, id, time, action, size,
         CASE WHEN regexp_full_match(trim(data), '[+-]?[0-9]+') THEN TRY_CAST(trim(data) AS INTEGER) END AS n,
         CASE WHEN isnan(d0) THEN NULL ELSE d0 END AS d0,
         CASE WHEN isnan(d1) THEN NULL ELSE d1 END AS d1,
         CASE WHEN isnan(d2) THEN NULL ELSE d2 END AS d2,
         CASE WHEN isnan(d3) THEN NULL ELSE d3 END AS d3,
         CASE WHEN isnan(d4) THEN NULL ELSE d4 END AS d4,
         CASE WHEN isnan(d5) THEN NULL ELSE d5 END AS d5,
         CASE WHEN isnan(d6) THEN NULL ELSE d6 END AS d6
  FROM phase_records
), rated AS (
  SELECT run, device, id, time,
    CASE
      WHEN profile = 'scion' AND action = 'ReceivedBcn' AND size = 6 THEN 'handle_bcn'
      WHEN profile = 'scion' AND action = 'Propagated' AND size = 2 THEN 'prop_filter'
      WHEN profile = 'scion' AND action = 'PropagatedBcn' AND size = 4 THEN 'prop_bcn'
      WHEN profile = 'scion' AND action = 'OriginatedBcn' AND size = 4 THEN 'originated_bcn'
      WHEN profile = 'scion' AND action = 'Written' AND size = 2 THEN 'written'
      WHEN profile = 'irec' AND action = 'ReceivedBcn' AND size = 6 THEN 'handle_bcn'
      WHEN profile = 'irec' AND action = 'Propagated' AND size = 3 THEN 'prop_filter'
      WHEN profile = 'irec' AND action = 'PropagatedBcn' AND size = 5 THEN 'prop_bcn'
      WHEN profile = 'irec' AND action = 'OriginatedBcn' AND size = 4 THEN 'originated_bcn'
      WHEN profile = 'irec' AND action = 'Retrieved' AND size = 3 THEN 'job_retrieval'
      WHEN profile = 'irec' AND action = 'Written' AND size = 1 THEN 'written'
      WHEN profile = 'irec' AND action = 'Completed' AND size = 1 THEN 'egress_mark'
      WHEN profile = 'irec' AND action = 'Algorithm' AND size = 7 THEN 'algorithm'
      WHEN profile = 'irec' AND action = 'Processed' AND size = 5 THEN 'job_processing'
      WHEN profile = 'irec' AND action = 'Executed' AND size = 6 THEN 'job_execution'
    END AS metric,
    CASE
      WHEN profile = 'scion' AND action = 'ReceivedBcn' AND size = 6 THEN d0 + d1 + d2 + d3 + d4 + d5
      WHEN profile = 'scion' AND action = 'Propagated' AND size = 2 THEN CASE WHEN n <> 0 THEN (d0 + d1) / n END
      WHEN profile = 'scion' AND action = 'PropagatedBcn' AND size = 4 THEN d0 + d1 + d3
      WHEN profile = 'scion' AND action = 'OriginatedBcn' AND size = 4 THEN d0 + d1 + d3
      WHEN profile = 'scion' AND action = 'Written' AND size = 2 THEN CASE WHEN n <> 0 THEN (d0 + d1) / n END
      WHEN profile = 'irec' AND action = 'ReceivedBcn' AND size = 6 THEN d0 + d1 + d2 + d3 + d4 + d5
      WHEN profile = 'irec' AND action = 'Propagated' AND size = 3 THEN CASE WHEN n <> 0 THEN (d0 + d1 + d2) / n END
      WHEN profile = 'irec' AND action = 'PropagatedBcn' AND size = 5 THEN d0 + d1 + d3 + d4
      WHEN profile = 'irec' AND action = 'OriginatedBcn' AND size = 4 THEN d0 + d1 + d3
      WHEN profile = 'irec' AND action = 'Retrieved' AND size = 3 THEN CASE WHEN n <> 0 THEN (d0 + d1 + d2) / n END
      WHEN profile = 'irec' AND action = 'Written' AND size = 1 THEN CASE WHEN n <> 0 THEN d0 / n END
      WHEN profile = 'irec' AND action = 'Completed' AND size = 1 THEN CASE WHEN n <> 0 THEN d0 / n END
      WHEN profile = 'irec' AND action = 'Algorithm' AND size = 7 THEN d0 + d1 + d2 + d3 + d4 + d5 + d6
      WHEN profile = 'irec' AND action = 'Processed' AND size = 5 THEN d0 + d1 + d2 + d3 + d4
      WHEN profile = 'irec' AND action = 'Executed' AND size = 6 THEN CASE WHEN n <> 0 THEN (d0 + d1 + d2 + d3 + d4 + d5) / n END
    END AS total
  FROM typed
)
SELECT run, metric, device, id, time, total FROM rated WHERE metric IS NOT NULL
"""

LATENCY_SUMMARY_SQL = f"""
WITH totals AS ({PHASE_TOTALS_SQL}),
q AS (
  SELECT run, metric, count(total) AS n,
         quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
         quantile_cont(total, 0.75) AS q3
  FROM totals GROUP BY run, metric
),
w AS (
  SELECT q.run, q.metric,
         min(CASE WHEN t.total >= q.q1 - 1.5 * (q.q3 - q.q1) THEN t.total END) AS wlo,
         max(CASE WHEN t.total <= q.q3 + 1.5 * (q.q3 - q.q1) THEN t.total END) AS whi
  FROM q JOIN totals t ON t.run = q.run AND t.metric = q.metric
  GROUP BY q.run, q.metric
)
SELECT q.run, q.metric, q.n, q.q1, q.median, q.q3,
       CASE WHEN q.q1 IS NULL THEN NULL ELSE least(w.wlo, q.q1) END AS whisker_lo,
       CASE WHEN q.q3 IS NULL THEN NULL ELSE greatest(w.whi, q.q3) END AS whisker_hi,
       CASE WHEN q.q3 >= 1 THEN printf('%.2fs', q.q3)
            WHEN q.q3 IS NOT NULL THEN printf('%.2fms', q.q3 * 1000) END AS p75_label
FROM q JOIN w ON w.run = q.run AND w.metric = q.metric
"""

PROFILE_LATENCY_COMPARISON_SQL = f"""
WITH totals AS ({PHASE_TOTALS_SQL})
SELECT split_part(run, '-', 1) AS profile, metric, count(DISTINCT run) AS n_runs,
       count(total) AS n, avg(total) AS mean,
       quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.95) AS p95
FROM totals GROUP BY 1, 2
"""

DEVICE_LATENCY_PROFILE_SQL = f"""
WITH totals AS ({PHASE_TOTALS_SQL}),
per_device AS (
  SELECT run, metric, device, count(total) AS n, avg(total) AS mean,
         quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.95) AS p95
  FROM totals GROUP BY run, metric, device
)
SELECT run, metric, device, n, mean, median, p95,
       rank() OVER (PARTITION BY run, metric ORDER BY median DESC NULLS LAST) AS slowness_rank
FROM per_device
"""

STREAM_PHASE_TOTALS_SQL = f"""
SELECT run, metric, count(*) AS n, count(*) FILTER (WHERE total IS NULL) AS n_null,
       sum(total) AS sum_total, max(total) AS max_total
FROM ({PHASE_TOTALS_SQL}) GROUP BY run, metric
"""

RESULTS_WRITE_SQL = f"""
SELECT run, metric, count(*) AS n FROM ({PHASE_TOTALS_SQL}) GROUP BY run, metric
"""

PHASE_LOG_INGEST_SQL = r"""
SELECT run, split_part(run, '-', 1) AS profile, device,
       CASE WHEN regexp_extract(device, '^([A-Za-z]+)', 1) IN ('cs', 'br', 'sd', 'rac')
            THEN regexp_extract(device, '^([A-Za-z]+)', 1) END AS device_type,
       action, id, next_id,
       CASE WHEN regexp_full_match(trim(data), '[+-]?[0-9]+') THEN TRY_CAST(trim(data) AS INTEGER) END AS n,
       time, size,
       CASE WHEN NOT isnan(d0) THEN d0 END AS d0, CASE WHEN NOT isnan(d1) THEN d1 END AS d1,
       CASE WHEN NOT isnan(d2) THEN d2 END AS d2, CASE WHEN NOT isnan(d3) THEN d3 END AS d3,
       CASE WHEN NOT isnan(d4) THEN d4 END AS d4, CASE WHEN NOT isnan(d5) THEN d5 END AS d5,
       CASE WHEN NOT isnan(d6) THEN d6 END AS d6
FROM phase_records WHERE time IS NOT NULL
"""

LATENCY_FIGURE_SQL = f"""
WITH shown(profile, place, metric, label) AS (VALUES
  ('scion', 1, 'prop_filter', 'Retrieve Beacon'), ('scion', 2, 'written', 'Store Segment'),
  ('scion', 3, 'originated_bcn', 'Originate Beacon'), ('scion', 4, 'prop_bcn', 'Propagate Beacon'),
  ('scion', 5, 'handle_bcn', 'Handle Beacon'),
  ('irec', 1, 'job_retrieval', 'Retrieve Beacon'), ('irec', 2, 'job_execution', 'Execute Beacon'),
  ('irec', 3, 'prop_filter', 'Filter Beacon'), ('irec', 4, 'egress_mark', 'Mark Beacon'),
  ('irec', 5, 'written', 'Store Segment'), ('irec', 6, 'algorithm', 'Fetch Algorithm'),
  ('irec', 7, 'originated_bcn', 'Originate Beacon'), ('irec', 8, 'prop_bcn', 'Propagate Beacon'),
  ('irec', 9, 'handle_bcn', 'Handle Beacon'))
SELECT run, row_number() OVER (PARTITION BY run ORDER BY place) AS position, s.metric, label,
       n, q1, median, q3, whisker_lo, whisker_hi, p75_label
FROM ({LATENCY_SUMMARY_SQL}) s JOIN shown ON s.metric = shown.metric AND split_part(run, '-', 1) = profile
"""
