"""Plain SQL restating the checkpoint-log jobs, used to cross-check the Spark jobs in tests."""

STAMP_LOG_SQL = r"""
WITH parsed AS (
  SELECT run, device, action, id, next_id,
         coalesce(list_filter(list_transform(
             string_split(regexp_replace(trim(time_array), '^\[|\]$', '', 'g'), ','), lambda x: trim(x)),
             lambda x: x <> ''), []) AS entries
  FROM checkpoint_records
)
SELECT run, device,
       CASE WHEN regexp_extract(device, '^([A-Za-z]+)', 1) IN ('cs', 'br', 'sd', 'rac')
            THEN regexp_extract(device, '^([A-Za-z]+)', 1) END AS device_type,
       action, id, string_split_regex(trim(id), '\s+')[2] AS seg_id, next_id,
       list_transform(entries, lambda x: TRY_CAST(x AS TIMESTAMPTZ)) AS times,
       CAST(len(entries) AS INTEGER) AS n_times
FROM parsed
"""

WORKER_MODE_SQL = f"""
SELECT run, CASE WHEN bool_and(n_times = 6) THEN 'Dynamic' ELSE 'Static' END AS mode
FROM ({STAMP_LOG_SQL}) WHERE action = 'Processed' GROUP BY run
"""

STAGE_DURATIONS_SQL = f"""
WITH s AS ({STAMP_LOG_SQL}),
m AS ({WORKER_MODE_SQL}),
rules(action, stage, a, b, mode) AS (VALUES
  ('Received', 'Duration', 1, -1, NULL), ('Received', 'Validate', 2, 3, NULL), ('Received', 'Verify', 3, 4, NULL),
  ('Received', 'PreFilter', 4, 5, NULL), ('Received', 'ValAlg', 5, 6, NULL), ('Received', 'Insert', 7, 8, NULL),
  ('Propagated', 'Duration', 1, -1, NULL), ('Propagated', 'Propagate', 2, -1, NULL), ('Propagated', 'Check', 3, 4, NULL),
  ('Propagated', 'Filter', 4, 5, NULL), ('Propagated', 'Extend', 5, 6, NULL), ('Propagated', 'PreMark', 6, 7, NULL),
  ('Propagated', 'Sender', 7, 8, NULL), ('Propagated', 'Send', 8, 9, NULL), ('Propagated', 'Mark', 9, 10, NULL),
  ('Originated', 'Duration', 1, -1, NULL), ('Originated', 'Sender', 1, 2, NULL), ('Originated', 'Create', 3, 4, NULL),
  ('Originated', 'Send', 5, 6, NULL),
  ('Retrieved', 'Duration', 1, -1, NULL), ('Retrieved', 'DbGetJob', 1, 2, NULL),
  ('Completed', 'Duration', 1, -1, NULL),
  ('Executed', 'Duration', 1, -1, NULL), ('Executed', 'Create', 1, 2, NULL), ('Executed', 'PrepMem', 2, 3, NULL),
  ('Executed', 'Exec', 3, 4, NULL), ('Executed', 'LoadRes', 4, 5, NULL), ('Executed', 'ReqProp', 5, 6, NULL),
  ('Processed', 'Duration', 1, -1, NULL), ('Processed', 'GetJob', 1, 2, NULL), ('Processed', 'JobComplete', -2, -1, NULL),
  ('Processed', 'GetAlg', 3, 4, 'Dynamic'), ('Processed', 'ExecAlg', 4, 5, 'Dynamic'),
  ('Processed', 'ExecAlg', 3, 4, 'Static')
)
SELECT s.run, s.device, s.action, s.id, r.stage,
       (epoch_us(s.times[r.b]) - epoch_us(s.times[r.a])) / 1e6 AS seconds
FROM s JOIN rules r ON r.action = s.action
LEFT JOIN m ON m.run = s.run
WHERE r.mode IS NULL OR r.mode = coalesce(m.mode, 'Static')
UNION ALL
SELECT run, device, action, id, id AS stage, (epoch_us(times[-1]) - epoch_us(times[1])) / 1e6
FROM s WHERE action = 'Written'
UNION ALL
SELECT run, device, action, id, CASE WHEN n_times = 2 THEN 'Exists' ELSE 'NotExists' END,
       (epoch_us(times[-1]) - epoch_us(times[1])) / 1e6
FROM s WHERE action = 'Algorithm' AND n_times >= 2
"""

STAGE_SUMMARY_SQL = f"""
WITH d AS (SELECT * FROM ({STAGE_DURATIONS_SQL}) WHERE action <> 'Written'),
q AS (
  SELECT run, action, stage, count(seconds) AS n, avg(seconds) AS mean,
         quantile_cont(seconds, 0.25) AS q1, quantile_cont(seconds, 0.5) AS median,
         quantile_cont(seconds, 0.75) AS q3
  FROM d GROUP BY run, action, stage
),
w AS (
  SELECT q.run, q.action, q.stage,
         min(CASE WHEN d.seconds >= q.q1 - 1.5 * (q.q3 - q.q1) THEN d.seconds END) AS wlo,
         max(CASE WHEN d.seconds <= q.q3 + 1.5 * (q.q3 - q.q1) THEN d.seconds END) AS whi
  FROM q JOIN d ON d.run = q.run AND d.action = q.action AND d.stage = q.stage
  GROUP BY q.run, q.action, q.stage
)
SELECT q.run, q.action, q.stage, q.n, q.mean, q.q1, q.median, q.q3,
       CASE WHEN q.q1 IS NULL THEN NULL ELSE least(w.wlo, q.q1) END AS whisker_lo,
       CASE WHEN q.q3 IS NULL THEN NULL ELSE greatest(w.whi, q.q3) END AS whisker_hi
FROM q JOIN w USING (run, action, stage)
"""

PROFILE_STAGE_COMPARISON_SQL = f"""
SELECT split_part(run, '-', 1) AS profile, action, stage, count(DISTINCT run) AS n_runs,
       count(seconds) AS n, avg(seconds) AS mean,
       quantile_cont(seconds, 0.5) AS median, quantile_cont(seconds, 0.95) AS p95
FROM ({STAGE_DURATIONS_SQL}) WHERE action <> 'Written' GROUP BY 1, 2, 3
"""

COMPARE_RUNS_SQL = f"""
SELECT action, run, count(*) AS n,
       avg(CASE WHEN n_times > 0 THEN (epoch_us(times[-1]) - epoch_us(times[1])) / 1e6 END) AS mean_seconds
FROM ({STAMP_LOG_SQL}) GROUP BY action, run
"""

DEVICE_DIFF_SQL = """
WITH b AS (SELECT min(run) AS ra, max(run) AS rb FROM checkpoint_records),
d AS (
  SELECT device, bool_or(run = b.ra) AS in_a, bool_or(run = b.rb) AS in_b
  FROM checkpoint_records, b WHERE starts_with(device, 'cs') AND run IN (b.ra, b.rb) GROUP BY device
)
SELECT device, CASE WHEN in_a THEN 'a' ELSE 'b' END AS present_in FROM d WHERE in_a <> in_b
"""

UNPROCESSED_BEACONS_SQL = """
SELECT r.run, count(p.id) AS n
FROM (SELECT DISTINCT run FROM checkpoint_records WHERE action = 'Received') r
LEFT JOIN (
  SELECT c.run, c.id FROM checkpoint_records c
  WHERE c.action = 'Received'
    AND NOT EXISTS (SELECT 1 FROM checkpoint_records x WHERE x.action = 'Processed' AND x.run = c.run AND x.id = c.id)
) p ON p.run = r.run
GROUP BY r.run
"""

BEACON_EVENTS_SQL = f"""
SELECT run, device, action, id, next_id, seg_id, times[1] AS start_time, times[-1] AS end_time
FROM ({STAMP_LOG_SQL}) WHERE action IN ('Originated', 'Received', 'Propagated') AND n_times > 0
"""

ORIGINATIONS_SQL = f"""
SELECT run, device, id, next_id, seg_id, start_time, end_time FROM ({BEACON_EVENTS_SQL}) WHERE action = 'Originated'
"""

SHARED_SEGMENTS_SQL = f"""
SELECT run, seg_id, count(DISTINCT device) AS n_origins
FROM ({BEACON_EVENTS_SQL}) WHERE action = 'Originated' AND seg_id IS NOT NULL
GROUP BY run, seg_id HAVING count(DISTINCT device) >= 2
"""

EXCLUSIVE_SEGMENTS_SQL = f"""
SELECT DISTINCT e.run, e.device AS origin, e.seg_id
FROM ({BEACON_EVENTS_SQL}) e
WHERE e.action = 'Originated' AND e.seg_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({SHARED_SEGMENTS_SQL}) s WHERE s.run = e.run AND s.seg_id = e.seg_id)
"""

DIRECT_ARRIVALS_SQL = f"""
SELECT r.run, x.origin, r.device, min(r.end_time) AS arrival
FROM ({BEACON_EVENTS_SQL}) r JOIN ({EXCLUSIVE_SEGMENTS_SQL}) x ON x.run = r.run AND x.seg_id = r.seg_id
WHERE r.action = 'Received' AND r.device <> x.origin
GROUP BY r.run, x.origin, r.device
"""

ATTRIBUTE_ORIGIN_SQL = f"""
WITH RECURSIVE ev AS (
  SELECT e.* FROM ({BEACON_EVENTS_SQL}) e
  WHERE EXISTS (SELECT 1 FROM ({SHARED_SEGMENTS_SQL}) s WHERE s.run = e.run AND s.seg_id = e.seg_id)
),
lab(run, origin, device, action, id, next_id, end_time) AS (
  SELECT run, device, device, action, id, next_id, end_time FROM ev WHERE action = 'Originated'
  UNION
  SELECT e.run, l.origin, e.device, e.action, e.id, e.next_id, e.end_time
  FROM lab l JOIN ev e ON e.run = l.run AND e.id = l.next_id
  WHERE l.action <> 'Received' AND e.action <> 'Originated'
)
SELECT DISTINCT run, origin, device, action, id, end_time FROM lab
"""

BEACON_ROOTS_SQL = """
WITH ids AS (SELECT DISTINCT run, id FROM checkpoint_records),
o AS (SELECT run, id, min(device) AS d FROM checkpoint_records WHERE action = 'Originated' GROUP BY run, id),
p AS (SELECT run, next_id AS id, min(device) AS d FROM checkpoint_records
      WHERE action = 'Propagated' AND next_id IS NOT NULL GROUP BY run, next_id)
SELECT ids.run, ids.id, coalesce(o.d, p.d) AS device
FROM ids LEFT JOIN o USING (run, id) LEFT JOIN p USING (run, id)
WHERE coalesce(o.d, p.d) IS NOT NULL
"""

APPROX_DISTINCT_EXACT_SQL = """
SELECT run, action, count(*) AS n_rows, CAST(count(DISTINCT id) AS DOUBLE) AS distinct_ids
FROM checkpoint_records GROUP BY run, action
"""

STREAM_BEACON_ARRIVALS_SQL = f"""
SELECT run, device, count(*) AS n, min(times[-1]) AS first_arrival, max(times[-1]) AS last_arrival
FROM ({STAMP_LOG_SQL}) WHERE action = 'Received' AND n_times > 0 GROUP BY run, device
"""

HOP_DELAYS_SQL = f"""
WITH e AS ({BEACON_EVENTS_SQL}),
sent AS (SELECT DISTINCT run, device AS sender, next_id AS id, start_time AS sent_at
         FROM e WHERE action = 'Propagated' AND next_id IS NOT NULL),
got AS (SELECT DISTINCT run, device AS receiver, id, end_time AS received_at FROM e WHERE action = 'Received'),
hops AS (
  SELECT s.run, s.sender, g.receiver, (epoch_us(g.received_at) - epoch_us(s.sent_at)) / 1e6 AS seconds
  FROM sent s JOIN got g ON g.run = s.run AND g.id = s.id WHERE s.sender <> g.receiver
)
SELECT run, sender, receiver, count(seconds) AS n, avg(seconds) AS mean,
       quantile_cont(seconds, 0.5) AS median, quantile_cont(seconds, 0.95) AS p95
FROM hops GROUP BY run, sender, receiver
"""
