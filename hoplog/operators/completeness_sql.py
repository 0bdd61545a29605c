"""The completeness of runs stated in SQL."""

from hoplog.operators.connectivity_sql import CONNECTIVITY_AUDIT_SQL

_ELEMENT = "^(cs|br|sd|rac)([0-9]+)_([0-9A-Fa-f]+)_([0-9A-Fa-f]+)_([0-9A-Fa-f]+)(_[0-9]+)?$"

RUN_COMPLETENESS_SQL = f"""
WITH names AS (
  SELECT run, device AS name, 'phase' AS kind FROM phase_records
  UNION SELECT run, device, 'checkpoint' FROM checkpoint_records
  UNION SELECT run, array_to_string(string_split(pod, '-')[2:len(string_split(pod, '-')) - 3], '_'), 'usage'
        FROM usage_samples WHERE pod LIKE 'kathara-%'
  UNION SELECT run, regexp_replace(file, '\\.txt$', ''), CASE WHEN complete THEN 'complete' ELSE 'file' END
        FROM ({CONNECTIVITY_AUDIT_SQL})
), seen AS (
  SELECT run, kind, regexp_replace(name, '{_ELEMENT}', '\\2-\\3:\\4:\\5') AS isd_as
  FROM names WHERE regexp_matches(name, '{_ELEMENT}')
), flags AS (
  SELECT run, isd_as, bool_or(kind = 'phase') AS has_phase_log, bool_or(kind = 'checkpoint') AS has_checkpoint_log,
         bool_or(kind = 'usage') AS has_usage, bool_or(kind = 'complete') AS reach_complete,
         bool_or(kind IN ('file', 'complete')) AS has_file
  FROM seen GROUP BY run, isd_as
), named AS (
  SELECT DISTINCT run, regexp_replace(regexp_replace(file, '\\.txt$', ''), '{_ELEMENT}', '\\2-\\3:\\4:\\5') AS isd_as,
         regexp_extract(trim(line), '^(.*)_[^_]*$', 1) AS peer
  FROM reach_lines WHERE line LIKE '%\\_%' ESCAPE '\\'
), peers AS (
  SELECT a.run, a.isd_as, count(b.isd_as) AS missing_peers
  FROM flags a LEFT JOIN flags b ON a.run = b.run AND a.isd_as <> b.isd_as AND b.has_file
    AND NOT EXISTS (SELECT 1 FROM named n WHERE n.run = a.run AND n.isd_as = a.isd_as AND n.peer = b.isd_as)
  WHERE a.has_file GROUP BY a.run, a.isd_as
)
SELECT run, isd_as, has_phase_log, has_checkpoint_log, has_usage, reach_complete, missing_peers,
       has_phase_log AND has_checkpoint_log AND has_usage AND reach_complete
         AND coalesce(missing_peers = 0, false) AS complete
FROM flags LEFT JOIN peers USING (run, isd_as)
"""
