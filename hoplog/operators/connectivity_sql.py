"""Plain SQL restating the reachability jobs, used to cross-check the Spark jobs in tests."""

CONNECTIVITY_LINES_SQL = r"""
WITH l AS (
  SELECT run, file, CAST(line_no AS INTEGER) AS line_no, trim(line) AS line
  FROM reach_lines WHERE trim(line) <> ''
),
b AS (SELECT run, file, min(line_no) AS first_no, max(line_no) AS last_no FROM l GROUP BY run, file),
f AS (
  SELECT l.*, b.first_no, b.last_no,
         string_split(regexp_replace(regexp_replace(l.file, '\.txt$', ''), '^[A-Za-z]+', ''), '_') AS parts
  FROM l JOIN b USING (run, file)
)
SELECT run,
       CASE WHEN len(parts) >= 4 THEN parts[1] || '-' || parts[2] || ':' || parts[3] || ':' || parts[4] END AS isd_as,
       line_no,
       CASE WHEN contains(line, '_') THEN 'peer' WHEN line_no = first_no THEN 'start'
            WHEN line_no = last_no THEN 'end' ELSE 'other' END AS kind,
       CASE WHEN contains(line, '_') THEN regexp_extract(line, '^(.*)_[^_]*$', 1) END AS peer,
       TRY_CAST(CASE WHEN contains(line, '_') THEN regexp_extract(line, '_([^_]*)$', 1) ELSE line END AS TIMESTAMPTZ) AS time
FROM f
"""

CONNECTIVITY_LATENCY_SQL = f"""
WITH lines AS ({CONNECTIVITY_LINES_SQL}),
r AS (
  SELECT run, isd_as AS src, peer AS dst, max({{'n': line_no, 't': time}}).t AS reached
  FROM lines WHERE kind = 'peer' AND peer <> isd_as GROUP BY run, isd_as, peer
),
s AS (SELECT run, isd_as, min(time) AS st FROM lines WHERE kind = 'start' GROUP BY run, isd_as)
SELECT r.run, r.src, r.dst, (epoch_us(r.reached) - epoch_us(least(ss.st, sd.st))) / 1e6 AS seconds
FROM r JOIN s sd ON sd.run = r.run AND sd.isd_as = r.dst
LEFT JOIN s ss ON ss.run = r.run AND ss.isd_as = r.src
"""

CONNECTIVITY_CDF_SQL = f"""
SELECT run, seconds, CASE WHEN rn = n - 1 THEN 1.0 ELSE rn / n END AS p
FROM (
  SELECT run, seconds, row_number() OVER (PARTITION BY run ORDER BY seconds) - 1 AS rn,
         count(*) OVER (PARTITION BY run) AS n
  FROM ({CONNECTIVITY_LATENCY_SQL}) WHERE seconds IS NOT NULL
)
"""

CONNECTIVITY_AUDIT_SQL = r"""
WITH a AS (
  SELECT run, file,
         min(CASE WHEN trim(line) <> '' THEN {'n': line_no, 'l': trim(line)} END).l AS first_line,
         max(CASE WHEN trim(line) <> '' THEN {'n': line_no, 'l': trim(line)} END).l AS last_line,
         bool_or(trim(line) <> '' AND contains(trim(line), '_')) AS any_peer,
         string_split(regexp_replace(regexp_replace(file, '\.txt$', ''), '^[A-Za-z]+', ''), '_') AS parts
  FROM reach_lines GROUP BY run, file
)
SELECT run, file,
       CASE WHEN len(parts) >= 4 THEN parts[1] || '-' || parts[2] || ':' || parts[3] || ':' || parts[4] END AS isd_as,
       CASE WHEN first_line IS NULL THEN false
            ELSE NOT contains(first_line, '_') AND NOT contains(last_line, '_') AND coalesce(any_peer, false) END AS complete
FROM a
"""
