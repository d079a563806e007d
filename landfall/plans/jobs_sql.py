"""DuckDB reference SQL for the jobs whose result plain SQL can state, over the landing tables registered
as views under their own names. The tests compare each job with its statement."""

# Column lines of every sidecar: comments and blank lines skipped, names trimmed, types resolved.
_SIDECAR_LINES = r"""
WITH raw AS (
  SELECT meta_path, root, source, string_split(meta_path, '/')[-2] AS table_name,
         UNNEST(string_split(content, chr(10))) AS line,
         UNNEST(range(1, len(string_split(content, chr(10))) + 1)) AS line_no
  FROM meta_files
), kept AS (
  SELECT *, string_split(regexp_replace(line, '\|+$', ''), '|') AS f
  FROM raw
  WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND NOT starts_with(line, '#')
), specs AS (
  SELECT meta_path, root, source, table_name, line_no,
         CAST(row_number() OVER (PARTITION BY meta_path ORDER BY line_no) AS INTEGER) AS ordinal,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
         lower(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS declared_type,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS fmt,
         len(f) AS n_fields
  FROM kept
), typed AS (
  SELECT *,
    name IN ('I_UNIQ_KPI', 'I_REGRP_KPI', 'I_UNIQ_KPI_JURID_M', 'ID_RP_GA', 'ID_RP_PERS', 'ID_RP_EJ',
             'ID_RP_PERS_LG') AS overridden,
    CASE WHEN name IN ('I_UNIQ_KPI', 'I_REGRP_KPI', 'I_UNIQ_KPI_JURID_M', 'ID_RP_GA', 'ID_RP_PERS', 'ID_RP_EJ',
                       'ID_RP_PERS_LG') THEN 'long'
         WHEN declared_type IN ('string', 'integer', 'long', 'double', 'date') THEN declared_type
         WHEN declared_type IS NOT NULL THEN 'string' END AS type
  FROM specs
), columns AS (
  SELECT *, CASE WHEN type = 'date' AND fmt = 'YYYY-MM-DD' THEN 'yyyy-MM-dd' END AS date_format,
         type IS NOT NULL AND NOT (type = 'date' AND n_fields < 3) AS valid
  FROM typed
)
"""

SIDECAR_DISCOVERY_SQL = """
SELECT meta_path, root, source, string_split(meta_path, '/')[-2] AS table_name,
       meta_path = min(meta_path) OVER (PARTITION BY root, source, string_split(meta_path, '/')[-2]) AS is_first,
       content
FROM meta_files
"""

SIDECAR_COLUMN_SPECS_SQL = _SIDECAR_LINES + """
SELECT meta_path, table_name, ordinal, name, declared_type, type, date_format, valid FROM columns
"""

SIDECAR_TYPE_OVERRIDES_SQL = _SIDECAR_LINES + """
SELECT meta_path, ordinal, name, declared_type, type, declared_type IS DISTINCT FROM 'long' AS changed
FROM columns WHERE overridden
"""

SIDECAR_OUTPUT_SCHEMA_SQL = _SIDECAR_LINES + """
, firsts AS (
  SELECT meta_path FROM meta_files
  QUALIFY meta_path = min(meta_path) OVER (PARTITION BY root, source, string_split(meta_path, '/')[-2])
)
SELECT meta_path, table_name, ordinal, name AS read_name, lower(name) AS output_name,
       CASE type WHEN 'string' THEN 'string' WHEN 'double' THEN 'double' WHEN 'date' THEN 'date' ELSE 'bigint' END
         AS output_type
FROM columns
WHERE meta_path IN (SELECT meta_path FROM firsts)
  AND meta_path NOT IN (SELECT meta_path FROM columns WHERE NOT valid)
"""

SIDECAR_PROBLEMS_SQL = _SIDECAR_LINES + """
SELECT meta_path, CAST(line_no AS INTEGER) AS line_no, issue,
       CASE WHEN issue IN ('missing_type', 'missing_date_format') THEN 'error' ELSE 'warning' END AS severity
FROM (
  SELECT meta_path, line_no,
    CASE WHEN type IS NULL THEN 'missing_type'
         WHEN type = 'date' AND n_fields < 3 THEN 'missing_date_format'
         WHEN NOT overridden AND declared_type NOT IN ('string', 'integer', 'long', 'double', 'date')
           THEN 'unknown_type'
         WHEN type = 'date' AND date_format IS NULL THEN 'unknown_date_format'
         WHEN contains(name, '.') THEN 'dot_in_name' END AS issue
  FROM columns
) WHERE issue IS NOT NULL
"""

SIDECAR_CONFLICTS_SQL = _SIDECAR_LINES + """
, lists AS (
  SELECT meta_path, list({'n': name, 't': type, 'f': date_format} ORDER BY ordinal) AS specs
  FROM columns GROUP BY meta_path
)
SELECT m.root, m.source, string_split(m.meta_path, '/')[-2] AS table_name, count(*) AS n_sidecars,
       min(m.meta_path) AS used, count(DISTINCT coalesce(l.specs, [])) > 1 AS differ
FROM meta_files m LEFT JOIN lists l USING (meta_path)
GROUP BY ALL HAVING count(*) >= 2
"""

REQUEST_FILE_LISTING_SQL = """
SELECT f.file_id, f.source, f.table_name, f.file_name, f.file_name LIKE '%.csv' AS read
FROM data_files f JOIN run_requests r ON r.request_id = 5134
WHERE f.root = 'landing' AND f.received_at <= r.requested_at
  AND (f.removed_at IS NULL OR f.removed_at > r.requested_at)
"""

FILE_DAYS_SQL = """
SELECT file_id, CAST(received_at AS DATE) AS received_day, CAST(removed_at AS DATE) AS removed_day
FROM data_files
"""

RUN_DATE_TEXT_SQL = """
SELECT request_id, strftime(run_date, '%Y-%m-%d') AS text, run_date AS day, CAST(run_date AS TIMESTAMP) AS ts
FROM run_requests
"""

#: Files that repeat lines of earlier files of their folder, current files.
RESENT_LINES_SQL = r"""
WITH files AS (
  SELECT * FROM data_files
  WHERE received_at <= TIMESTAMP '2024-07-01' AND (removed_at IS NULL OR removed_at > TIMESTAMP '2024-07-01')
    AND ends_with(file_name, '.csv')
), texts AS (
  SELECT f.*, regexp_replace(line, '\r$', '') AS text FROM files f JOIN data_lines USING (file_id)
  WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
), marked AS (
  SELECT file_id, (received_at, file_id) > min((received_at, file_id)) OVER (PARTITION BY root, source, table_name, text) AS again
  FROM texts
), counts AS (SELECT file_id, count(*) AS lines, count(*) FILTER (again) AS seen_before FROM marked GROUP BY file_id)
SELECT file_id, root, source, table_name, file_name, coalesce(lines, 0), coalesce(seen_before, 0),
       coalesce(lines > 0 AND seen_before = lines, false)
FROM files LEFT JOIN counts USING (file_id)
"""
