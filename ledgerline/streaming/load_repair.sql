WITH flows(flow, folder, ending) AS (VALUES ('customers_incr_flow', 'customers', '.csv'), ('loans_incr_flow', 'loans', ''), ('deposit_incr_flow', 'deposits', '')),
loaded AS (
  SELECT 'customers_incr_flow' AS flow, source_file AS file_path, count(*) AS n FROM bank_customers GROUP BY source_file
  UNION ALL SELECT 'loans_incr_flow', source_file, count(*) FROM loans GROUP BY source_file
  UNION ALL SELECT 'deposit_incr_flow', source_file, count(*) FROM deposits GROUP BY source_file),
expected AS (
  SELECT f.file_path, count(l.line) FILTER (WHERE line_number > 1 AND l.line NOT IN ('', chr(13))) AS n
  FROM landing_files f LEFT JOIN landing_lines l ON l.file_path = f.file_path GROUP BY f.file_path),
known AS (
  SELECT flow, file_path FROM ingested_files UNION SELECT flow, file_path FROM loaded
  UNION SELECT flow, file_path FROM landing_files f JOIN flows USING (folder) WHERE ends_with(file_name, ending)),
counted AS (
  SELECT k.flow, k.file_path, i.file_path IS NOT NULL AS recorded, e.n AS expected_rows, coalesce(l.n, 0) AS loaded_rows
  FROM known k LEFT JOIN (SELECT DISTINCT flow, file_path FROM ingested_files) i USING (flow, file_path)
    LEFT JOIN expected e USING (file_path) LEFT JOIN loaded l USING (flow, file_path)),
judged AS (
  SELECT *, CASE WHEN NOT recorded THEN CASE WHEN loaded_rows = 0 THEN 'waiting' ELSE 'unrecorded' END
    WHEN expected_rows IS NULL THEN 'no_source' WHEN expected_rows = loaded_rows THEN 'complete'
    WHEN loaded_rows = 0 THEN 'missing' WHEN loaded_rows < expected_rows THEN 'partial' ELSE 'excess' END AS status
  FROM counted)
SELECT flow, file_path, recorded, expected_rows, loaded_rows, status,
  CASE WHEN status IN ('missing', 'partial', 'excess') THEN expected_rows ELSE loaded_rows END AS rows_after
FROM judged
