WITH w AS (SELECT f.flow, lf.file_path, lf.modified_at
FROM landing_files lf JOIN (VALUES ('customers_incr_flow', 'customers', true), ('loans_incr_flow', 'loans', false), ('deposit_incr_flow', 'deposits', false)) AS f(flow, folder, csv_only) ON lf.folder = f.folder AND (NOT f.csv_only OR suffix(lf.file_name, '.csv'))
WHERE NOT EXISTS (SELECT 1 FROM ingested_files i WHERE i.flow = f.flow AND i.file_path = lf.file_path)),
new_lines AS (
  SELECT l.file_path AS source_file FROM landing_lines l JOIN w ON l.file_path = w.file_path
  WHERE w.flow = 'loans_incr_flow' AND l.line_number > 1 AND regexp_replace(l.line, '\r$', '') <> '')
SELECT source_file, count(*)::BIGINT AS row_count
FROM (SELECT source_file FROM loans UNION ALL SELECT source_file FROM new_lines)
GROUP BY source_file
