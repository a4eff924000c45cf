SELECT flow, file_path
FROM (SELECT f.flow, lf.file_path, lf.modified_at
FROM landing_files lf JOIN (VALUES ('customers_incr_flow', 'customers', true), ('loans_incr_flow', 'loans', false), ('deposit_incr_flow', 'deposits', false)) AS f(flow, folder, csv_only) ON lf.folder = f.folder AND (NOT f.csv_only OR suffix(lf.file_name, '.csv'))
WHERE NOT EXISTS (SELECT 1 FROM ingested_files i WHERE i.flow = f.flow AND i.file_path = lf.file_path))
