-- Sold monthly files whose path does not contain _filled.
SELECT DISTINCT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, file_path,
       regexp_extract(file_path, '[^/]*$', 0) AS file_name
FROM snapshot_rows
WHERE regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '^Sold[^/]*\.csv$')
  AND NOT contains(file_path, '_filled')
