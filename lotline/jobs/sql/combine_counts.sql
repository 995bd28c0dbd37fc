-- Per board folder and dataset: files, data records, and records whose first PropertyType cell is Residential.
WITH recs AS (SELECT DISTINCT file_path, record_no, text FROM snapshot_rows),
parsed AS (
  SELECT file_path, record_no,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda c: CASE WHEN c LIKE '"%"' AND length(c) >= 2
                                  THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
  FROM recs WHERE text <> '' OR record_no = 0
),
files AS (
  SELECT file_path, regexp_extract(file_path, '^([^/]+)/', 1) AS folder,
         CASE WHEN regexp_matches(file_path, '/Sold[^/]*\.csv$') THEN 'sold' ELSE 'listing' END AS dataset,
         list_position(cells, 'PropertyType') AS cat
  FROM parsed
  WHERE record_no = 0
    AND regexp_matches(file_path, '^[^/]+/(Sold|Listing)[^/]*\.csv$')
    AND NOT regexp_matches(file_path, '^[^/]*_rejects/')
    AND NOT contains(file_path, '_filled')
)
SELECT f.folder, f.dataset, count(DISTINCT f.file_path) AS files,
       count(p.record_no) AS rows_before,
       count(p.record_no) FILTER (WHERE f.cat IS NOT NULL AND f.cat > 0 AND p.cells[f.cat] = 'Residential') AS rows_after
FROM files f LEFT JOIN parsed p ON p.file_path = f.file_path AND p.record_no > 0
GROUP BY f.folder, f.dataset
