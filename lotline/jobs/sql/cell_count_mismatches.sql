-- Data records whose cell count differs from their file's header.
WITH recs AS (SELECT DISTINCT file_path, record_no, text FROM snapshot_rows),
counted AS (
  SELECT file_path, record_no,
         len(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS cells
  FROM recs WHERE text <> ''
)
SELECT d.file_path, d.record_no, CAST(d.cells AS INTEGER) AS cells, CAST(h.cells AS INTEGER) AS header_cells,
       CASE WHEN d.cells > h.cells THEN 'long' ELSE 'short' END AS kind
FROM counted d JOIN counted h ON h.file_path = d.file_path AND h.record_no = 0
WHERE d.record_no > 0 AND d.cells <> h.cells
