-- Sold monthly files directly in each folder, with base names and byte sizes (records plus CR LF).
WITH recs AS (SELECT DISTINCT file_path, record_no, text FROM snapshot_rows)
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, file_path,
       regexp_extract(file_path, '[^/]*$', 0) AS file_name,
       sum(octet_length(encode(text)) + 2) AS size_bytes
FROM recs
WHERE regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '^Sold[^/]*\.csv$')
GROUP BY file_path
