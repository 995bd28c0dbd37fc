-- Every header cell of every file with its addressable name (a repeat of a becomes a.1, a.2, ...).
WITH heads AS (
  SELECT DISTINCT file_path, text FROM snapshot_rows WHERE record_no = 0
),
cells AS (
  SELECT file_path, c.pos AS position,
         CASE WHEN c.cell LIKE '"%"' AND length(c.cell) >= 2
              THEN replace(c.cell[2:length(c.cell) - 1], '""', '"') ELSE c.cell END AS header
  FROM heads,
       LATERAL (SELECT unnest(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS cell,
                       generate_subscripts(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1), 1) AS pos) c
  WHERE text <> ''
)
SELECT file_path, CAST(position AS INTEGER) AS position, header,
       CASE WHEN count(*) OVER (PARTITION BY file_path, header ORDER BY position
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
            THEN header
            ELSE header || '.' || CAST(count(*) OVER (PARTITION BY file_path, header ORDER BY position
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS VARCHAR)
       END AS column_name
FROM cells
