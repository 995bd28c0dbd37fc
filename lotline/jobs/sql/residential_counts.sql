-- Rows before and after the exact Residential filter.
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE PropertyType = 'Residential') AS rows_after
FROM property_records
