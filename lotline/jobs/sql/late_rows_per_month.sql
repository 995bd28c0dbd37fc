-- Rows and late rows (received after the month ended, UTC) per extract month.
WITH months AS (
  SELECT 'listing' AS dataset, ListingContractDate AS d, received_at FROM property_records
  WHERE ListingContractDate IS NOT NULL
  UNION ALL
  SELECT 'sold', CloseDate, received_at FROM property_records
  WHERE MlsStatus = 'Closed' AND CloseDate IS NOT NULL
)
SELECT dataset, strftime(d, '%Y%m') AS period, count(*) AS rows,
       count(*) FILTER (WHERE received_at >= timezone('UTC', CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS TIMESTAMP))) AS late_rows,
       count(*) FILTER (WHERE received_at >= timezone('UTC', CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS TIMESTAMP))) > 0 AS needs_refresh
FROM months
GROUP BY dataset, period
