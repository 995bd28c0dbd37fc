-- Rows each monthly snapshot would receive, 2025-01 to the latest month with rows, zeros included.
WITH months AS (
  SELECT 'listing' AS dataset, ListingContractDate AS d FROM property_records WHERE ListingContractDate IS NOT NULL
  UNION ALL
  SELECT 'sold', CloseDate FROM property_records WHERE MlsStatus = 'Closed' AND CloseDate IS NOT NULL
),
kept AS (SELECT * FROM months WHERE d >= DATE '2025-01-01'),
grid AS (
  SELECT ds.dataset, strftime(m, '%Y%m') AS period
  FROM (SELECT unnest(generate_series(DATE '2025-01-01', (SELECT max(date_trunc('month', d)) FROM kept), INTERVAL 1 MONTH)) AS m) g,
       (VALUES ('listing'), ('sold')) ds(dataset)
)
SELECT g.dataset, g.period, coalesce(c.rows, 0) AS rows
FROM grid g LEFT JOIN (SELECT dataset, strftime(d, '%Y%m') AS period, count(*) AS rows FROM kept GROUP BY ALL) c
  ON g.dataset = c.dataset AND g.period = c.period
