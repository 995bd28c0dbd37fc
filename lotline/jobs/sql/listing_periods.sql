-- Each record's listing month label and ISO-8601 window bounds.
SELECT record_id,
       strftime(ListingContractDate, '%Y%m') AS period,
       strftime(date_trunc('month', ListingContractDate), '%Y-%m-%d') || 'T00:00:00.000Z' AS window_start,
       strftime(date_trunc('month', ListingContractDate) + INTERVAL 1 MONTH, '%Y-%m-%d') || 'T00:00:00.000Z' AS window_end
FROM property_records
