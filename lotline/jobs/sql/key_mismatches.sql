-- Records whose text and numeric listing keys disagree or where exactly one is missing.
SELECT record_id, ListingKey, ListingKeyNumeric,
       CASE WHEN ListingKey IS NOT NULL AND ListingKeyNumeric IS NULL THEN 'numeric_missing'
            WHEN ListingKey IS NULL AND ListingKeyNumeric IS NOT NULL THEN 'key_missing'
            ELSE 'mismatch' END AS kind
FROM property_records
WHERE (ListingKey IS NULL) <> (ListingKeyNumeric IS NULL)
   OR (ListingKey IS NOT NULL AND ListingKeyNumeric IS NOT NULL AND ListingKey <> CAST(ListingKeyNumeric AS VARCHAR))
