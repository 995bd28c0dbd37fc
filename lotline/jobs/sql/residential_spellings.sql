-- Property type spellings equal to Residential only after trimming and case folding.
SELECT PropertyType AS property_type, count(*) AS rows
FROM property_records
WHERE PropertyType <> 'Residential'
  AND lower(regexp_replace(PropertyType, '^\s+|\s+$', '', 'g')) = 'residential'
GROUP BY PropertyType
