-- the same from the second source; trailing ASCII blanks are dropped from its city names before matching
SELECT DISTINCT rtrim(s.dimension_value, ' ') AS city, s.data_date, CAST(s.deal_area * 0.0001 AS DOUBLE) AS deal_area
FROM secondary_deals s
WHERE s.date_type = 'day' AND s.dimension_type = 'city' AND s.segment = 'overall'
  AND EXISTS (SELECT 1 FROM cfg_new c
              WHERE c.city = rtrim(s.dimension_value, ' ') AND c.property_type = s.property_type
                AND c.source_kind = 'official' AND c.property_type IN ('new_residential', 'new_all'))
