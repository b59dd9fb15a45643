-- resale units from the second source, city names cleaned before matching
SELECT DISTINCT rtrim(s.dimension_value, ' ') AS city, s.data_date, s.deal_units
FROM secondary_deals s
WHERE s.date_type = 'day' AND s.dimension_type = 'city'
  AND EXISTS (SELECT 1 FROM cfg_resale c
              WHERE c.city = rtrim(s.dimension_value, ' ') AND c.property_type = s.property_type)
