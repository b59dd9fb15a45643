-- resale units per city and day of configured (city, property type) pairs, primary source
SELECT DISTINCT p.city, p.data_date, p.deal_units
FROM primary_deals p
WHERE p.date_type = 'day' AND p.dimension_type = 'city'
  AND EXISTS (SELECT 1 FROM cfg_resale c WHERE c.city = p.city AND c.property_type = p.property_type)
