-- official new-home area per city and day from the primary source, each distinct row once
SELECT DISTINCT p.city, p.data_date, CAST(p.deal_area * 0.0001 AS DOUBLE) AS deal_area
FROM primary_deals p
WHERE p.date_type = 'day' AND p.dimension_type = 'city' AND p.segment = 'overall'
  AND EXISTS (SELECT 1 FROM cfg_new c
              WHERE c.city = p.city AND c.property_type = p.property_type AND c.source_kind = 'official'
                AND c.property_type IN ('new_residential', 'new_all'))
