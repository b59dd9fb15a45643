-- every distinct primary row with the first validation rule it fails (NULL when valid)
SELECT city, data_date, property_type, segment, date_type, dimension_type, district,
       deal_area, deal_units, inventory_units, inventory_area, loaded_at,
       CASE WHEN NOT coalesce(property_type IN ('new_residential', 'new_all', 'resale_residential', 'resale_all'), false)
                 OR NOT coalesce(segment IN ('overall', 'below_90sqm', '90_144sqm', 'above_144sqm'), false)
                 OR NOT coalesce(date_type IN ('day', 'week', 'month'), false)
                 OR NOT coalesce(dimension_type IN ('city', 'plate'), false) THEN 'bad_category'
            WHEN (dimension_type = 'plate' AND district IS NULL) OR (dimension_type = 'city' AND district IS NOT NULL) THEN 'bad_district'
            WHEN coalesce(deal_area < 0, false) OR coalesce(deal_units < 0, false)
                 OR coalesce(inventory_units < 0, false) OR coalesce(inventory_area < 0, false) THEN 'negative'
       END AS reject_reason
FROM (SELECT DISTINCT * FROM primary_deals) p
