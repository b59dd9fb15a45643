WITH ranked AS (
    SELECT city, data_date, inventory_units, inventory_area,
           row_number() OVER (PARTITION BY city ORDER BY inventory_area DESC NULLS LAST, inventory_units DESC NULLS LAST) AS rn
    FROM primary_deals
    WHERE data_date = DATE '2025-06-21' AND date_type = 'day' AND dimension_type = 'city'
      AND property_type = 'new_residential' AND segment = 'overall'
      AND city IN (SELECT city FROM cfg_inventory)
)
SELECT city, data_date AS snapshot_date, inventory_units,
       CAST(round(inventory_area * 0.0001, 2) AS DOUBLE) AS inventory_area
FROM ranked WHERE rn = 1
