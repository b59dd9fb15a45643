-- include: tiers
-- E = 2025-06-30 against the previous month-end 2025-05-31
snap AS (
    SELECT city, data_date, inventory_units, round(inventory_area * 0.0001, 2) AS area
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city, data_date
                                     ORDER BY inventory_area DESC NULLS LAST, inventory_units DESC NULLS LAST) AS rn
        FROM primary_deals
        WHERE data_date IN (DATE '2025-06-30', DATE '2025-05-31') AND date_type = 'day' AND dimension_type = 'city'
          AND property_type = 'new_residential' AND segment = 'overall'
          AND city IN (SELECT city FROM cfg_inventory)
    ) WHERE rn = 1
),
cur AS (SELECT * FROM snap WHERE data_date = DATE '2025-06-30'),
prev AS (SELECT * FROM snap WHERE data_date = DATE '2025-05-31')
SELECT coalesce(t.tier, 'UNMAPPED') AS tier, c.city, c.inventory_units, CAST(c.area AS DOUBLE) AS inventory_area,
       CASE WHEN p.area <> 0 THEN CAST((c.area - p.area) AS DOUBLE) / CAST(p.area AS DOUBLE) END AS pop
FROM cur c LEFT JOIN prev p ON p.city = c.city LEFT JOIN tiers t ON t.city = c.city
UNION ALL
SELECT 'ALL', 'TOTAL', (SELECT CAST(sum(inventory_units) AS BIGINT) FROM cur), (SELECT CAST(sum(area) AS DOUBLE) FROM cur),
       CASE WHEN (SELECT sum(area) FROM prev) <> 0
            THEN CAST((SELECT sum(area) FROM cur) - (SELECT sum(area) FROM prev) AS DOUBLE) / CAST((SELECT sum(area) FROM prev) AS DOUBLE) END
