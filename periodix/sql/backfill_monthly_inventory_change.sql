-- include: tiers
-- include: month_ends_2025
pairs AS (SELECT report_date, report_date AS c, CAST(CAST(date_trunc('month', report_date) AS DATE) - 1 AS DATE) AS p FROM rd),
snap AS (
    SELECT city, data_date, inventory_units, round(inventory_area * 0.0001, 2) AS area
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city, data_date
                                     ORDER BY inventory_area DESC NULLS LAST, inventory_units DESC NULLS LAST) AS rn
        FROM primary_deals
        WHERE date_type = 'day' AND dimension_type = 'city' AND property_type = 'new_residential' AND segment = 'overall'
          AND city IN (SELECT city FROM cfg_inventory)
    ) WHERE rn = 1
),
cur AS (SELECT p.report_date, s.* FROM pairs p JOIN snap s ON s.data_date = p.c),
prev AS (SELECT p.report_date, s.* FROM pairs p JOIN snap s ON s.data_date = p.p),
tot AS (
    SELECT p.report_date,
           (SELECT CAST(sum(inventory_units) AS BIGINT) FROM cur c WHERE c.report_date = p.report_date) AS units,
           (SELECT sum(area) FROM cur c WHERE c.report_date = p.report_date) AS area,
           (SELECT sum(area) FROM prev v WHERE v.report_date = p.report_date) AS parea
    FROM pairs p
)
SELECT c.report_date, coalesce(t.tier, 'UNMAPPED') AS tier, c.city, c.inventory_units, CAST(c.area AS DOUBLE) AS inventory_area,
       CASE WHEN v.area <> 0 THEN CAST(c.area - v.area AS DOUBLE) / CAST(v.area AS DOUBLE) END AS pop
FROM cur c LEFT JOIN prev v ON v.report_date = c.report_date AND v.city = c.city LEFT JOIN tiers t ON t.city = c.city
UNION ALL
SELECT report_date, 'ALL', 'TOTAL', units, CAST(area AS DOUBLE),
       CASE WHEN parea <> 0 THEN CAST(area - parea AS DOUBLE) / CAST(parea AS DOUBLE) END
FROM tot
