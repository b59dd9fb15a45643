WITH days AS (
    SELECT city, data_date, inventory_units, round(inventory_area * 0.0001, 2) AS area,
           row_number() OVER (PARTITION BY city, data_date ORDER BY inventory_area DESC NULLS LAST, inventory_units DESC NULLS LAST) AS rn
    FROM primary_deals
    WHERE date_type = 'day' AND dimension_type = 'city' AND property_type = 'new_residential' AND segment = 'overall'
      AND city IN (SELECT city FROM cfg_inventory)
),
sundays AS (
    SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '2024-01-07', DATE '2025-12-28', INTERVAL 7 DAY) t(d)
),
per_city AS (
    SELECT s.report_date, d.city, max(d.data_date) AS snapshot_date,
           arg_max(d.area, d.data_date) AS area
    FROM sundays s JOIN days d ON d.rn = 1 AND d.area IS NOT NULL AND d.data_date < s.report_date
    GROUP BY s.report_date, d.city
),
found AS (
    SELECT p.report_date, p.city, p.snapshot_date, d.inventory_units AS units, p.area
    FROM per_city p JOIN days d ON d.rn = 1 AND d.city = p.city AND d.data_date = p.snapshot_date
),
every_row AS (
    SELECT * FROM found
    UNION ALL
    SELECT report_date, 'TOTAL', NULL, coalesce(sum(units), 0), sum(area) FROM found GROUP BY report_date
)
SELECT r.report_date, r.city, r.snapshot_date, CAST(r.units AS BIGINT) AS inventory_units, CAST(r.area AS DOUBLE) AS inventory_area,
       (CAST(r.area AS DOUBLE) - CAST(b.area AS DOUBLE)) / nullif(CAST(b.area AS DOUBLE), 0) AS pop
FROM every_row r LEFT JOIN every_row b ON b.city = r.city AND b.report_date = r.report_date - 7
