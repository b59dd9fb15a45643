-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
-- include: whole_filled
ends AS (
    SELECT last_day(CAST(d AS DATE)) AS report_date FROM generate_series(DATE '2024-06-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)
),
stock AS (
    SELECT p.data_date AS report_date, p.city, round(max(p.inventory_area) * 0.0001, 2) AS area
    FROM primary_deals p JOIN ends e ON p.data_date = e.report_date
    WHERE p.date_type = 'day' AND p.dimension_type = 'city' AND p.property_type = 'new_residential' AND p.segment = 'overall'
      AND p.city IN (SELECT city FROM cfg_inventory)
    GROUP BY p.data_date, p.city
    HAVING max(p.inventory_area) IS NOT NULL
),
per_city AS (
    SELECT s.report_date, s.city, s.area, coalesce(sum(w.deal_area), 0) AS sold
    FROM stock s JOIN whole_new_filled w
      ON w.city = s.city AND w.data_date <= s.report_date
     AND w.data_date > last_day(CAST(s.report_date - INTERVAL 6 MONTH AS DATE))
    GROUP BY s.report_date, s.city, s.area
),
every_row AS (
    SELECT report_date, city, area, sold FROM per_city
    UNION ALL
    SELECT report_date, 'TOTAL', sum(area), sum(sold) FROM per_city GROUP BY report_date
)
SELECT report_date, city, CAST(area AS DOUBLE) AS inventory_area, CAST(sold AS DOUBLE) / 6 AS monthly_area,
       CAST(area AS DOUBLE) / nullif(CAST(sold AS DOUBLE) / 6, 0) AS months_of_supply
FROM every_row
