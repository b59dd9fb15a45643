wk_rdays AS (
    SELECT 'current' AS panel, CAST(d AS DATE) AS data_date
    FROM generate_series(DATE '2025-04-27', DATE '2025-06-21', INTERVAL 1 DAY) t(d)
    UNION ALL
    SELECT 'ly', CAST(d AS DATE) FROM generate_series(DATE '2024-06-01', DATE '2024-06-22', INTERVAL 1 DAY) t(d)
),
wk_resale AS (
    SELECT w.panel, c.city, w.data_date, r.deal_units
    FROM resale_cities c CROSS JOIN wk_rdays w
    LEFT JOIN resale_daily r ON r.city = c.city AND r.data_date = w.data_date
)
