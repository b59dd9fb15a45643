-- include: new_daily
SELECT c.city, CAST(t.d AS DATE) AS data_date
FROM new_cities c CROSS JOIN generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
