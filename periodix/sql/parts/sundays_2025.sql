rd AS (
    SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '2025-01-05', DATE '2025-12-28', INTERVAL 7 DAY) t(d)
)
