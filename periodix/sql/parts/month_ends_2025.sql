rd AS (
    SELECT last_day(CAST(d AS DATE)) AS report_date FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)
)
