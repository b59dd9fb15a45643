mo_days AS (
    -- report date 2025-06-30: month 6 is not before June, so the current span is 2025-01-01 .. 2025-06-30;
    -- last-year span 2024-01-01 .. last_day(2024-06-30)
    SELECT 'current' AS panel, CAST(d AS DATE) AS data_date
    FROM generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d)
    UNION ALL
    SELECT 'ly', CAST(d AS DATE) FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) t(d)
),
mo_new_zero AS (
    SELECT w.panel, c.city, w.data_date,
           CASE WHEN n.deal_area IS NULL AND c.zero_fill
                     AND (dayofweek(w.data_date) IN (0, 6) OR w.data_date IN (SELECT holiday_date FROM holidays))
                THEN CAST(0 AS DECIMAL(24, 6)) ELSE n.deal_area END AS deal_area
    FROM new_cities c CROSS JOIN mo_days w
    LEFT JOIN new_daily n ON n.city = c.city AND n.data_date = w.data_date
),
mo_new AS (
    SELECT z.panel, z.city, z.data_date, coalesce(z.deal_area, CAST(s.value AS DECIMAL(24, 6))) AS deal_area
    FROM mo_new_zero z
    LEFT JOIN supplement_latest s ON s.market = 'new' AND s.city = z.city AND s.data_date = z.data_date
),
mo_resale AS (
    SELECT w.panel, c.city, w.data_date, coalesce(r.deal_units, s.value) AS deal_units
    FROM resale_cities c CROSS JOIN mo_days w
    LEFT JOIN resale_daily r ON r.city = c.city AND r.data_date = w.data_date
    LEFT JOIN supplement_latest s ON s.market = 'resale' AND s.city = c.city AND s.data_date = w.data_date
)
