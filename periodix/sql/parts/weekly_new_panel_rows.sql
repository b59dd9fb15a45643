wk_days AS (
    -- report date 2025-06-22, S = 2025-06-21:
    -- current span least(S - 55, 2025-05-01) .. S; last-year span least(S - 370, 2024-06-01) .. greatest(S - 364, 2024-06-21)
    SELECT 'current' AS panel, CAST(d AS DATE) AS data_date
    FROM generate_series(DATE '2025-04-27', DATE '2025-06-21', INTERVAL 1 DAY) t(d)
    UNION ALL
    SELECT 'ly', CAST(d AS DATE) FROM generate_series(DATE '2024-06-01', DATE '2024-06-22', INTERVAL 1 DAY) t(d)
),
wk_new AS (
    SELECT w.panel, c.city, w.data_date,
           CASE WHEN n.deal_area IS NULL AND c.zero_fill
                     AND (dayofweek(w.data_date) IN (0, 6) OR w.data_date IN (SELECT holiday_date FROM holidays))
                THEN CAST(0 AS DECIMAL(24, 6)) ELSE n.deal_area END AS deal_area
    FROM new_cities c CROSS JOIN wk_days w
    LEFT JOIN new_daily n ON n.city = c.city AND n.data_date = w.data_date
)
