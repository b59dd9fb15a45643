span_days AS (
    SELECT CAST(d AS DATE) AS data_date FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
),
whole_new AS (
    SELECT c.city, w.data_date, n.deal_area AS reported,
           CASE WHEN n.deal_area IS NULL AND c.zero_fill
                     AND (dayofweek(w.data_date) IN (0, 6) OR w.data_date IN (SELECT holiday_date FROM holidays))
                THEN CAST(0 AS DECIMAL(24, 6)) ELSE n.deal_area END AS deal_area
    FROM new_cities c CROSS JOIN span_days w
    LEFT JOIN new_daily n ON n.city = c.city AND n.data_date = w.data_date
),
whole_resale AS (
    SELECT c.city, w.data_date, r.deal_units
    FROM resale_cities c CROSS JOIN span_days w
    LEFT JOIN resale_daily r ON r.city = c.city AND r.data_date = w.data_date
)
