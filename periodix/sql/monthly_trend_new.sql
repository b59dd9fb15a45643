-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: monthly_panel_rows
months AS (
    SELECT CAST(d AS DATE) AS month_start FROM generate_series(DATE '2025-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(d)
)
SELECT m.month_start, strftime(m.month_start, '%y') || '-' || CAST(month(m.month_start) AS VARCHAR) AS label,
       CAST(coalesce(sum(p.deal_area), 0) AS DOUBLE) AS value
FROM months m
LEFT JOIN mo_new p ON p.panel = 'current' AND date_trunc('month', p.data_date) = m.month_start
GROUP BY m.month_start
