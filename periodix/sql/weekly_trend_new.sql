-- include: new_daily
-- include: weekly_new_panel_rows
weeks AS (
    SELECT CAST(d AS DATE) AS week_start
    FROM generate_series(DATE '2025-04-27', DATE '2025-06-15', INTERVAL 7 DAY) t(d)
)
SELECT w.week_start, CAST(weekofyear(w.week_start + 1) AS INTEGER) AS week_no,
       '第' || lpad(CAST(weekofyear(w.week_start + 1) AS VARCHAR), 2, '0') || '周' AS label,
       CAST(coalesce(sum(p.deal_area), 0) AS DOUBLE) AS value
FROM weeks w
LEFT JOIN wk_new p ON p.panel = 'current' AND p.data_date BETWEEN w.week_start AND w.week_start + 6
GROUP BY w.week_start
