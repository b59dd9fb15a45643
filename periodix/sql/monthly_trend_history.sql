-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
filled AS (
    SELECT 'new' AS market, n.data_date, CAST(coalesce(n.deal_area, s.value) AS DOUBLE) AS v
    FROM whole_new n LEFT JOIN supplement_latest s ON s.market = 'new' AND s.city = n.city AND s.data_date = n.data_date
    UNION ALL
    SELECT 'resale', r.data_date, CAST(coalesce(r.deal_units, s.value) AS DOUBLE)
    FROM whole_resale r LEFT JOIN supplement_latest s ON s.market = 'resale' AND s.city = r.city AND s.data_date = r.data_date
),
months AS (SELECT CAST(d AS DATE) AS month_start FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d))
SELECT m.market, mo.month_start, strftime(mo.month_start, '%y') || '-' || CAST(month(mo.month_start) AS VARCHAR) AS label,
       coalesce((SELECT sum(v) FROM filled f WHERE f.market = m.market AND date_trunc('month', f.data_date) = mo.month_start), 0) AS value
FROM months mo CROSS JOIN (VALUES ('new'), ('resale')) m(market)
