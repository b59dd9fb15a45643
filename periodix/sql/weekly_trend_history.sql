-- include: new_daily
-- include: resale_daily
-- include: whole_span
weeks AS (
    SELECT CAST(data_date - CAST(dayofweek(data_date) AS INTEGER) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS days
    FROM span_days GROUP BY 1
),
vals AS (
    SELECT 'new' AS market, CAST(data_date - CAST(dayofweek(data_date) AS INTEGER) AS DATE) AS week_start, sum(deal_area) AS v
    FROM whole_new GROUP BY 2
    UNION ALL
    SELECT 'resale', CAST(data_date - CAST(dayofweek(data_date) AS INTEGER) AS DATE), sum(deal_units) FROM whole_resale GROUP BY 2
)
SELECT m.market, w.week_start, CAST(coalesce(v.v, 0) AS DOUBLE) AS value, w.days
FROM weeks w CROSS JOIN (VALUES ('new'), ('resale')) m(market)
LEFT JOIN vals v ON v.market = m.market AND v.week_start = w.week_start
