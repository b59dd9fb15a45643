-- include: new_daily
-- include: resale_daily
figures AS (
    SELECT 'new' AS market, city, data_date, CAST(deal_area AS DOUBLE) AS value
    FROM new_daily WHERE deal_area IS NOT NULL AND city IN (SELECT city FROM new_cities)
    UNION ALL
    SELECT 'resale', city, data_date, CAST(deal_units AS DOUBLE) FROM resale_daily WHERE deal_units IS NOT NULL
),
kinds AS (
    SELECT *, dayofweek(data_date) IN (0, 6) OR data_date IN (SELECT holiday_date FROM holidays) AS off FROM figures
),
usual AS (
    SELECT f.market, f.city, f.data_date, f.value, e.value AS earlier,
           median(e.value) OVER (PARTITION BY f.market, f.city, f.data_date) AS expected,
           count(*) OVER (PARTITION BY f.market, f.city, f.data_date) AS n
    FROM kinds f JOIN kinds e
      ON e.market = f.market AND e.city = f.city AND e.off = f.off AND e.data_date BETWEEN f.data_date - 56 AND f.data_date - 1
),
spreads AS (
    SELECT market, city, data_date, value, expected, median(abs(earlier - expected)) AS spread
    FROM usual WHERE n >= 4
    GROUP BY market, city, data_date, value, expected
)
SELECT market, city, data_date, data_date + CAST(7 - dayofweek(data_date) AS INT) AS report_date, value, expected, spread,
       CASE WHEN value > expected THEN 'high' ELSE 'low' END AS direction
FROM spreads
WHERE spread > 0 AND round(abs(value - expected), 9) > round(8 * spread, 9)
