-- include: data_dates
idx AS (SELECT CAST(i AS INTEGER) AS i FROM range(8) t(i))
SELECT 'week' AS grain, d AS report_date, i AS idx,
       CAST(d - 56 + 7 * i AS DATE) AS start_date, CAST(d - 50 + 7 * i AS DATE) AS end_date, i >= 4 AS last4
FROM dd JOIN idx ON true WHERE dayofweek(d) = 0
UNION ALL
SELECT 'month', d, i,
       CAST(date_trunc('month', d) - INTERVAL (5 - i) MONTH AS DATE),
       last_day(CAST(date_trunc('month', d) - INTERVAL (5 - i) MONTH AS DATE)), i >= 2
FROM dd JOIN idx ON i < 6 WHERE d = last_day(d)
