-- include: data_dates
s AS (SELECT d AS report_date, CAST(d - 1 AS DATE) AS s FROM dd WHERE dayofweek(d) = 0)
SELECT report_date,
       least(CAST(s - 55 AS DATE), CAST(date_trunc('month', s) - INTERVAL 1 MONTH AS DATE)) AS cur_start,
       s AS cur_end,
       least(CAST(s - 370 AS DATE), CAST(date_trunc('month', s - INTERVAL 12 MONTH) AS DATE)) AS ly_start,
       greatest(CAST(s - 364 AS DATE), CAST(s - INTERVAL 12 MONTH AS DATE)) AS ly_end
FROM s
