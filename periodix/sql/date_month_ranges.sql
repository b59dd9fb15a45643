-- include: data_dates
e AS (SELECT d AS report_date FROM dd WHERE d = last_day(d)),
b AS (
    SELECT report_date, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
           last_day(CAST(report_date - INTERVAL 12 MONTH AS DATE)) AS ly_end,
           CAST(date_trunc('year', report_date) AS DATE) AS ytd_start
    FROM e
)
SELECT report_date, month_start,
       CAST(month_start - INTERVAL 1 MONTH AS DATE) AS prev_start,
       CAST(month_start - 1 AS DATE) AS prev_end,
       CAST(date_trunc('month', ly_end) AS DATE) AS ly_start, ly_end,
       CAST(month_start - INTERVAL 5 MONTH AS DATE) AS six_start,
       ytd_start,
       CAST(ytd_start - INTERVAL 1 YEAR AS DATE) AS ly_ytd_start
FROM b
