-- include: data_dates
s AS (SELECT d AS report_date, CAST(d - 1 AS DATE) AS s FROM dd WHERE dayofweek(d) = 0),
b AS (
    SELECT report_date, s,
           CAST(date_trunc('month', s) AS DATE) AS cur_start,
           CAST(date_trunc('month', s) - INTERVAL 1 MONTH AS DATE) AS prev_start,
           CAST(s - INTERVAL 12 MONTH AS DATE) AS ly_end
    FROM s
)
SELECT report_date, cur_start, s AS cur_end, prev_start,
       CAST(prev_start + CAST(least(day(s), day(last_day(prev_start))) - 1 AS INTEGER) AS DATE) AS prev_end,
       CAST(date_trunc('month', ly_end) AS DATE) AS ly_start, ly_end
FROM b
