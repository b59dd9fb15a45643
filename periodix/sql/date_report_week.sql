-- include: data_dates
weeks AS (SELECT d, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start FROM dd)
SELECT d, week_start, CAST(weekofyear(week_start + 1) AS INTEGER) AS week_no,
       '第' || lpad(CAST(weekofyear(week_start + 1) AS VARCHAR), 2, '0') || '周' AS label
FROM weeks
