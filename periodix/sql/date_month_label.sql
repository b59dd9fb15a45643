-- include: data_dates
m AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month_start FROM dd)
SELECT month_start,
       CAST(year(month_start) AS VARCHAR) || '-' || CAST(month(month_start) AS VARCHAR) AS label,
       strftime(month_start, '%y') || '-' || CAST(month(month_start) AS VARCHAR) AS short_label
FROM m
