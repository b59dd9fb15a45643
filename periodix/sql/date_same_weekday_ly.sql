-- include: data_dates
SELECT d, CAST(d - 364 AS DATE) AS ly_date FROM dd
