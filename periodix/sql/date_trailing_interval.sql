-- include: data_dates
SELECT d, CAST(d - 7 AS DATE) AS start_date, CAST(d - 1 AS DATE) AS end_date FROM dd
