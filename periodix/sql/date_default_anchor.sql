-- include: data_dates
SELECT d, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS weekly, CAST(CAST(date_trunc('month', d) AS DATE) - 1 AS DATE) AS monthly FROM dd
