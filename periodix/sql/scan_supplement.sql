-- include: supplement_latest
SELECT market, city, data_date, CAST(value AS DOUBLE) AS value FROM supplement_latest
