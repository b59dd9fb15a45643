-- include: new_daily
SELECT city, data_date, CAST(deal_area AS DOUBLE) AS deal_area FROM new_daily
