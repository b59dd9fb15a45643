-- include: resale_daily
SELECT city, data_date, deal_units FROM resale_daily
