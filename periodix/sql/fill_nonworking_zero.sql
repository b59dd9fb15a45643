-- include: new_daily
-- include: resale_daily
-- include: whole_span
SELECT city, data_date, CAST(deal_area AS DOUBLE) AS deal_area, (reported IS NULL AND deal_area IS NOT NULL) AS filled
FROM whole_new
