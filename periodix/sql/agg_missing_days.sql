-- include: new_daily
-- include: resale_daily
-- include: weekly_new_panel_rows
-- include: weekly_resale_panel_rows
SELECT 'new_' || panel AS dataset, city, CAST(count(*) FILTER (WHERE deal_area IS NULL) AS BIGINT) AS missing_days,
       CAST(count(*) AS INTEGER) AS days
FROM wk_new GROUP BY panel, city
UNION ALL
SELECT 'resale_' || panel, city, CAST(count(*) FILTER (WHERE deal_units IS NULL) AS BIGINT), CAST(count(*) AS INTEGER)
FROM wk_resale GROUP BY panel, city
