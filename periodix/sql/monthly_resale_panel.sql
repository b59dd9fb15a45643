-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: monthly_panel_rows
SELECT panel, city, data_date, CAST(deal_units AS DOUBLE) AS deal_units, CAST(deal_units IS NULL AS INTEGER) AS is_missing FROM mo_resale
