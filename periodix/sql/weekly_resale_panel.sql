-- include: resale_daily
-- include: weekly_resale_panel_rows
SELECT panel, city, data_date, deal_units, CAST(deal_units IS NULL AS INTEGER) AS is_missing FROM wk_resale
