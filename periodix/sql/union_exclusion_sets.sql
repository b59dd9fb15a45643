-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: monthly_panel_rows
-- include: zero_days
fails AS (SELECT market, period, city FROM zero_stats WHERE zero_days * 3 > days)
SELECT DISTINCT 'pop' AS comparison, market, city FROM fails WHERE period IN ('month', 'prev_month')
UNION
SELECT DISTINCT 'yoy', market, city FROM fails WHERE period IN ('month', 'ly_month')
UNION
SELECT DISTINCT 'ytd', market, city FROM fails WHERE period IN ('ytd', 'ly_ytd')
