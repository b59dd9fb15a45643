-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: monthly_panel_rows
-- include: inventory_presence
gaps AS (
    SELECT 'new_' || panel AS dataset, city, count(*) FILTER (WHERE deal_area IS NULL) AS missing FROM mo_new GROUP BY 1, 2
    UNION ALL
    SELECT 'resale_' || panel, city, count(*) FILTER (WHERE deal_units IS NULL) FROM mo_resale GROUP BY 1, 2
)
SELECT dataset, city, CAST(missing AS BIGINT) AS missing FROM gaps WHERE missing > 0
UNION ALL
SELECT 'inventory_' || r.role, c.city, CAST(1 AS BIGINT)
FROM inv_cities c CROSS JOIN (VALUES ('current', DATE '2025-06-30'), ('previous', DATE '2025-05-31')) r(role, d)
WHERE NOT EXISTS (SELECT 1 FROM inv_present p WHERE p.city = c.city AND p.data_date = r.d)
