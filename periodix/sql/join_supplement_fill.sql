-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
SELECT 'new' AS market, n.city, n.data_date,
       CAST(coalesce(n.deal_area, s.value) AS DOUBLE) AS value,
       CASE WHEN n.reported IS NOT NULL THEN 'reported'
            WHEN n.deal_area IS NOT NULL THEN 'zero_fill'
            WHEN s.value IS NOT NULL THEN 'supplement' END AS source
FROM whole_new n
LEFT JOIN supplement_latest s ON s.market = 'new' AND s.city = n.city AND s.data_date = n.data_date
UNION ALL
SELECT 'resale', r.city, r.data_date,
       CAST(coalesce(r.deal_units, s.value) AS DOUBLE),
       CASE WHEN r.deal_units IS NOT NULL THEN 'reported' WHEN s.value IS NOT NULL THEN 'supplement' END
FROM whole_resale r
LEFT JOIN supplement_latest s ON s.market = 'resale' AND s.city = r.city AND s.data_date = r.data_date
