-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: monthly_panel_rows
-- include: tiers
per_city AS (
    -- E = 2025-06-30: p0 June, p1 May, p2 April, p3 March; last year June 2024
    SELECT coalesce(t.tier, 'UNMAPPED') AS tier, p.city,
           coalesce(sum(CASE WHEN p.panel = 'current' AND p.data_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' THEN p.deal_area END), 0) AS p3,
           coalesce(sum(CASE WHEN p.panel = 'current' AND p.data_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' THEN p.deal_area END), 0) AS p2,
           coalesce(sum(CASE WHEN p.panel = 'current' AND p.data_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' THEN p.deal_area END), 0) AS p1,
           coalesce(sum(CASE WHEN p.panel = 'current' AND p.data_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN p.deal_area END), 0) AS p0,
           coalesce(sum(CASE WHEN p.panel = 'ly' AND p.data_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' THEN p.deal_area END), 0) AS ly
    FROM mo_new p LEFT JOIN tiers t ON t.city = p.city
    GROUP BY 1, 2
), rolled AS (
    SELECT CASE WHEN grouping(tier) = 1 THEN 'ALL' ELSE tier END AS tier,
           CASE WHEN grouping(city) = 1 THEN 'TOTAL' ELSE city END AS city,
           CAST(sum(p3) AS DOUBLE) AS p3, CAST(sum(p2) AS DOUBLE) AS p2, CAST(sum(p1) AS DOUBLE) AS p1,
           CAST(sum(p0) AS DOUBLE) AS p0, CAST(sum(ly) AS DOUBLE) AS ly
    FROM per_city
    GROUP BY GROUPING SETS ((tier, city), (tier), ())
)
SELECT tier, city, p3, p2, p1, p0,
       CASE WHEN p1 <> 0 THEN (p0 - p1) / p1 END AS pop,
       CASE WHEN ly <> 0 THEN (p0 - ly) / ly END AS yoy,
       ly
FROM rolled
