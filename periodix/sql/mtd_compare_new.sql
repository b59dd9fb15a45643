-- include: new_daily
-- include: weekly_new_panel_rows
-- include: tiers
per_city AS (
    -- S = 2025-06-21: cur 06-01..06-21, prev 05-01..05-21, last year 2024-06-01..2024-06-21
    SELECT coalesce(t.tier, 'UNMAPPED') AS tier, p.city,
           coalesce(sum(CASE WHEN p.panel = 'current' AND p.data_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-21' THEN p.deal_area END), 0) AS cur,
           coalesce(sum(CASE WHEN p.panel = 'current' AND p.data_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-21' THEN p.deal_area END), 0) AS prev,
           coalesce(sum(CASE WHEN p.panel = 'ly' AND p.data_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-21' THEN p.deal_area END), 0) AS ly
    FROM wk_new p LEFT JOIN tiers t ON t.city = p.city
    GROUP BY 1, 2
), rolled AS (
    SELECT CASE WHEN grouping(tier) = 1 THEN 'ALL' ELSE tier END AS tier,
           CAST(sum(cur) AS DOUBLE) AS cur, CAST(sum(prev) AS DOUBLE) AS prev, CAST(sum(ly) AS DOUBLE) AS ly
    FROM per_city
    GROUP BY GROUPING SETS ((tier), ())
)
SELECT tier, cur, prev, ly,
       CASE WHEN prev <> 0 THEN (cur - prev) / prev END AS pop,
       CASE WHEN ly <> 0 THEN (cur - ly) / ly END AS yoy
FROM rolled
