-- include: new_daily
-- include: resale_daily
-- include: whole_span
-- include: tiers
-- include: sundays_2025
s0 AS (SELECT report_date, CAST(report_date - 1 AS DATE) AS s FROM rd),
slots AS (
    -- weeks Sunday..Saturday ending S = report_date - 1; last year 364 days back
    SELECT report_date, 'p0' AS slot, CAST(s - 6 AS DATE) AS s, s AS e FROM s0
    UNION ALL SELECT report_date, 'p1', CAST(s - 13 AS DATE), CAST(s - 7 AS DATE) FROM s0
    UNION ALL SELECT report_date, 'p2', CAST(s - 20 AS DATE), CAST(s - 14 AS DATE) FROM s0
    UNION ALL SELECT report_date, 'p3', CAST(s - 27 AS DATE), CAST(s - 21 AS DATE) FROM s0
    UNION ALL SELECT report_date, 'ly', CAST(s - 370 AS DATE), CAST(s - 364 AS DATE) FROM s0
),
per_city AS (
    SELECT s.report_date, coalesce(t.tier, 'UNMAPPED') AS tier, p.city,
           coalesce(sum(CASE WHEN s.slot = 'p3' THEN p.deal_area END), 0) AS p3,
           coalesce(sum(CASE WHEN s.slot = 'p2' THEN p.deal_area END), 0) AS p2,
           coalesce(sum(CASE WHEN s.slot = 'p1' THEN p.deal_area END), 0) AS p1,
           coalesce(sum(CASE WHEN s.slot = 'p0' THEN p.deal_area END), 0) AS p0,
           coalesce(sum(CASE WHEN s.slot = 'ly' THEN p.deal_area END), 0) AS ly
    FROM whole_new p JOIN slots s ON p.data_date BETWEEN s.s AND s.e
    LEFT JOIN tiers t ON t.city = p.city
    GROUP BY 1, 2, 3
), rolled AS (
    SELECT report_date,
           CASE WHEN grouping(tier) = 1 THEN 'ALL' ELSE tier END AS tier,
           CASE WHEN grouping(city) = 1 THEN 'TOTAL' ELSE city END AS city,
           CAST(sum(p3) AS DOUBLE) AS p3, CAST(sum(p2) AS DOUBLE) AS p2, CAST(sum(p1) AS DOUBLE) AS p1,
           CAST(sum(p0) AS DOUBLE) AS p0, CAST(sum(ly) AS DOUBLE) AS ly
    FROM per_city
    GROUP BY GROUPING SETS ((report_date, tier, city), (report_date, tier), (report_date))
)
SELECT report_date, tier, city, p3, p2, p1, p0,
       CASE WHEN p1 <> 0 THEN (p0 - p1) / p1 END AS pop,
       CASE WHEN ly <> 0 THEN (p0 - ly) / ly END AS yoy,
       ly
FROM rolled
