-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
-- include: whole_filled
-- include: tiers
-- include: month_ends_2025
m0 AS (SELECT report_date, CAST(date_trunc('month', report_date) AS DATE) AS m FROM rd),
slots AS (
    -- p0 the report month, p1..p3 the three months before; ly the same month a year earlier
    SELECT report_date, 'p0' AS slot, m AS s, report_date AS e FROM m0
    UNION ALL SELECT report_date, 'p1', CAST(m - INTERVAL 1 MONTH AS DATE), CAST(m - 1 AS DATE) FROM m0
    UNION ALL SELECT report_date, 'p2', CAST(m - INTERVAL 2 MONTH AS DATE), CAST(CAST(m - INTERVAL 1 MONTH AS DATE) - 1 AS DATE) FROM m0
    UNION ALL SELECT report_date, 'p3', CAST(m - INTERVAL 3 MONTH AS DATE), CAST(CAST(m - INTERVAL 2 MONTH AS DATE) - 1 AS DATE) FROM m0
    UNION ALL SELECT report_date, 'ly', CAST(m - INTERVAL 12 MONTH AS DATE), last_day(CAST(m - INTERVAL 12 MONTH AS DATE)) FROM m0
),
per_city AS (
    SELECT s.report_date, coalesce(t.tier, 'UNMAPPED') AS tier, p.city,
           coalesce(sum(CASE WHEN s.slot = 'p3' THEN p.deal_area END), 0) AS p3,
           coalesce(sum(CASE WHEN s.slot = 'p2' THEN p.deal_area END), 0) AS p2,
           coalesce(sum(CASE WHEN s.slot = 'p1' THEN p.deal_area END), 0) AS p1,
           coalesce(sum(CASE WHEN s.slot = 'p0' THEN p.deal_area END), 0) AS p0,
           coalesce(sum(CASE WHEN s.slot = 'ly' THEN p.deal_area END), 0) AS ly
    FROM whole_new_filled p JOIN slots s ON p.data_date BETWEEN s.s AND s.e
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
