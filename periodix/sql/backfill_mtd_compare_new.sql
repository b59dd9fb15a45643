-- include: new_daily
-- include: resale_daily
-- include: whole_span
-- include: tiers
-- include: sundays_2025
s0 AS (SELECT report_date, CAST(report_date - 1 AS DATE) AS s FROM rd),
slots AS (
    SELECT report_date, 'cur' AS slot, CAST(date_trunc('month', s) AS DATE) AS s, s AS e FROM s0
    UNION ALL
    SELECT report_date, 'prev', CAST(date_trunc('month', s) - INTERVAL 1 MONTH AS DATE),
           CAST(CAST(date_trunc('month', s) - INTERVAL 1 MONTH AS DATE)
                + CAST(least(day(s), day(last_day(CAST(date_trunc('month', s) - INTERVAL 1 MONTH AS DATE)))) - 1 AS INTEGER) AS DATE)
    FROM s0
    UNION ALL
    SELECT report_date, 'ly', CAST(date_trunc('month', s - INTERVAL 12 MONTH) AS DATE), CAST(s - INTERVAL 12 MONTH AS DATE) FROM s0
),
per_city AS (
    SELECT s.report_date, coalesce(t.tier, 'UNMAPPED') AS tier, p.city,
           coalesce(sum(CASE WHEN s.slot = 'cur' THEN p.deal_area END), 0) AS cur,
           coalesce(sum(CASE WHEN s.slot = 'prev' THEN p.deal_area END), 0) AS prev,
           coalesce(sum(CASE WHEN s.slot = 'ly' THEN p.deal_area END), 0) AS ly
    FROM whole_new p JOIN slots s ON p.data_date BETWEEN s.s AND s.e
    LEFT JOIN tiers t ON t.city = p.city
    GROUP BY 1, 2, 3
), rolled AS (
    SELECT report_date, CASE WHEN grouping(tier) = 1 THEN 'ALL' ELSE tier END AS tier,
           CAST(sum(cur) AS DOUBLE) AS cur, CAST(sum(prev) AS DOUBLE) AS prev, CAST(sum(ly) AS DOUBLE) AS ly
    FROM per_city
    GROUP BY GROUPING SETS ((report_date, tier), (report_date))
)
SELECT report_date, tier, cur, prev, ly,
       CASE WHEN prev <> 0 THEN (cur - prev) / prev END AS pop,
       CASE WHEN ly <> 0 THEN (cur - ly) / ly END AS yoy
FROM rolled
