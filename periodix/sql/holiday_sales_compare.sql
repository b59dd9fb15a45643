-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
-- include: whole_filled
-- include: tiers
dates AS (
    SELECT DISTINCT holiday_date AS d, year(holiday_date) AS y FROM holidays WHERE year(holiday_date) IN (2024, 2025)
),
begins AS (
    SELECT d, y, row_number() OVER (PARTITION BY y ORDER BY d) AS place
    FROM dates a WHERE NOT EXISTS (SELECT 1 FROM dates b WHERE b.y = a.y AND b.d = a.d - 1)
),
runs AS (
    SELECT b.y, b.place, b.d AS start, count(*) AS days
    FROM begins b JOIN dates a ON a.y = b.y AND a.d >= b.d
     AND NOT EXISTS (SELECT 1 FROM begins c WHERE c.y = b.y AND c.d > b.d AND c.d <= a.d)
    GROUP BY b.y, b.place, b.d
),
pairs AS (
    SELECT t.start AS holiday_start, t.days, l.start AS ly_start, l.days AS ly_days
    FROM runs t LEFT JOIN runs l ON l.y = 2024 AND l.place = t.place WHERE t.y = 2025
),
figures AS (
    SELECT 'new' AS market, city, data_date, CAST(deal_area AS DECIMAL(24, 6)) AS v FROM whole_new_filled
    UNION ALL
    SELECT 'resale', city, data_date, CAST(deal_units AS DECIMAL(24, 6)) FROM whole_resale_filled
),
tiered AS (
    SELECT f.*, unnest([coalesce(t.tier, 'UNMAPPED'), 'ALL']) AS tier FROM figures f LEFT JOIN tiers t ON t.city = f.city
),
sums AS (
    SELECT p.*, t.market, t.tier,
           CAST(coalesce(sum(v) FILTER (data_date BETWEEN holiday_start AND holiday_start + CAST(days AS INT) - 1), 0) AS DOUBLE) AS total,
           CAST(coalesce(sum(v) FILTER (data_date BETWEEN holiday_start - 7 AND holiday_start - 1), 0) AS DOUBLE) AS before_total,
           CAST(coalesce(sum(v) FILTER (data_date BETWEEN ly_start AND ly_start + CAST(ly_days AS INT) - 1), 0) AS DOUBLE) AS ly_sum
    FROM pairs p CROSS JOIN tiered t
    GROUP BY holiday_start, days, ly_start, ly_days, market, tier
)
SELECT holiday_start, market, tier, days, total, before_total, ly_start, ly_days, CASE WHEN ly_start IS NOT NULL THEN ly_sum END AS ly_total,
       (total / days - ly_sum / ly_days) / nullif(ly_sum / ly_days, 0) AS yoy,
       (total / days - before_total / 7) / nullif(before_total / 7, 0) AS uplift
FROM sums
