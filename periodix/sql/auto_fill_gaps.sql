-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
filled AS (
    SELECT 'new' AS market, n.city, n.data_date,
           CAST(coalesce(n.deal_area, s.value) AS DOUBLE) AS value,
           CASE WHEN n.reported IS NOT NULL THEN 'reported'
                WHEN n.deal_area IS NOT NULL THEN 'zero_fill'
                WHEN s.value IS NOT NULL THEN 'supplement' END AS source
    FROM whole_new n
    LEFT JOIN supplement_latest s ON s.market = 'new' AND s.city = n.city AND s.data_date = n.data_date
    UNION ALL
    SELECT 'resale', r.city, r.data_date, CAST(coalesce(r.deal_units, s.value) AS DOUBLE),
           CASE WHEN r.deal_units IS NOT NULL THEN 'reported' WHEN s.value IS NOT NULL THEN 'supplement' END
    FROM whole_resale r
    LEFT JOIN supplement_latest s ON s.market = 'resale' AND s.city = r.city AND s.data_date = r.data_date
),
means AS (
    SELECT f.market, f.city, f.data_date, CAST(sum(CAST(e.value AS DECIMAL(24, 6))) AS DOUBLE) / nullif(count(e.value), 0) AS mean
    FROM filled f JOIN filled e
      ON e.market = f.market AND e.city = f.city AND datediff('day', e.data_date, f.data_date) IN (7, 14, 21, 28)
    WHERE f.value IS NULL
    GROUP BY f.market, f.city, f.data_date
)
SELECT f.market, f.city, f.data_date, coalesce(f.value, m.mean) AS value,
       CASE WHEN f.value IS NULL AND m.mean IS NOT NULL THEN 'estimate' ELSE f.source END AS source
FROM filled f LEFT JOIN means m ON m.market = f.market AND m.city = f.city AND m.data_date = f.data_date
