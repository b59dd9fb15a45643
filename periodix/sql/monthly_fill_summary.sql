-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
cells AS (
    SELECT 'new' AS market, n.data_date,
           CASE WHEN n.reported IS NOT NULL THEN 'reported'
                WHEN n.deal_area IS NOT NULL THEN 'zero_fill'
                WHEN s.value IS NOT NULL THEN 'supplement' END AS source
    FROM whole_new n LEFT JOIN supplement_latest s ON s.market = 'new' AND s.city = n.city AND s.data_date = n.data_date
    UNION ALL
    SELECT 'resale', r.data_date,
           CASE WHEN r.deal_units IS NOT NULL THEN 'reported'
                WHEN s.value IS NOT NULL THEN 'supplement' END
    FROM whole_resale r LEFT JOIN supplement_latest s ON s.market = 'resale' AND s.city = r.city AND s.data_date = r.data_date
)
SELECT market, CAST(date_trunc('month', data_date) AS DATE) AS month_start,
       count(*) FILTER (WHERE source = 'reported') AS reported,
       count(*) FILTER (WHERE source = 'zero_fill') AS zero_filled,
       count(*) FILTER (WHERE source = 'supplement') AS supplemented,
       count(*) FILTER (WHERE source IS NULL) AS missing
FROM cells GROUP BY 1, 2
