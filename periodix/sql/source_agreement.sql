-- include: new_daily
-- include: resale_daily
per_source AS (
    SELECT 'new' AS market, city, data_date, rnk = 1 AS official, max(deal_area) AS v
    FROM new_candidates WHERE rnk IN (1, 4) GROUP BY city, data_date, rnk
    UNION ALL
    SELECT 'resale', city, data_date, rnk = 1, max(deal_units) FROM resale_candidates GROUP BY city, data_date, rnk
)
SELECT a.market, a.city, count(*) AS shared_days,
       CAST(sum(a.v) AS DOUBLE) AS primary_total,
       CAST(sum(b.v) AS DOUBLE) AS secondary_total,
       CAST(sum(abs(b.v - a.v)) AS DOUBLE) / nullif(CAST(sum(a.v) AS DOUBLE), 0) AS deviation
FROM per_source a JOIN per_source b
  ON a.market = b.market AND a.city = b.city AND a.data_date = b.data_date AND a.official AND NOT b.official
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY a.market, a.city
