-- include: new_daily
-- include: resale_daily
new_won AS (
    SELECT city, rnk, row_number() OVER (PARTITION BY city, data_date ORDER BY rnk) AS rn FROM new_candidates
),
resale_won AS (
    SELECT city, rnk, row_number() OVER (PARTITION BY city, data_date ORDER BY rnk) AS rn FROM resale_candidates
)
SELECT 'new' AS market, city,
       CASE rnk WHEN 1 THEN 'primary' WHEN 2 THEN 'project' WHEN 3 THEN 'feed' ELSE 'secondary' END AS source,
       count(*) AS days
FROM new_won WHERE rn = 1 GROUP BY city, rnk
UNION ALL
SELECT 'resale', city, CASE rnk WHEN 1 THEN 'primary' ELSE 'secondary' END, count(*)
FROM resale_won WHERE rn = 1 GROUP BY city, rnk
