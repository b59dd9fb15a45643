feed_ranked AS (
    SELECT data_time,
           TRY_CAST(trim(area) AS DECIMAL(30, 6)) AS a,
           row_number() OVER (PARTITION BY data_time
                              ORDER BY create_time DESC, TRY_CAST(trim(area) AS DECIMAL(30, 6)) DESC NULLS LAST) AS rn
    FROM revision_feed
    WHERE district = 'citywide' AND type = 'new_home'
),
feed_daily AS (
    SELECT '澜城' AS city, CAST(data_time AS DATE) AS data_date,
           CAST(round(sum(a) * 0.0001, 2) AS DECIMAL(24, 6)) AS deal_area
    FROM feed_ranked WHERE rn = 1
    GROUP BY CAST(data_time AS DATE)
),
new_candidates AS (
    SELECT p.city, p.data_date, CAST(p.deal_area * 0.0001 AS DECIMAL(24, 6)) AS deal_area, 1 AS rnk
    FROM primary_deals p
    WHERE p.date_type = 'day' AND p.dimension_type = 'city' AND p.segment = 'overall'
      AND EXISTS (SELECT 1 FROM cfg_new c
                  WHERE c.city = p.city AND c.property_type = p.property_type AND c.source_kind = 'official'
                    AND c.property_type IN ('new_residential', 'new_all'))
    UNION ALL
    SELECT j.dimension_value, j.data_date, CAST(j.deal_area AS DECIMAL(24, 6)), 2
    FROM project_deals j
    WHERE j.date_type = 'day' AND j.dimension_type = 'city' AND j.property_type = 'new_residential'
      AND j.dimension_value IN (SELECT city FROM cfg_new WHERE property_type = 'new_residential' AND source_kind = 'project')
    UNION ALL
    SELECT city, data_date, deal_area, 3 FROM feed_daily
    UNION ALL
    SELECT rtrim(s.dimension_value, ' '), s.data_date, CAST(s.deal_area * 0.0001 AS DECIMAL(24, 6)), 4
    FROM secondary_deals s
    WHERE s.date_type = 'day' AND s.dimension_type = 'city' AND s.segment = 'overall'
      AND EXISTS (SELECT 1 FROM cfg_new c
                  WHERE c.city = rtrim(s.dimension_value, ' ') AND c.property_type = s.property_type
                    AND c.source_kind = 'official' AND c.property_type IN ('new_residential', 'new_all'))
),
new_ranked AS (
    SELECT city, data_date, deal_area,
           row_number() OVER (PARTITION BY city, data_date ORDER BY rnk, deal_area DESC NULLS LAST) AS rn
    FROM new_candidates
),
new_daily AS (
    SELECT city, data_date, deal_area FROM new_ranked WHERE rn = 1
),
new_cities AS (
    SELECT city, bool_or(zero_fill) AS zero_fill
    FROM cfg_new
    GROUP BY city
    HAVING bool_or((property_type = 'new_residential' AND source_kind IN ('official', 'project'))
                   OR (property_type = 'new_all' AND source_kind = 'official'))
)
