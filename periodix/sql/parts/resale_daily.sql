resale_candidates AS (
    SELECT p.city, p.data_date, p.deal_units, 1 AS rnk
    FROM primary_deals p
    WHERE p.date_type = 'day' AND p.dimension_type = 'city'
      AND EXISTS (SELECT 1 FROM cfg_resale c WHERE c.city = p.city AND c.property_type = p.property_type)
    UNION ALL
    SELECT rtrim(s.dimension_value, ' '), s.data_date, s.deal_units, 2
    FROM secondary_deals s
    WHERE s.date_type = 'day' AND s.dimension_type = 'city'
      AND EXISTS (SELECT 1 FROM cfg_resale c
                  WHERE c.city = rtrim(s.dimension_value, ' ') AND c.property_type = s.property_type)
),
resale_ranked AS (
    SELECT city, data_date, deal_units,
           row_number() OVER (PARTITION BY city, data_date ORDER BY rnk, deal_units DESC NULLS LAST) AS rn
    FROM resale_candidates
),
resale_daily AS (
    SELECT city, data_date, deal_units FROM resale_ranked WHERE rn = 1
),
resale_cities AS (
    SELECT DISTINCT city FROM cfg_resale
)
