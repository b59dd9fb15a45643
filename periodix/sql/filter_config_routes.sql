WITH routed AS (
    SELECT DISTINCT city,
           CASE WHEN property_type = 'new_residential' AND source_kind = 'official' THEN 'official_residential'
                WHEN property_type = 'new_all' AND source_kind = 'official' THEN 'official_all'
                WHEN property_type = 'new_residential' AND source_kind = 'project' THEN 'project' END AS route
    FROM cfg_new
)
SELECT r.city, r.route, f.zero_fill
FROM routed r JOIN (SELECT city, bool_or(zero_fill) AS zero_fill FROM cfg_new GROUP BY city) f USING (city)
WHERE r.route IS NOT NULL
