-- include: tiers
entries AS (
    SELECT 'new' AS config, city, property_type, source_kind, zero_fill, CAST(NULL AS VARCHAR) AS tier,
           coalesce((property_type = 'new_residential' AND source_kind IN ('official', 'project'))
                    OR (property_type = 'new_all' AND source_kind = 'official'), false) AS valid
    FROM cfg_new
    UNION ALL
    SELECT 'resale', city, property_type, NULL, NULL, NULL,
           coalesce(property_type IN ('resale_residential', 'resale_all'), false)
    FROM cfg_resale
    UNION ALL
    SELECT 'inventory', city, NULL, NULL, NULL, NULL, true FROM cfg_inventory
    UNION ALL
    SELECT 'tier', city, NULL, NULL, NULL, tier, coalesce(tier IN ('T1', 'T2', 'T34'), false) FROM tiers
)
SELECT DISTINCT * FROM entries
