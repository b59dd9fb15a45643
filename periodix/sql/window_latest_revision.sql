-- newest version per observation: latest create_time, ties broken by the higher parsed area (NULL lowest)
SELECT district, type, data_time, create_time, CAST(a AS DOUBLE) AS area
FROM (
    SELECT district, type, data_time, create_time, TRY_CAST(trim(area) AS DECIMAL(30, 6)) AS a,
           row_number() OVER (PARTITION BY district, type, data_time
                              ORDER BY create_time DESC, TRY_CAST(trim(area) AS DECIMAL(30, 6)) DESC NULLS LAST) AS rn
    FROM revision_feed
) v
WHERE rn = 1
