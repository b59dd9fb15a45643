-- new-home area summed from projects for project-routed cities, already in 10,000 m2
SELECT DISTINCT j.dimension_value AS city, j.data_date, CAST(j.deal_area AS DOUBLE) AS deal_area
FROM project_deals j
WHERE j.date_type = 'day' AND j.dimension_type = 'city' AND j.property_type = 'new_residential'
  AND j.dimension_value IN (SELECT city FROM cfg_new WHERE property_type = 'new_residential' AND source_kind = 'project')
