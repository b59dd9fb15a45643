-- every distinct second-source row; city is the raw name without trailing ASCII blanks
SELECT dimension_value AS raw_city, rtrim(dimension_value, ' ') AS city, data_date, property_type, segment,
       date_type, dimension_type, deal_area, deal_units, loaded_at
FROM (SELECT DISTINCT * FROM secondary_deals) s
