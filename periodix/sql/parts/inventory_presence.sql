inv_present AS (
    SELECT DISTINCT city, data_date FROM primary_deals
    WHERE date_type = 'day' AND dimension_type = 'city' AND property_type = 'new_residential' AND segment = 'overall'
),
inv_cities AS (SELECT DISTINCT city FROM cfg_inventory)
