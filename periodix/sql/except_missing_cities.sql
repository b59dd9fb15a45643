-- include: inventory_presence
SELECT c.city, DATE '2025-06-21' AS snapshot_date FROM inv_cities c
WHERE NOT EXISTS (SELECT 1 FROM inv_present p WHERE p.city = c.city AND p.data_date = DATE '2025-06-21')
