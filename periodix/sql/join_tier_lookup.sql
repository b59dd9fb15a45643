-- include: tiers
SELECT c.city, coalesce(t.tier, 'UNMAPPED') AS tier
FROM (SELECT city FROM cfg_new UNION SELECT city FROM cfg_resale UNION SELECT city FROM cfg_inventory) c
LEFT JOIN tiers t ON t.city = c.city
