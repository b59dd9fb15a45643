-- include: tiers
ranked AS (
    SELECT city, data_date, segment, deal_units, deal_area,
           row_number() OVER (PARTITION BY city, data_date, segment ORDER BY deal_area DESC NULLS LAST, deal_units DESC NULLS LAST) AS rn
    FROM primary_deals
    WHERE date_type = 'day' AND dimension_type = 'city' AND property_type = 'new_residential'
      AND segment IN ('below_90sqm', '90_144sqm', 'above_144sqm')
      AND city IN (SELECT city FROM cfg_new WHERE property_type = 'new_residential' AND source_kind = 'official')
),
tiered AS (
    SELECT r.*, unnest([coalesce(t.tier, 'UNMAPPED'), 'ALL']) AS tier FROM ranked r LEFT JOIN tiers t ON t.city = r.city WHERE rn = 1
),
sums AS (
    SELECT CAST(date_trunc('month', data_date) AS DATE) AS month_start, tier, segment,
           CAST(coalesce(sum(deal_units), 0) AS BIGINT) AS deal_units, CAST(coalesce(sum(deal_area), 0) AS DOUBLE) / 10000 AS deal_area
    FROM tiered GROUP BY month_start, tier, segment
),
shares AS (
    SELECT *, CAST(deal_units AS DOUBLE) / nullif(sum(deal_units) OVER (PARTITION BY month_start, tier), 0) AS share FROM sums
)
SELECT s.*, s.share - b.share AS share_change
FROM shares s LEFT JOIN shares b
  ON b.tier = s.tier AND b.segment = s.segment AND b.month_start = CAST(s.month_start - INTERVAL 1 YEAR AS DATE)
