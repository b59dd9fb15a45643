whole_new_filled AS (
    SELECT n.city, n.data_date, coalesce(n.deal_area, CAST(s.value AS DECIMAL(24, 6))) AS deal_area
    FROM whole_new n LEFT JOIN supplement_latest s ON s.market = 'new' AND s.city = n.city AND s.data_date = n.data_date
),
whole_resale_filled AS (
    SELECT r.city, r.data_date, coalesce(r.deal_units, s.value) AS deal_units
    FROM whole_resale r LEFT JOIN supplement_latest s ON s.market = 'resale' AND s.city = r.city AND s.data_date = r.data_date
)
