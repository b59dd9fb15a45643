tiers AS (
    SELECT city, arg_max(tier, row_no) AS tier FROM cfg_tier GROUP BY city
)
