-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: monthly_panel_rows
-- include: zero_days
per_city AS (
    SELECT market, city,
           bool_or(zero_days * 3 > days) AS dropped,
           sum(CASE WHEN period = 'ytd' THEN total END) AS cur,
           sum(CASE WHEN period = 'ly_ytd' THEN total END) AS ly
    FROM zero_stats WHERE period IN ('ytd', 'ly_ytd')
    GROUP BY market, city
),
agg AS (
    SELECT m.market,
           coalesce(sum(CASE WHEN NOT c.dropped THEN c.cur END), 0) AS cur,
           coalesce(sum(CASE WHEN NOT c.dropped THEN c.ly END), 0) AS ly,
           count(*) FILTER (WHERE c.dropped) AS excluded
    FROM (VALUES ('new'), ('resale')) m(market) LEFT JOIN per_city c ON c.market = m.market
    GROUP BY m.market
)
SELECT market, cur, ly, CASE WHEN ly <> 0 THEN (cur - ly) / ly END AS yoy, CAST(excluded AS BIGINT) AS excluded FROM agg
