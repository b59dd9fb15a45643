-- include: new_daily
-- include: resale_daily
-- include: supplement_latest
-- include: whole_span
-- include: whole_filled
-- include: month_ends_2025
periods AS (
    SELECT report_date, 'ytd' AS period, CAST(date_trunc('year', report_date) AS DATE) AS s, report_date AS e FROM rd
    UNION ALL
    SELECT report_date, 'ly_ytd', CAST(date_trunc('year', report_date) - INTERVAL 1 YEAR AS DATE),
           last_day(CAST(report_date - INTERVAL 12 MONTH AS DATE)) FROM rd
),
both_markets AS (
    SELECT 'new' AS market, city, data_date, CAST(deal_area AS DOUBLE) AS v FROM whole_new_filled
    UNION ALL
    SELECT 'resale', city, data_date, CAST(deal_units AS DOUBLE) FROM whole_resale_filled
),
stats AS (
    SELECT p.report_date, b.market, b.city, p.period, sum(b.v) AS total,
           count(*) FILTER (WHERE b.v = 0) * 3 > datediff('day', p.s, p.e) + 1 AS fails
    FROM both_markets b JOIN periods p ON b.data_date BETWEEN p.s AND p.e
    GROUP BY p.report_date, b.market, b.city, p.period, p.s, p.e
),
per_city AS (
    SELECT report_date, market, city, bool_or(fails) AS dropped,
           sum(CASE WHEN period = 'ytd' THEN total END) AS cur, sum(CASE WHEN period = 'ly_ytd' THEN total END) AS ly
    FROM stats GROUP BY 1, 2, 3
),
agg AS (
    SELECT k.report_date, k.market,
           coalesce(sum(CASE WHEN NOT c.dropped THEN c.cur END), 0) AS cur,
           coalesce(sum(CASE WHEN NOT c.dropped THEN c.ly END), 0) AS ly,
           count(*) FILTER (WHERE c.dropped) AS excluded
    FROM (SELECT report_date, market FROM rd, (VALUES ('new'), ('resale')) m(market)) k
    LEFT JOIN per_city c ON c.report_date = k.report_date AND c.market = k.market
    GROUP BY 1, 2
)
SELECT report_date, market, cur, ly, CASE WHEN ly <> 0 THEN (cur - ly) / ly END AS yoy, CAST(excluded AS BIGINT) AS excluded FROM agg
