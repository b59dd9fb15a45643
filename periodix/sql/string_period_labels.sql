-- include: data_dates
periods AS (
    SELECT 'weekly' AS grain, d, k, strftime(d - CAST(7 * k + 6 AS INTEGER), '%V') || '周' AS label, '去年第' AS prefix
    FROM dd, range(4) r(k) WHERE dayofweek(d) = 0
    UNION ALL
    SELECT 'monthly', d, k, CAST(month(date_trunc('month', d) - to_months(CAST(k AS INTEGER))) AS VARCHAR) || '月', '去年'
    FROM dd, range(4) r(k) WHERE d = last_day(d)
),
markets AS (SELECT * FROM (VALUES ('new', '成交面积'), ('resale', '成交套数')) v(market, traded)),
headers AS (
    SELECT grain, d, 'p' || k AS column_name, label AS header, market FROM periods, markets
    UNION ALL SELECT grain, d, 'pop', label || '环比', market FROM periods, markets WHERE k = 0
    UNION ALL SELECT grain, d, 'yoy', label || '同比', market FROM periods, markets WHERE k = 0
    UNION ALL SELECT grain, d, 'ly', prefix || label || traded, market FROM periods, markets WHERE k = 0
)
SELECT grain || '_compare_' || market AS report_table, d AS report_date, column_name, header FROM headers
