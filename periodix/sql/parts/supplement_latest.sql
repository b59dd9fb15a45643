supplement_ranked AS (
    SELECT market, city, data_date, value,
           row_number() OVER (PARTITION BY market, city, data_date ORDER BY row_no DESC) AS rn
    FROM supplement
),
supplement_latest AS (
    SELECT market, city, data_date, value FROM supplement_ranked WHERE rn = 1
)
